"""Readers and writers with declared schemas."""

from salescope.sources.schemas import (
    FEATURE_COLUMNS,
    FEATURE_TABLE_SCHEMA,
    FORECASTS_SCHEMA,
    MODEL_CONFIGS_SCHEMA,
    ORDER_CSV_LINES_SCHEMA,
    ORDER_LINES_SCHEMA,
    SCORES_SCHEMA,
)
from salescope.sources.tables import (
    read_forecasts,
    read_model_configs,
    read_order_csv_lines,
    read_order_lines,
    table_path,
)

__all__ = [
    "FEATURE_COLUMNS",
    "FEATURE_TABLE_SCHEMA",
    "FORECASTS_SCHEMA",
    "MODEL_CONFIGS_SCHEMA",
    "ORDER_CSV_LINES_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "SCORES_SCHEMA",
    "read_forecasts",
    "read_model_configs",
    "read_order_csv_lines",
    "read_order_lines",
    "table_path",
]
