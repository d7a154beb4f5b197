"""Readers of the stored tables. Every read declares its schema; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.schemas import (
    FORECASTS_SCHEMA,
    MODEL_CONFIGS_SCHEMA,
    ORDER_CSV_LINES_SCHEMA,
    ORDER_LINES_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ORDER_LINES_SCHEMA).parquet(table_path(folder, "order_lines"))


def read_order_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ORDER_CSV_LINES_SCHEMA).parquet(table_path(folder, "order_csv_lines"))


def read_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(FORECASTS_SCHEMA).parquet(table_path(folder, "forecasts"))


def read_model_configs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MODEL_CONFIGS_SCHEMA).parquet(table_path(folder, "model_configs"))
