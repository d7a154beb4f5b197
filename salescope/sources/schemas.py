"""Declared schemas of every table the jobs read or write."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# One row per exported order line, with the time it was loaded.
ORDER_LINES_SCHEMA = _schema(
    ("row_id", LongType()),
    ("order_id", StringType()),
    ("order_date", StringType()),
    ("ship_date", StringType()),
    ("ship_mode", StringType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("segment", StringType()),
    ("country", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("postal_code", LongType()),
    ("region", StringType()),
    ("product_id", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("product_name", StringType()),
    ("sales", DoubleType()),
    ("quantity", LongType()),
    ("discount", DoubleType()),
    ("profit", DoubleType()),
    ("loaded_at", TimestampType()),
)

# Raw lines of the CSV exports.
ORDER_CSV_LINES_SCHEMA = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", BinaryType()),
)

FORECASTS_SCHEMA = _schema(
    ("forecast_id", LongType()),
    ("run_id", LongType()),
    ("model", StringType()),
    ("config_id", LongType()),
    ("state", StringType()),
    ("period", DateType()),
    ("horizon", IntegerType()),
    ("predicted_sales", DoubleType()),
    ("made_at", TimestampType()),
)

MODEL_CONFIGS_SCHEMA = _schema(
    ("config_id", LongType()),
    ("n_estimators", IntegerType()),
    ("learning_rate", DoubleType()),
    ("max_depth", IntegerType()),
    ("random_state", IntegerType()),
    ("n_splits", IntegerType()),
    ("loss", StringType()),
    ("result_graphname", StringType()),
)

# Sub-categories that become the quantity columns of the feature table, in column order.
FEATURE_CATEGORIES = ("Bookcases", "Chairs", "Furnishings", "Tables")

FEATURE_COLUMNS = [
    "bookcases",
    "chairs",
    "furnishings",
    "tables",
    "month_sin",
    "month_cos",
    "sales_lag_1",
    "sales_lag_2",
    "sales_lag_3",
    "sales_lag_4",
    "sales_lag_5",
    "sales_lag_6",
    "trend",
]

FEATURE_TABLE_SCHEMA = _schema(
    ("order_date", DateType()),
    ("bookcases", LongType()),
    ("chairs", LongType()),
    ("furnishings", LongType()),
    ("tables", LongType()),
    ("sales", DoubleType()),
    ("month_sin", DoubleType()),
    ("month_cos", DoubleType()),
    ("sales_lag_1", DoubleType()),
    ("sales_lag_2", DoubleType()),
    ("sales_lag_3", DoubleType()),
    ("sales_lag_4", DoubleType()),
    ("sales_lag_5", DoubleType()),
    ("sales_lag_6", DoubleType()),
    ("trend", LongType()),
)

# Forecast scores per model run and series.
SCORES_SCHEMA = _schema(
    ("run_id", LongType()),
    ("state", StringType()),
    ("model", StringType()),
    ("n", LongType()),
    ("mae", DoubleType()),
    ("mape", DoubleType()),
    ("rmse", DoubleType()),
)
