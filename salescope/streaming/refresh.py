"""Incremental refresh of the stored monthly aggregates and the feature table built from them.

Each refresh takes the lines loaded after the recorded watermark (up to an optional bound), adds
their month x sub-category totals into the stored aggregates (an upsert: existing groups are
summed, new ones inserted) and rebuilds the feature table from the store. Both are versioned snapshots.
One record publishes the new aggregates together with the new watermark, so a refresh interrupted
before it is simply repeated and no line is counted twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType

from salescope.functions.numeric import MONEY
from salescope.operators.features import category_column, temporal_features
from salescope.operators.series import monthly_groups
from salescope.sources.schemas import FEATURE_CATEGORIES
from salescope.streaming.versioned import latest, publish, read_latest

AGG_SCHEMA = StructType(
    [
        StructField("order_date", DateType()),
        StructField("sub_category", StringType()),
        StructField("quantity", LongType()),
        StructField("sales", DecimalType(38, 4)),
        StructField("n_lines", LongType()),
    ]
)


def _paths(store: str) -> tuple[str, str]:
    return f"{store}/aggregates", f"{store}/feature_table"


def progress(spark: SparkSession, store: str) -> tuple[int, dt.datetime | None]:
    """(version, loaded_until) of the last completed refresh; (0, None) before the first."""
    last = latest(spark, _paths(store)[0])
    return (last["version"], last["loaded_until"]) if last else (0, None)


def batch_aggregates(lines: DataFrame) -> DataFrame:
    out = monthly_groups(
        lines,
        [],
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce(F.sum(F.col("sales").cast(MONEY)), F.lit(0).cast(MONEY)).alias("sales"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        out="order_date",
        extra=["sub_category"],
    )
    return out.select("order_date", "sub_category", "quantity", "sales", "n_lines")


def refresh(spark: SparkSession, lines: DataFrame, store: str, loaded_until: dt.datetime | None = None) -> int:
    """Apply the lines loaded after the recorded watermark and up to ``loaded_until`` (all when None).

    Returns the new version. Re-running with the same bound after it completed changes nothing.
    """
    aggs, _ = _paths(store)
    version, watermark = progress(spark, store)
    batch = lines
    if watermark is not None:
        batch = batch.where(F.col("loaded_at") > F.lit(watermark))
    if loaded_until is not None:
        batch = batch.where(F.col("loaded_at") <= F.lit(loaded_until))
    new_mark = batch.agg(F.max("loaded_at")).first()[0]
    if new_mark is None:
        return version
    merged = (
        read_latest(spark, aggs, AGG_SCHEMA)
        .unionByName(batch_aggregates(batch))
        .groupBy("order_date", "sub_category")
        .agg(
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("sales").cast(MONEY).alias("sales"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
        )
    )
    publish(merged, aggs, version + 1, loaded_until if loaded_until is not None else new_mark)
    return version + 1


def feature_table_from_store(spark: SparkSession, store: str, categories=FEATURE_CATEGORIES) -> DataFrame:
    """The monthly feature table rebuilt from the stored aggregates of the latest refresh."""
    stored = read_latest(spark, _paths(store)[0], AGG_SCHEMA)
    pivot = [
        F.coalesce(F.sum(F.when(F.col("sub_category") == c, F.col("quantity"))), F.lit(0)).cast("bigint").alias(category_column(c))
        for c in categories
    ]
    monthly = (
        stored.groupBy("order_date")
        .agg(*pivot, F.sum("sales").cast("double").alias("sales"), F.max(F.col("sub_category").isNotNull()).alias("_listed"))
        .where(F.col("_listed"))
        .drop("_listed")
    )
    feats = temporal_features(monthly)
    cats = [category_column(c) for c in categories]
    return feats.select(
        "order_date", *cats, "sales", "month_sin", "month_cos", *[f"sales_lag_{k}" for k in range(1, 7)], "trend"
    )


def refresh_feature_table(spark: SparkSession, lines: DataFrame, store: str, loaded_until: dt.datetime | None = None) -> DataFrame:
    """One refresh step: upsert the new lines, rebuild the feature table, write it as the version
    matching the store, and return it."""
    version = refresh(spark, lines, store, loaded_until)
    _, features = _paths(store)
    table = feature_table_from_store(spark, store)
    if not version:
        return table
    last = latest(spark, features)
    if last is None or last["version"] < version:
        publish(table, features, version)
    return read_latest(spark, features, table.schema)
