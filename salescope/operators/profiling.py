"""Table profiling: numeric summaries, missing values, shape, frequencies and group counts.

Each profile is one pass of partial aggregates over the table; per-column results are computed side
by side in a single ``agg`` and then unpivoted into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salescope.functions import is_missing
from salescope.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def _unpivot(wide: DataFrame, columns: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn ``<column>__<field>`` columns of a one-row frame into one row per column."""
    rows = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{f}").alias(f) for f in fields])
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def _moments(column: str) -> list[Column]:
    v = _value(column)
    named = {"count": F.count(v), "mean": F.avg(v), "std": F.stddev_samp(v), "min": F.min(v), "max": F.max(v)}
    return [agg.alias(f"{column}__{name}") for name, agg in named.items()]


def _value(column: str) -> Column:
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v), v)


def numeric_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min and max per column (NULL and NaN ignored), as DOUBLE."""
    return _unpivot(df.agg(*[a for c in columns for a in _moments(c)]), columns, ["count", "mean", "std", "min", "max"])


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value) rows for the given numeric columns."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(F.explode(pairs).alias("_p")).select("_p.*")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std, min, exact interpolated quartiles and max per numeric column."""
    moments = numeric_moments(df, columns)
    quart = exact_quantiles(long_values(df, columns), ["column_name"], "value", QUARTILES, ["q25", "q50", "q75"])
    return moments.join(quart, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def approx_describe_numeric(df: DataFrame, columns: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """As ``describe_numeric`` with sketch quartiles (rank error at most count/accuracy), in one aggregate."""
    sketches = [F.percentile_approx(_value(c), list(QUARTILES), accuracy).alias(f"{c}__q") for c in columns]
    wide = df.agg(*[a for c in columns for a in _moments(c)], *sketches)
    quartiles = [F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])]
    return _unpivot(wide, columns, ["count", "mean", "std", "min", "max", "q"]).select("column_name", "count", "mean", "std", "min", *quartiles, "max")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, or NaN in floating columns."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"{f.name}__n_missing") for f in fields])
    out = _unpivot(wide, [f.name for f in fields], ["n_missing"])
    return out.select("column_name", F.col("n_missing").cast("bigint"))


def any_null(df: DataFrame) -> DataFrame:
    """One row: whether any cell is missing; false for an empty table."""
    cond = F.lit(False)
    for f in df.schema.fields:
        cond = cond | is_missing(f.name, f.dataType)
    return df.agg(F.coalesce(F.bool_or(cond), F.lit(False)).alias("any_missing"))


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(out))
        .orderBy(F.col(out).desc(), F.col(column))
    )


def group_count(df: DataFrame, group: str, value: str, out: str = "n") -> DataFrame:
    """Non-NULL ``value`` count per group; groups with none appear with 0."""
    return df.groupBy(group).agg(F.count(value).alias(out))


def group_mean_count(df: DataFrame, group: str, value: str) -> DataFrame:
    """Mean and count of ``value`` per group, ranked by mean descending (ties by group, NULL last)."""
    stats = df.groupBy(group).agg(F.avg(value).alias(f"mean_{value}"), F.count(value).alias("n"))
    w = Window.orderBy(F.col(f"mean_{value}").desc_nulls_last(), F.col(group))
    return stats.withColumn("rank", F.row_number().over(w).cast("int"))


def top_k_groups(df: DataFrame, group: str, value: str, k: int = 20) -> DataFrame:
    """The k groups with the most non-NULL ``value`` rows, ties by group; rank 1..k."""
    counts = group_count(df, group, value)
    top = counts.orderBy(F.col("n").desc(), F.col(group)).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col(group))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), group, "n")


def head_rows(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-k), numbered from 1."""
    first = df.orderBy(order).limit(n)
    w = Window.orderBy(order)
    return first.select(F.row_number().over(w).cast("int").alias("pos"), *df.columns)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
