"""Expanding-window backtest folds.

For n rows and k splits, t = n // (k + 1); fold f (1..k) tests positions [n-(k+1-f)t, n-(k-f)t) and
trains on every earlier position. Rows after a fold's test range are not part of that fold. Each
series gets its own n, so one job assigns folds to many series; ``k`` may be a column (one value
per configuration).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Add pos (0-based by ``order``) and n, per series."""
    keys = list(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return df.withColumn("pos", (F.row_number().over(whole.orderBy(order)) - 1).cast("bigint")).withColumn(
        "n", F.count(F.lit(1)).over(whole).cast("bigint")
    )


def expanding_folds(df: DataFrame, keys: Sequence[str], order: str, k: int | Column, positioned: bool = False) -> DataFrame:
    """One row per (fold, row used by it) with role 'train' or 'test' and the fold's n_train, n_test.

    Series with fewer than k + 1 rows get no rows.
    """
    keys = list(keys)
    kc = k if isinstance(k, Column) else F.lit(int(k))
    base = df if positioned else positions(df, keys, order)
    t = F.floor(F.col("n") / (kc + 1)).cast("bigint")
    with_t = base.withColumn("_k", kc.cast("int")).withColumn("t", t)
    exploded = with_t.where(F.col("t") > 0).withColumn("fold", F.explode(F.sequence(F.lit(1), F.col("_k"))))
    test_lo = F.col("n") - (F.col("_k") + 1 - F.col("fold")) * F.col("t")
    test_hi = F.col("n") - (F.col("_k") - F.col("fold")) * F.col("t")
    role = F.when(F.col("pos") < test_lo, F.lit("train")).when(F.col("pos") < test_hi, F.lit("test"))
    return (
        exploded.withColumn("role", role)
        .where(F.col("role").isNotNull())
        .withColumn("n_train", test_lo.cast("bigint"))
        .withColumn("n_test", F.col("t"))
        .withColumn("fold", F.col("fold").cast("int"))
        .drop("_k")
    )
