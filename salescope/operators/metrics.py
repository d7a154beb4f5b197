"""Forecast error terms and scores: MAE, MAPE (percent, non-zero actuals only) and RMSE.

Scores are plain aggregates, so they are computed per group in one partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def abs_error(y: Column, p: Column) -> Column:
    return F.abs(y - p)


def pct_error(y: Column, p: Column) -> Column:
    """100 * |y - p| / |y|; NULL when y = 0."""
    return F.when(y != 0, F.try_divide(F.lit(100.0) * F.abs(y - p), F.abs(y)))


def sq_error(y: Column, p: Column) -> Column:
    return (y - p) * (y - p)


def score_columns(y: str, p: str) -> list[Column]:
    """n (rows with a prediction), mae, mape and rmse over rows whose prediction is not NULL."""
    yc, pc = F.col(y), F.col(p)
    has = pc.isNotNull() & yc.isNotNull()
    return [
        F.count_if(has).cast("bigint").alias("n"),
        F.avg(F.when(has, abs_error(yc, pc))).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(has & (yc != 0), F.abs(F.try_divide(yc - pc, yc))))).alias("mape"),
        F.sqrt(F.avg(F.when(has, sq_error(yc, pc)))).alias("rmse"),
    ]


def scores(df: DataFrame, keys: Sequence[str], y: str, p: str) -> DataFrame:
    """Per group of ``keys``: n, mae, mape, rmse."""
    return df.groupBy(*keys).agg(*score_columns(y, p))
