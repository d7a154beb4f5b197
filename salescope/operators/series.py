"""Monthly series: counting valid lines, monthly sums with a zero-filled calendar, rolling means,
the last months and the minimum of each series.

All sums are partial (map-side) aggregates, so a hot key costs no more shuffle than a cold one.
Windows run on the monthly series, whose size is series x months, never on order lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from salescope.functions import money_sum, month_end, parse_mdy


def counted_lines(lines: DataFrame, date_col: str = "order_date", day_col: str = "order_day") -> DataFrame:
    """Lines whose order date is a valid ``M/d/yyyy`` date, with the parsed day in ``day_col``.

    Repeated lines stay: every copy counts.
    """
    return lines.withColumn(day_col, parse_mdy(F.col(date_col))).where(F.col(day_col).isNotNull())


def monthly_groups(
    lines: DataFrame, keys: Sequence[str], *aggs, date_col: str = "order_date", out: str = "month_end", extra=()
) -> DataFrame:
    """Aggregate valid-dated lines per series, month (labelled by month end) and ``extra`` columns.

    Lines with an invalid date fall into a NULL month group that is dropped after the aggregate,
    through a flag computed from the grouping expression itself: the date is parsed once per line
    (a row filter before the aggregate would be evaluated in addition to the grouping key).
    """
    day = F.col(date_col) if isinstance(lines.schema[date_col].dataType, DateType) else parse_mdy(F.col(date_col))
    month = month_end(day)
    return (
        lines.groupBy(*keys, month.alias(out), *extra)
        .agg(*aggs, F.max(month.isNotNull()).alias("_valid_month"))
        .where(F.col("_valid_month"))
        .drop("_valid_month")
    )


def series_window(keys: Sequence[str], order: str) -> Window:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def monthly_sum(
    counted: DataFrame,
    keys: Sequence[str] = (),
    value: str = "sales",
    day_col: str = "order_day",
    out: str = "month_end",
    fill_gaps: bool = True,
) -> DataFrame:
    """Sum ``value`` per series and calendar month (labelled by month end); NULL values count as 0.

    Takes order lines (dates parsed here, invalid ones left out) or lines already carrying the
    parsed ``day_col``. With ``fill_gaps`` every month between a series' first and last month appears, empty ones as 0.
    """
    keys = list(keys)
    if day_col in counted.columns:
        sums = counted.groupBy(*keys, month_end(F.col(day_col)).alias(out)).agg(money_sum(value).alias(value))
    else:
        sums = monthly_groups(counted, keys, money_sum(value).alias(value), out=out)
    if not fill_gaps:
        return sums
    return fill_calendar(sums, keys, out, [value])


def fill_calendar(series: DataFrame, keys: Sequence[str], period: str, values: Sequence[str]) -> DataFrame:
    """Add the missing interior months of every series with 0 in ``values``.

    Each listed month brings the empty months up to the next one along (stepping from month starts, so
    February 29 is never carried into March), so the series is computed once.
    """
    following = F.lead(period).over(series_window(keys, period))
    last = F.coalesce(F.add_months(F.trunc(following, "MM"), -1), F.trunc(period, "MM"))
    months = F.posexplode(F.sequence(F.trunc(period, "MM"), "_last", F.expr("INTERVAL 1 MONTH"))).alias("_gap", "_month")
    filled = series.withColumn("_last", last).select(*keys, *values, months)
    return filled.select(
        *keys, F.last_day("_month").alias(period), *[F.when(F.col("_gap") == 0, F.col(v)).otherwise(F.lit(0).cast(series.schema[v].dataType)).alias(v) for v in values]
    )


def rolling_mean(
    series: DataFrame, keys: Sequence[str], period: str, value: str, window: int = 12, out: str = "rolling_mean"
) -> DataFrame:
    """Trailing mean over the current and ``window - 1`` previous rows; NULL until ``window`` rows exist."""
    frame = series_window(keys, period).rowsBetween(-(window - 1), 0)
    return series.withColumn(
        out, F.when(F.count(value).over(frame) == window, F.avg(value).over(frame))
    )


def last_periods(
    series: DataFrame, keys: Sequence[str], period: str, n: int, out: str = "months_back"
) -> DataFrame:
    """The ``n`` latest rows of each series, numbered 1 (latest) to ``n``."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(period).desc())
    return series.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)


def series_minimum(series: DataFrame, keys: Sequence[str], period: str, value: str) -> DataFrame:
    """Smallest value of each series and the earliest period reaching it."""
    return series.groupBy(*keys).agg(
        F.min(value).alias(f"min_{value}"),
        F.min_by(F.col(period), F.struct(F.col(value), F.col(period))).alias(period),
    )
