"""Exact quantiles with linear interpolation, computed without holding a group's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer, which fails when a
group holds a large share of the rows. Here rows are counted per group and value first. The counts are
range-partitioned in order of value, each partition adds up its own and the sums of the partitions
before it give every value its ranks, so a large group spreads over many tasks.

Quantile p of n values is v[p*(n-1)] with linear interpolation between neighbouring order
statistics (0-based), as in NumPy and pandas; for 1, 2, 3, 10 the quartiles are 1.75, 2.5, 4.75.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import materialize


def value_frequencies(df: DataFrame, groups: Sequence[str], value: str, out: str = "n_rows") -> DataFrame:
    """Rows per group and value (as DOUBLE), leaving out NULL and NaN values."""
    v = F.col(value).cast("double")
    return df.where(v.isNotNull() & ~F.isnan(v)).groupBy(*groups, v.alias(value)).agg(F.count(F.lit(1)).alias(out))


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group; NULL and NaN values are ignored.

    Returns ``groups`` plus one DOUBLE column per probability (named by ``names``). Groups without
    values, and groups with a NULL key, are absent. ``frequency`` names the column that tells how often
    each value stands, for a table already made by ``value_frequencies``.
    """
    names = list(names) if names else [f"q{i}" for i in range(len(probs))]
    if not groups:
        return exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, names, frequency).drop("_all")
    groups = list(groups)
    counts = df.withColumnRenamed(frequency, "_c") if frequency else value_frequencies(df, groups, value, "_c")
    # stored, so that ranks and partition sums come from the same partitioning
    ranged = materialize(counts.select(*groups, value, "_c").repartitionByRange(*groups, value).withColumn("_part", F.spark_partition_id()))
    parts = ranged.groupBy(*groups, "_part").agg(F.sum("_c").alias("_in_part"))
    of_group = Window.partitionBy(*groups)
    earlier = of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *groups, "_part", F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_before"), F.sum("_in_part").over(of_group).alias("_n")
    )
    running = Window.partitionBy(*groups, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranks = ranged.withColumn("_end", F.sum("_c").over(running)).join(parts, [*groups, "_part"])
    end = F.col("_before") + F.col("_end")

    def at(rank):
        return F.max(F.when((end - F.col("_c") <= rank) & (rank < end), F.col(value)))

    position = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    picked = ranks.groupBy(*groups, "_n").agg(
        *[at(F.floor(x)).alias(f"_lo{i}") for i, x in enumerate(position)], *[at(F.ceil(x)).alias(f"_hi{i}") for i, x in enumerate(position)]
    )
    return picked.select(
        *groups,
        *[(F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * (x - F.floor(x))).alias(names[i]) for i, x in enumerate(position)],
    )
