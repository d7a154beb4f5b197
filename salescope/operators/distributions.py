"""Distributions: shared-bin histograms by group, Gaussian kernel density curves and 2-D bin counts.

Bin edges come from a one-row aggregate (count, range and exact quartiles), so every row is binned by
plain arithmetic in the same stage as the partial count. The kernel density sums over rows within
each task before any shuffle; only (group, grid point) partial sums move.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.quantiles import exact_quantiles, value_frequencies
from salescope.session import bounded_broadcast, materialize

KDE_POINTS = 200


def spread_rows(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cores when the input has fewer partitions than cores.

    Used before CPU-heavy per-row expansions; a large input already has many partitions and is
    left as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _num(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def shared_bins(df: DataFrame, value: str) -> dict:
    """Bin layout over all non-NULL values: lo, hi, count b and width.

    The wanted width is the smaller of Sturges' (range / (log2 N + 1)) and Freedman-Diaconis'
    (2 IQR N^(-1/3), used only when IQR > 0); b = ceil(range / wanted width), b = 1 for a constant column.
    ``width`` is that of the bins as drawn, range / b.
    Returns plain numbers: the layout is a single aggregated row.
    """
    vals = materialize(value_frequencies(df, [], value))
    stats = vals.agg(F.sum("n_rows").alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    n, lo, hi = stats["n"], stats["lo"], stats["hi"]
    if not n:
        return {"n": 0, "lo": None, "hi": None, "b": 0, "width": 0.0}
    q = exact_quantiles(vals, [], value, [0.25, 0.75], ["q1", "q3"], frequency="n_rows").first()
    iqr = q["q3"] - q["q1"]
    if hi == lo:
        return {"n": n, "lo": lo, "hi": hi, "b": 1, "width": 0.0}
    sturges = (hi - lo) / (math.log2(n) + 1.0)
    width = min(sturges, 2.0 * iqr * n ** (-1.0 / 3.0)) if iqr > 0 else sturges
    b = max(1, math.ceil((hi - lo) / width))
    return {"n": n, "lo": lo, "hi": hi, "b": b, "width": (hi - lo) / b}


def bin_index(x: Column, lo: float, hi: float, b: int) -> Column:
    """1-based bin of x among b equal bins on [lo, hi]; bins are [left, right) except the last.

    The first guess from arithmetic is corrected against the edges i * step + lo, so values that sit
    on an edge land on the side the edges say.
    """
    if b <= 1 or hi == lo:
        return F.lit(1)
    step = (hi - lo) / b
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(step)), F.lit(0)), F.lit(b - 1))
    left = guess * F.lit(step) + F.lit(lo)
    right = F.when(guess + 1 >= b, F.lit(hi)).otherwise((guess + 1) * F.lit(step) + F.lit(lo))
    fixed = (
        F.when(x < left, guess - 1)
        .when((x >= right) & (guess + 1 < b), guess + 1)
        .otherwise(guess)
    )
    return (fixed + 1).cast("int")


def grouped_histogram(df: DataFrame, value: str, groupings: Sequence[str]) -> DataFrame:
    """Counts of ``value`` on shared bins for every grouping column and group value, empty bins as 0.

    Columns: grouping, group_value, bin, bin_lo, bin_hi, n.
    """
    layout = shared_bins(df, value)
    b, lo, hi = layout["b"], layout["lo"], layout["hi"]
    spark = df.sparkSession
    if not b:
        return spark.createDataFrame([], "grouping string, group_value string, bin int, bin_lo double, bin_hi double, n bigint")
    step = (hi - lo) / b
    x = _num(value)
    binned = df.where(x.isNotNull()).select(bin_index(x, lo, hi, b).alias("bin"), *[F.col(g).cast("string").alias(g) for g in groupings])
    labelled = binned.select(
        "bin",
        F.explode(F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).alias("group_value")) for g in groupings])).alias("_g"),
    ).where(F.col("_g.group_value").isNotNull())
    counts = labelled.groupBy(F.col("_g.grouping").alias("grouping"), F.col("_g.group_value").alias("group_value"), "bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    present = counts.select("grouping", "group_value").distinct()
    grid = present.select("grouping", "group_value", F.explode(F.sequence(F.lit(1), F.lit(b))).alias("bin"))

    def edge(i: Column) -> Column:
        return F.when(i >= b, F.lit(hi)).otherwise(i.cast("double") * F.lit(step) + F.lit(lo))

    return grid.join(counts, ["grouping", "group_value", "bin"], "left").select(
        "grouping",
        "group_value",
        "bin",
        edge(F.col("bin") - 1).alias("bin_lo"),
        edge(F.col("bin")).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def grouped_kde(df: DataFrame, value: str, group: str, scale_width: float, points: int = KDE_POINTS) -> DataFrame:
    """Gaussian KDE of ``value`` per group on ``points`` grid points from the group's min to max,
    with Scott's bandwidth s * n^(-1/5), scaled to counts: y = f(x) * n * scale_width.

    Groups with fewer than two values or zero spread are left out.
    """
    rows = df.select(F.col(group), _num(value).alias("_x")).where(F.col(group).isNotNull())
    # equal values share one kernel, weighted by their number
    vals = materialize(value_frequencies(rows, [group], "_x", "_c"))
    means = vals.groupBy(group).agg(
        F.sum("_c").alias("_n"), (F.sum(F.col("_c") * F.col("_x")) / F.sum("_c")).alias("_m"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
    ).where("_n >= 2 AND _lo < _hi")
    squares = F.sum(F.col("_c") * (F.col("_x") - F.col("_m")) ** 2)
    per = vals.join(bounded_broadcast(means), group).groupBy(group, "_n", "_lo", "_hi").agg(F.sqrt(squares / (F.col("_n") - 1)).alias("_s"))
    per = per.withColumn("_bw", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    joined = spread_rows(vals).join(bounded_broadcast(per), group)
    grid_x = F.col("_lo") + F.col("_j").cast("double") * (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    u = (F.col("_gx") - F.col("_x")) / F.col("_bw")
    kernel = F.exp(F.lit(-0.5) * u * u) / F.lit(math.sqrt(2.0 * math.pi))
    expanded = joined.select(
        group, "_n", "_bw", "_x", "_c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("_j"), "_lo", "_hi"
    ).withColumn("_gx", grid_x)
    sums = expanded.groupBy(group, "_j", "_gx", "_n", "_bw").agg(F.sum(F.col("_c") * kernel).alias("_k"))
    density = F.col("_k") / (F.col("_n") * F.col("_bw"))
    return sums.select(
        group,
        F.col("_j").cast("int").alias("point"),
        F.col("_gx").alias("x"),
        (density * F.col("_n") * F.lit(float(scale_width))).alias("y"),
    )


def pair_grid(df: DataFrame, columns: Sequence[str], hue: str, bins: int = 10) -> DataFrame:
    """2-D bin counts of every column pair (x before y) by ``hue``; each column gets ``bins`` equal bins
    over its own [min, max] (a constant column puts every value in bin 1)."""
    cols = list(columns)
    ranges = df.agg(*[F.min(_num(c)).alias(f"{c}__lo") for c in cols], *[F.max(_num(c)).alias(f"{c}__hi") for c in cols]).first()
    binned = {}
    for c in cols:
        lo, hi = ranges[f"{c}__lo"], ranges[f"{c}__hi"]
        if lo is None:
            binned[c] = F.lit(None).cast("int")
        else:
            binned[c] = F.when(_num(c).isNotNull(), bin_index(_num(c), lo, hi, bins if hi > lo else 1))
    # rows are counted per combination of all bins first, so only these few cells are spread over the pairs
    rows = df.where(F.col(hue).isNotNull()).select(F.col(hue), *[binned[c].alias(f"_bin_{c}") for c in cols])
    pairs = [
        F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(f"_bin_{a}").alias("x_bin"), F.col(f"_bin_{b}").alias("y_bin"))
        for i, a in enumerate(cols)
        for b in cols[i + 1 :]
    ]
    cells = rows.groupBy(F.col(hue), *[f"_bin_{c}" for c in cols]).agg(F.count(F.lit(1)).alias("_c"))
    exploded = cells.select(F.col(hue), "_c", F.explode(F.array(*pairs)).alias("_p"))
    return (
        exploded.where(F.col("_p.x_bin").isNotNull() & F.col("_p.y_bin").isNotNull())
        .groupBy(F.col("_p.x_col").alias("x_col"), F.col("_p.y_col").alias("y_col"), F.col(hue), F.col("_p.x_bin").alias("x_bin"), F.col("_p.y_bin").alias("y_bin"))
        .agg(F.sum("_c").alias("n"))
    )
