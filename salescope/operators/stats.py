"""Correlation and group-difference tests.

Statistics come from mergeable moments (counts, sums of squares and cross-products), so each test is
a partial aggregate over the rows followed by a little arithmetic on one row per group. Only the
final rows call the incomplete beta function for p-values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import beta_upper_f_p, t_test_p_from_r
from salescope.operators.quantiles import exact_quantiles, value_frequencies
from salescope.session import bounded_broadcast, materialize

ALPHA = 0.05


def _num(c: str) -> Column:
    """The column as DOUBLE with NaN turned into NULL."""
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _r_from_moments(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    # clamp rounding overshoot; greatest/least skip NULLs, so the guard goes outside
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(sxy, F.sqrt(sxx * syy))))
    return F.when((n >= 2) & (sxx > 0) & (syy > 0), r)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over pairwise-complete rows: (x_col, y_col, n, r).

    One small pass finds each column's mean; the main pass then sums, per pair, the shifted values
    (value - mean), their squares and cross-products over the rows where both are present. Plain
    sums keep the whole aggregate in generated code, and shifting by the mean keeps the
    sums-of-squares form numerically stable.
    """
    cols = list(columns)
    # NaN-to-NULL once per column, so each pairwise sum reads a plain column
    clean = df.select(*[_num(c).alias(c) for c in cols])
    means = clean.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shifted = clean.select(*[(F.col(c) - F.lit(means[c] or 0.0)).alias(c) for c in cols])
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            tag = f"{a}__{b}"
            pairs.append((a, b, tag))
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [
                F.count_if(both).alias(f"{tag}__n"),
                F.sum(x).alias(f"{tag}__sx"),
                F.sum(y).alias(f"{tag}__sy"),
                F.sum(x * x).alias(f"{tag}__sxx"),
                F.sum(y * y).alias(f"{tag}__syy"),
                F.sum(x * y).alias(f"{tag}__sxy"),
                (F.min(x) < F.max(x)).alias(f"{tag}__x_varies"),
                (F.min(y) < F.max(y)).alias(f"{tag}__y_varies"),
            ]
    wide = shifted.agg(*aggs)
    rows = []
    for a, b, tag in pairs:
        n = F.col(f"{tag}__n")
        sx, sy = F.col(f"{tag}__sx"), F.col(f"{tag}__sy")
        cxx = F.col(f"{tag}__sxx") - F.try_divide(sx * sx, n)
        cyy = F.col(f"{tag}__syy") - F.try_divide(sy * sy, n)
        cxy = F.col(f"{tag}__sxy") - F.try_divide(sx * sy, n)
        # rounding can leave a constant column a little variance
        r = F.when(F.col(f"{tag}__x_varies") & F.col(f"{tag}__y_varies"), _r_from_moments(cxy, cxx, cyy, n))
        if a == b:
            r = F.when(r.isNotNull(), F.lit(1.0))
        rows.append(F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), n.cast("bigint").alias("n"), r.alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("x_col"), F.lit(a).alias("y_col"), n.cast("bigint").alias("n"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def pearson_test(df: DataFrame, x: str, y: str, r_name: str = "r") -> DataFrame:
    """One row: n complete pairs, Pearson r and its two-sided p-value."""
    m = df.agg(
        F.regr_count(_num(y), _num(x)).cast("bigint").alias("n"),
        F.regr_sxx(_num(y), _num(x)).alias("sxx"),
        F.regr_syy(_num(y), _num(x)).alias("syy"),
        F.regr_sxy(_num(y), _num(x)).alias("sxy"),
    )
    r = _r_from_moments(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col("n"))
    return m.select("n", r.alias(r_name)).select("n", r_name, t_test_p_from_r(F.col(r_name), F.col("n")).alias("p_value"))


def average_ranks(values: DataFrame, column: str, out: str) -> DataFrame:
    """Rank of every distinct value among all rows (1-based), ties given their mean rank.

    Distinct values are range-partitioned and counted; running counts are computed per range
    partition, and partition offsets come from the small table of partition totals, so no single
    task sorts the whole column.
    """
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("_c"))
    ranged = materialize(counts.repartitionByRange(column).withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(F.sum("_c").alias("_pc"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_pc").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    w = Window.partitionBy("_part").orderBy(column).rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(bounded_broadcast(offsets), "_part").withColumn("_cum", F.col("_off") + F.sum("_c").over(w))
    return ranked.select(column, (F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / F.lit(2.0)).alias(out))


def spearman_test(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n complete pairs, Spearman rho (Pearson r of mean-tied ranks) and its p-value."""
    pairs = df.select(_num(x).alias(x), _num(y).alias(y)).where(F.col(x).isNotNull() & F.col(y).isNotNull())
    rx = bounded_broadcast(average_ranks(pairs.select(x), x, "_rx"))
    ry = bounded_broadcast(average_ranks(pairs.select(y), y, "_ry"))
    ranked = pairs.join(rx, x).join(ry, y)
    return pearson_test(ranked, "_rx", "_ry", r_name="rho")


def group_moments(df: DataFrame, groupings: Sequence[str], value: str) -> DataFrame:
    """Per grouping column and group value, the moments both group tests need, in one pass over the rows.

    Rows are counted per grouping, group and value. From these counts come the exact medians and, per
    group: n, the mean and within-sum of squares of z = |value - group median| (Levene) and the mean
    and variance of the value (Welch). The result has one row per group, materialized for both tests.
    """
    labels = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(g).cast("string").alias("_g")) for g in groupings])
    long = df.select(_num(value).alias("_v"), F.explode(labels).alias("_k")).select("_k.grouping", "_k._g", "_v").where(F.col("_g").isNotNull())
    keys = ["grouping", "_g"]
    counts = materialize(value_frequencies(long, keys, "_v", "_c"))
    med = exact_quantiles(counts, keys, "_v", [0.5], ["_med"], frequency="_c")
    z = counts.join(bounded_broadcast(med), keys).withColumn("_z", F.abs(F.col("_v") - F.col("_med")))
    means = z.groupBy(*keys).agg(
        F.sum("_c").alias("_n"), (F.sum(F.col("_c") * F.col("_z")) / F.sum("_c")).alias("_zi"), (F.sum(F.col("_c") * F.col("_v")) / F.sum("_c")).alias("_m")
    )
    # squares are taken around the means, which keeps their sums exact for large values
    spread = z.join(bounded_broadcast(means), keys).groupBy(*keys, "_n", "_zi", "_m").agg(
        F.sum(F.col("_c") * (F.col("_z") - F.col("_zi")) ** 2).alias("_ssi"),
        F.sum(F.col("_c") * (F.col("_v") - F.col("_m")) ** 2).alias("_ssv"),
        (F.min("_v") < F.max("_v")).alias("_varies"),
    )
    variance = F.when(F.col("_n") > 1, F.when(F.col("_varies"), F.col("_ssv") / (F.col("_n") - 1)).otherwise(F.lit(0.0)))
    return materialize(spread.select(*keys, "_n", "_zi", "_ssi", "_m", variance.alias("_s2")))


def _levene(per: DataFrame, alpha: float) -> DataFrame:
    tot = per.groupBy("grouping").agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum("_n").alias("_ntotal"),
        (F.sum(F.col("_n") * F.col("_zi")) / F.sum("_n")).alias("_zbar"),
    )
    s = (
        per.join(F.broadcast(tot), "grouping")
        .groupBy("grouping")
        .agg(
            F.first("_k").alias("k"),
            F.first("_ntotal").alias("N"),
            F.sum(F.col("_n") * (F.col("_zi") - F.col("_zbar")) ** 2).alias("between"),
            F.sum("_ssi").alias("within"),
        )
    )
    k, n = F.coalesce(F.col("k"), F.lit(0)).cast("bigint"), F.coalesce(F.col("N"), F.lit(0)).cast("bigint")
    valid = (k >= 2) & (n > k) & (F.col("within") > 0)
    w = F.when(valid, F.try_divide((n - k) * F.col("between"), (k - 1) * F.col("within")))
    out = s.select("grouping", k.alias("n_groups"), n.alias("n"), w.alias("w"), (k - 1).alias("df1"), (n - k).alias("df2"))
    p = beta_upper_f_p(F.col("w"), F.col("df1").cast("double"), F.col("df2").cast("double"))
    out = out.withColumn("p_value", F.when(F.col("w").isNotNull(), p))
    return out.withColumn("variances_differ", F.col("p_value") < alpha)


def _welch(per: DataFrame) -> DataFrame:
    usable = (F.col("_n") >= 2) & (F.col("_s2") > 0)
    excluded = per.groupBy("grouping").agg(F.count_if(~usable).cast("bigint").alias("n_excluded"))
    kept = per.where(usable).withColumn("_w", F.col("_n") / F.col("_s2"))
    tot = kept.groupBy("grouping").agg(
        F.count(F.lit(1)).alias("_k"),
        F.sum("_w").alias("_wsum"),
        (F.sum(F.col("_w") * F.col("_m")) / F.sum("_w")).alias("_mu"),
        (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_grand"),
    )
    s = (
        kept.join(F.broadcast(tot), "grouping")
        .groupBy("grouping")
        .agg(
            F.first("_k").alias("k"),
            F.sum(F.col("_w") * (F.col("_m") - F.col("_mu")) ** 2).alias("a"),
            F.sum((1 - F.col("_w") / F.col("_wsum")) ** 2 / (F.col("_n") - 1)).alias("b"),
            F.sum(F.col("_n") * (F.col("_m") - F.col("_grand")) ** 2).alias("ssb"),
            F.sum((F.col("_n") - 1) * F.col("_s2")).alias("ssw"),
        )
    )
    s = excluded.join(s, "grouping", "left")
    k = F.coalesce(F.col("k"), F.lit(0)).cast("bigint")
    lam = F.try_divide(3 * F.col("b"), k * k - 1)
    f = F.try_divide(F.col("a") / (k - 1), 1 + 2 * lam * (k - 2) / 3)
    ok = k >= 2
    out = s.select(
        "grouping",
        k.alias("n_groups"),
        "n_excluded",
        F.when(ok, f).alias("f"),
        (k - 1).alias("df1"),
        F.when(ok, F.try_divide(F.lit(1.0), lam)).alias("df2"),
        F.when(ok, F.try_divide(F.col("ssb"), F.col("ssb") + F.col("ssw"))).alias("effect_size"),
    )
    return out.withColumn("p_value", beta_upper_f_p(F.col("f"), F.col("df1").cast("double"), F.col("df2")))


def group_tests(df: DataFrame, groupings: Sequence[str], value: str, alpha: float = ALPHA) -> DataFrame:
    """Levene and Welch statistics for every grouping column, from one shared pass over the rows.

    One row per requested grouping, also when it has no values (zero groups, NULL statistics).
    """
    per = group_moments(df, groupings, value)
    lev = _levene(per, alpha)
    wel = _welch(per).select(
        "grouping",
        F.col("n_groups").alias("welch_n_groups"),
        "n_excluded",
        "f",
        F.col("df1").alias("welch_df1"),
        F.col("df2").alias("welch_df2"),
        F.col("p_value").alias("welch_p"),
        "effect_size",
    )
    names = df.sparkSession.createDataFrame([(g,) for g in groupings], "grouping string")
    return names.join(lev, "grouping", "left").join(wel, "grouping", "left")


def levene_test(df: DataFrame, group: str, value: str, alpha: float = ALPHA) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test of equal variances across groups; one row."""
    t = group_tests(df, [group], value, alpha)
    k = F.coalesce(F.col("n_groups"), F.lit(0)).cast("bigint")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return t.select(
        k.alias("n_groups"), n.alias("n"), "w", (k - 1).alias("df1"), (n - k).alias("df2"), "p_value", "variances_differ"
    )


def welch_anova(df: DataFrame, group: str, value: str) -> DataFrame:
    """Welch's test of equal means under unequal variances, with effect size; one row.

    Groups with one value or zero variance cannot be weighted and are excluded (and counted).
    """
    t = group_tests(df, [group], value)
    k = F.coalesce(F.col("welch_n_groups"), F.lit(0)).cast("bigint")
    return t.select(
        k.alias("n_groups"),
        F.coalesce(F.col("n_excluded"), F.lit(0)).cast("bigint").alias("n_excluded"),
        "f",
        (k - 1).alias("df1"),
        F.col("welch_df2").alias("df2"),
        F.col("welch_p").alias("p_value"),
        "effect_size",
    )


def group_difference_report(df: DataFrame, groupings: Sequence[str], value: str, alpha: float = ALPHA) -> DataFrame:
    """One row per grouping column with the Levene and Welch statistics and their 5% flags."""
    t = group_tests(df, groupings, value, alpha)
    return t.select(
        "grouping",
        F.col("w").alias("levene_w"),
        F.col("p_value").alias("levene_p"),
        (F.col("p_value") < alpha).alias("variances_differ"),
        F.col("f").alias("welch_f"),
        "welch_p",
        (F.col("welch_p") < alpha).alias("means_differ"),
    )
