"""Prediction ranges from the errors that were known when a forecast was issued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import bounded_broadcast, materialize

DAY_US = 86_400_000_000
#: Ratios are counted in bins of half a percent; only the bins that hold a wanted quantile are looked at value by value.
BINS_PER_E = 200
_ZERO = 1_000_000


def _bin(ratio: Column) -> Column:
    """Number of the bin of a ratio; larger ratios never have a smaller number."""
    size = F.floor(F.ln(F.abs(ratio)) * BINS_PER_E) + _ZERO
    return F.when(ratio > 0, size).when(ratio < 0, -size).otherwise(F.lit(0).cast("long"))


def _known_quantiles(usable: DataFrame, low: float, high: float) -> DataFrame:
    """(model, horizon, known_until, n_errors, low, high): exact quantiles of the ratios of all periods up to ``known_until``.

    Every error counts for all later months, but no error row is copied for them: the months share counts per
    bin, which tell the few bins where the quantiles lie.
    """
    series = ["model", "horizon"]
    counts = usable.groupBy(*series, "period", "bin").agg(F.count("*").alias("n"))
    until = usable.where("known_until IS NOT NULL").select(*series, "known_until").distinct()
    sums = counts.join(bounded_broadcast(until), series).where("period <= known_until").groupBy(*series, "known_until", "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*series, "known_until")
    placed = sums.withColumn("n_errors", F.sum("n").over(whole)).withColumn("before", F.sum("n").over(whole.orderBy("bin")) - F.col("n"))
    ranks = []
    for name, q in (("low", low), ("high", high)):
        place = F.lit(q) * (F.col("n_errors") - 1)
        ranks += [F.struct(F.lit(name).alias("end"), (r - F.col("before")).alias("at"), share.alias("share")) for r, share in ((F.floor(place), 1 - (place - F.floor(place))), (F.ceil(place), place - F.floor(place)))]
    wanted = placed.select(*series, "known_until", "bin", "n_errors", "n", F.explode(F.array(*ranks)).alias("w")).where("w.at >= 0 AND w.at < n").select(*series, "known_until", "bin", "n_errors", "w.*")
    wanted = bounded_broadcast(wanted)
    near = usable.join(wanted.select(*series, "known_until", "bin").distinct().withColumnRenamed("known_until", "until"), [*series, "bin"]).where("period <= until")
    values = near.groupBy(*series, "until", "bin", "ratio").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*series, "until", "bin").orderBy("ratio"))
    values = values.withColumn("upto", upto).withColumnRenamed("until", "known_until")
    found = values.join(wanted, [*series, "known_until", "bin"]).where("at < upto AND at >= upto - n")
    ends = [F.sum(F.when(F.col("end") == end, F.col("ratio") * F.col("share"))).alias(end) for end in ("low", "high")]
    return found.groupBy(*series, "known_until").agg(F.max("n_errors").alias("n_errors"), *ends)


def forecast_ranges(errors: DataFrame, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Every usable forecast with the range that earlier errors of its model and horizon suggest.

    An error is the ratio of actual to predicted sales. It is known from the day after its period, in UTC. Forecasts
    that are not above zero, or issued after their period, are left out. Without known errors there is no range.
    """
    issued_day = F.floor(F.unix_micros("made_at") / F.lit(DAY_US))
    usable = errors.where((F.col("predicted") > 0) & (F.unix_micros("made_at") <= (F.unix_date("period").cast("long") + 1) * DAY_US))
    usable = materialize(usable.withColumn("ratio", F.col("actual") / F.col("predicted")))
    months = F.lit([r.period for r in usable.select("period").distinct().collect()] or None).cast("array<date>")  # a few hundred at most
    known_until = F.array_max(F.filter(months, lambda m: F.unix_date(m) < issued_day))
    usable = usable.withColumn("known_until", known_until).withColumn("bin", _bin(F.col("ratio")))
    ranges = bounded_broadcast(_known_quantiles(usable, low, high))
    lower, upper = F.col("predicted") * F.col("low"), F.col("predicted") * F.col("high")
    return usable.join(ranges, ["model", "horizon", "known_until"], "left").select(
        "forecast_id", "model", "state", "period", "horizon", F.col("predicted").alias("predicted_sales"),
        F.coalesce("n_errors", F.lit(0)).cast("long").alias("n_errors"), lower.alias("lower"), upper.alias("upper"), "actual", F.col("actual").between(lower, upper).alias("inside"),
    )
