"""Whether one forecast model is better than another, judged on what both have forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.numeric import t_two_sided_p


def compare_models(errors: DataFrame, alpha: float = 0.05) -> DataFrame:
    """One row for every two models with common cases; a case is a series, period and horizon.

    A model's error in a case is the mean percentage error of its forecasts there. Differences are averaged per
    period first, as the series of one month rise and fall together, and a t-test over the periods decides.
    Forecasts without a percentage error, or issued after their period, take no part.
    """
    in_time = F.unix_micros("made_at") <= (F.unix_date("period").cast("long") + 1) * 86_400_000_000
    case = ["state", "period", "horizon"]
    means = errors.where(F.col("pct_error").isNotNull() & in_time).groupBy(*case, "model").agg(F.avg("pct_error").alias("error"))
    # as many entries in a case as there are models
    rivals = means.groupBy(*case).agg(F.collect_list(F.struct("model", "error")).alias("all")).where(F.size("all") > 1)
    pairs = rivals.select("period", "all", F.explode("all").alias("a")).select("period", "a", F.explode(F.filter("all", lambda b: b["model"] > F.col("a.model"))).alias("b"))
    diff = F.col("a.error") - F.col("b.error")
    months = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), "period").agg(
        F.count("*").alias("n"), F.count_if(diff < 0).alias("wins"), F.avg(diff).alias("diff")
    )
    found = months.groupBy("model_a", "model_b").agg(
        F.sum("n").alias("n_cases"), F.sum("wins").alias("a_wins"), F.count("*").alias("n_periods"), F.avg("diff").alias("mean_diff"),
        F.when(F.min("diff") < F.max("diff"), F.stddev_samp("diff")).alias("spread"),
    )
    found = found.withColumn("t", F.col("mean_diff") / (F.col("spread") / F.sqrt("n_periods")))
    found = found.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("n_periods") - 1))
    better = F.when(F.col("p_value") < alpha, F.when(F.col("mean_diff") < 0, F.col("model_a")).otherwise(F.col("model_b")))
    return found.select("model_a", "model_b", "n_cases", "a_wins", "n_periods", "mean_diff", "t", "p_value", better.alias("better"))
