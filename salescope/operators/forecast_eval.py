"""Scoring issued forecasts against the actual monthly sales of their series.

The actuals are a monthly aggregate of the order lines per state plus the all-states total (state
NULL). That table has one row per series and month, so it is materialized, its size measured and
then broadcast to the forecasts, which are never shuffled for the join. Forecast copies are removed
by a shuffle on forecast_id, which spreads evenly however skewed runs or states are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.numeric import MONEY
from salescope.operators import metrics
from salescope.operators.series import monthly_groups
from salescope.session import bounded_broadcast


def monthly_actuals(lines: DataFrame) -> DataFrame:
    """(state, month_end, actual): per-state monthly sales and the all-states total with state NULL."""
    per_state = monthly_groups(
        lines, ["state"], F.coalesce(F.sum(F.col("sales").cast(MONEY)), F.lit(0).cast(MONEY)).alias("_s")
    )
    total = per_state.groupBy("month_end").agg(F.sum("_s").alias("_s")).select(
        F.lit(None).cast("string").alias("state"), "month_end", "_s"
    )
    return per_state.unionByName(total).select("state", "month_end", F.col("_s").cast("double").alias("actual"))


FORECAST_COLUMNS = ["forecast_id", "run_id", "model", "state", "period", "horizon", "predicted_sales", "made_at"]


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per forecast_id.

    Rows sharing a forecast_id are full copies, so a hash ``distinct`` over the needed columns
    removes them with a map-side partial aggregate (no sort), shuffling only those columns.
    """
    return forecasts.select(*FORECAST_COLUMNS).distinct()


def forecast_errors(forecasts: DataFrame, lines: DataFrame) -> DataFrame:
    """Each distinct forecast with its actual (0 when no line matches) and its error terms."""
    f = distinct_forecasts(forecasts)
    a = bounded_broadcast(monthly_actuals(lines)).withColumnRenamed("state", "_astate")
    joined = f.join(a, f["state"].eqNullSafe(a["_astate"]) & (f["period"] == a["month_end"]), "left")
    y, p = F.coalesce(F.col("actual"), F.lit(0.0)), F.col("predicted_sales")
    return joined.select(
        "forecast_id",
        "run_id",
        "model",
        "state",
        "period",
        "horizon",
        y.alias("actual"),
        p.alias("predicted"),
        metrics.abs_error(y, p).alias("abs_error"),
        metrics.pct_error(y, p).alias("pct_error"),
        metrics.sq_error(y, p).alias("sq_error"),
        "made_at",
    )


def run_scores(errors: DataFrame) -> DataFrame:
    """Scores per model run and series (run_id, state), with the run's model."""
    return errors.groupBy("run_id", "state").agg(
        F.max("model").alias("model"), *metrics.score_columns("actual", "predicted")
    ).select("run_id", "state", "model", "n", "mae", "mape", "rmse")


def horizon_scores(errors: DataFrame) -> DataFrame:
    """Scores per model and forecast horizon, pooled over runs and series."""
    return metrics.scores(errors, ["model", "horizon"], "actual", "predicted")


def leaderboard(scores: DataFrame) -> DataFrame:
    """Per series and model: runs with a score, unweighted means of run scores, rank by mean MAE."""
    agg = scores.groupBy("state", "model").agg(
        F.count("mae").cast("bigint").alias("n_runs"),
        F.avg("mae").alias("mean_mae"),
        F.avg("mape").alias("mean_mape"),
        F.avg("rmse").alias("mean_rmse"),
    )
    w = Window.partitionBy("state").orderBy(F.col("mean_mae").asc_nulls_last(), F.col("model"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))


def latest_runs(scores: DataFrame, errors: DataFrame) -> DataFrame:
    """For each model and series, the scores of the run with the latest issue time (ties: larger run_id)."""
    run_time = errors.groupBy("run_id").agg(F.max("made_at").alias("run_time"))
    s = scores.join(bounded_broadcast(run_time), "run_id")
    best = s.groupBy("model", "state").agg(
        F.max_by(F.struct("run_id", "run_time", "n", "mae", "mape", "rmse"), F.struct("run_time", "run_id")).alias("_b")
    )
    return best.select("model", "state", "_b.*")


def issued_late(forecasts: DataFrame) -> DataFrame:
    """Distinct forecasts issued after their period ended (midnight UTC after the month-end day)."""
    f = distinct_forecasts(forecasts)
    day_us = 86_400_000_000
    end_us = (F.unix_date("period").cast("bigint") + 1) * F.lit(day_us)
    late_us = F.unix_micros("made_at") - end_us
    return f.where(late_us > 0).select(
        "forecast_id", "run_id", "model", "state", "period", "made_at", F.floor(late_us / F.lit(day_us)).cast("int").alias("days_late")
    )


def horizon_bias(errors: DataFrame) -> DataFrame:
    """Per model and horizon: mean signed error (predicted minus actual), mean percentage bias over
    non-zero actuals and the share of forecasts above the actual; forecasts without a prediction
    are left out."""
    has = F.col("predicted").isNotNull()
    signed = F.col("predicted") - F.col("actual")
    return errors.groupBy("model", "horizon").agg(
        F.count_if(has).cast("bigint").alias("n"),
        F.avg(F.when(has, signed)).alias("mean_error"),
        (F.lit(100.0) * F.avg(F.when(has & (F.col("actual") != 0), F.try_divide(signed, F.abs(F.col("actual")))))).alias(
            "mean_pct_error"
        ),
        F.avg(F.when(has, F.when(signed > 0, 1.0).otherwise(0.0))).alias("share_over"),
    )


def best_model_forecasts(errors: DataFrame) -> DataFrame:
    """Per series and period, the newest forecast of the model that had forecast the series best before.

    Forecasts without a prediction, or issued after their period ended, take no part. Models are compared by
    their mean absolute error over earlier periods; those without any come last, ties go by name.
    """
    ended_us = (F.unix_date("period").cast("bigint") + 1) * F.lit(86_400_000_000)
    usable = errors.where(F.col("predicted").isNotNull() & (F.unix_micros("made_at") <= ended_us))
    # one row per series, model and period from here on
    months = usable.groupBy("state", "model", "period").agg(
        F.count("*").alias("_n"),
        F.sum("abs_error").alias("_total"),
        F.max_by(F.struct("forecast_id", "predicted", "actual", "abs_error"), F.struct("made_at", "forecast_id")).alias("_newest"),
    )
    earlier = Window.partitionBy("state", "model").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    n_past = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    rated = months.withColumn("n_past", n_past).withColumn("past_mae", F.try_divide(F.sum("_total").over(earlier), F.col("n_past")))
    choice = F.struct("model", "n_past", "past_mae", "_newest")
    best = rated.groupBy("state", "period").agg(F.min_by(choice, F.struct(F.col("past_mae").isNull(), "past_mae", "model")).alias("_b"))
    return best.select("state", "period", "_b.model", "_b._newest.forecast_id", "_b.n_past", "_b.past_mae", "_b._newest.predicted", "_b._newest.actual", "_b._newest.abs_error")
