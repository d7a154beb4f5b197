"""Jobs that score issued forecasts against actual monthly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import forecast_eval as fe
from salescope.operators.forecast_ranges import forecast_ranges
from salescope.operators.model_comparison import compare_models
from salescope.plans.monthly import COUNTED_LINES_SQL
from salescope.session import run_folder
from salescope.sources import SCORES_SCHEMA, read_forecasts, read_order_lines
from salescope.sources.files import read_json, write_json, write_parquet


def _errors(spark: SparkSession, folder: str) -> DataFrame:
    return fe.forecast_errors(read_forecasts(spark, folder), read_order_lines(spark, folder))


FORECAST_ERRORS_SQL = f"""WITH {COUNTED_LINES_SQL.strip()},
ps AS (SELECT state, last_day(order_day) AS month_end, coalesce(sum(sales::DECIMAL(38,4)), 0) AS s FROM valid GROUP BY ALL),
act AS (SELECT state, month_end, s::DOUBLE AS actual FROM ps
        UNION ALL SELECT NULL, month_end, sum(s)::DOUBLE FROM ps GROUP BY month_end),
f AS (SELECT * FROM forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id) = 1),
e AS (SELECT f.forecast_id, f.run_id, f.model, f.state, f.period, f.horizon, coalesce(a.actual, 0.0) AS actual,
             f.predicted_sales AS predicted, f.made_at
      FROM f LEFT JOIN act a ON f.state IS NOT DISTINCT FROM a.state AND f.period = a.month_end)
SELECT *, abs(actual - predicted) AS abs_error,
  CASE WHEN actual <> 0 THEN 100.0 * abs(actual - predicted) / abs(actual) END AS pct_error,
  (actual - predicted) * (actual - predicted) AS sq_error
FROM e"""

FORECAST_ACTUAL_VS_PREDICTED_SQL = f"""SELECT forecast_id, run_id, model, state, period, horizon, actual, predicted,
  abs_error, pct_error, sq_error FROM ({FORECAST_ERRORS_SQL})"""


def forecast_actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct forecast beside the actual sales of its series and month, with its errors."""
    return _errors(spark, folder).drop("made_at")


_SCORE_SQL = """count(predicted)::BIGINT AS n, avg(abs_error) AS mae,
  100.0 * avg(CASE WHEN actual <> 0 THEN abs((actual - predicted) / actual) END) AS mape,
  sqrt(avg(sq_error)) AS rmse"""

FORECAST_SCORES_SQL = f"""SELECT run_id, state, max(model) AS model, {_SCORE_SQL}
FROM ({FORECAST_ERRORS_SQL}) GROUP BY run_id, state"""
FORECAST_MAE_SQL = f"SELECT run_id, state, n, mae FROM ({FORECAST_SCORES_SQL})"
FORECAST_MAPE_SQL = f"SELECT run_id, state, n, mape FROM ({FORECAST_SCORES_SQL})"
FORECAST_RMSE_SQL = f"SELECT run_id, state, n, rmse FROM ({FORECAST_SCORES_SQL})"


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return fe.run_scores(_errors(spark, folder))


def forecast_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of each model run's forecasts per series."""
    return _scores(spark, folder).select("run_id", "state", "n", "mae")


def forecast_mape(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute percentage error (non-zero actuals) of each run's forecasts per series."""
    return _scores(spark, folder).select("run_id", "state", "n", "mape")


def forecast_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of each model run's forecasts per series."""
    return _scores(spark, folder).select("run_id", "state", "n", "rmse")


def forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores per run and series, saved as UTF-8 JSON records (replacing earlier output)."""
    scores = _scores(spark, folder)
    write_json(scores, f"{run_folder(spark, 'forecast_scores')}/scores")
    return scores


def scores_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the forecast scores as JSON records and read them back with the declared schema."""
    path = f"{run_folder(spark, 'scores_json')}/scores"
    write_json(_scores(spark, folder), path)
    return read_json(spark, path, SCORES_SCHEMA)


FORECAST_SCORES_BY_HORIZON_SQL = f"""SELECT model, horizon, {_SCORE_SQL}
FROM ({FORECAST_ERRORS_SQL}) GROUP BY model, horizon"""


def forecast_scores_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of each model by months ahead, pooled over runs and series."""
    return fe.horizon_scores(_errors(spark, folder))


MODEL_LEADERBOARD_SQL = f"""SELECT state, model, count(mae)::BIGINT AS n_runs, avg(mae) AS mean_mae, avg(mape) AS mean_mape,
  avg(rmse) AS mean_rmse,
  row_number() OVER (PARTITION BY state ORDER BY avg(mae) ASC NULLS LAST, model)::INTEGER AS rank
FROM ({FORECAST_SCORES_SQL}) GROUP BY state, model"""


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Models ranked per series by the unweighted mean of their runs' scores."""
    return fe.leaderboard(_scores(spark, folder))


LATEST_RUN_SCORES_SQL = f"""WITH e AS ({FORECAST_ERRORS_SQL}),
rt AS (SELECT run_id, max(made_at) AS run_time FROM e GROUP BY run_id),
s AS (SELECT s.*, rt.run_time FROM ({FORECAST_SCORES_SQL}) s JOIN rt USING (run_id))
SELECT model, state, run_id, run_time, n, mae, mape, rmse FROM s
QUALIFY row_number() OVER (PARTITION BY model, state ORDER BY run_time DESC, run_id DESC) = 1"""


def latest_run_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the most recent run of each model and series."""
    errors = _errors(spark, folder)
    return fe.latest_runs(fe.run_scores(errors), errors)


FORECASTS_ISSUED_LATE_SQL = """WITH f AS (SELECT * FROM forecasts QUALIFY row_number() OVER (PARTITION BY forecast_id) = 1)
SELECT forecast_id, run_id, model, state, period, made_at,
  floor((epoch_us(made_at) - (epoch_us((period + 1)::TIMESTAMP))) / 86400000000)::INTEGER AS days_late
FROM f WHERE epoch_us(made_at) > epoch_us((period + 1)::TIMESTAMP)"""


def forecasts_issued_late(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts issued after the month they forecast had ended."""
    return fe.issued_late(read_forecasts(spark, folder))


FORECAST_BIAS_BY_MODEL_SQL = f"""SELECT model, horizon, count(predicted)::BIGINT AS n,
  avg(predicted - actual) AS mean_error,
  100.0 * avg(CASE WHEN actual <> 0 THEN (predicted - actual) / abs(actual) END) AS mean_pct_error,
  avg(CASE WHEN predicted IS NULL THEN NULL WHEN predicted - actual > 0 THEN 1.0 ELSE 0.0 END) AS share_over
FROM ({FORECAST_ERRORS_SQL}) GROUP BY model, horizon"""


def forecast_bias_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Systematic over- or under-forecasting of each model by horizon, which absolute errors hide."""
    return fe.horizon_bias(_errors(spark, folder))


BEST_MODEL_FORECASTS_SQL = f"""WITH u AS (SELECT * FROM ({FORECAST_ERRORS_SQL})
  WHERE predicted IS NOT NULL AND epoch_us(made_at) <= epoch_us((period + 1)::TIMESTAMP)),
c AS (SELECT DISTINCT state, period, model FROM u),
r AS (SELECT c.state, c.period, c.model, count(p.forecast_id)::BIGINT AS n_past, avg(p.abs_error) AS past_mae
      FROM c LEFT JOIN u p ON p.state IS NOT DISTINCT FROM c.state AND p.model = c.model AND p.period < c.period GROUP BY ALL),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY state, period ORDER BY past_mae NULLS LAST, model) = 1)
SELECT b.state, b.period, b.model, u.forecast_id, b.n_past, b.past_mae, u.predicted, u.actual, u.abs_error
FROM b JOIN u ON u.state IS NOT DISTINCT FROM b.state AND u.period = b.period AND u.model = b.model
QUALIFY row_number() OVER (PARTITION BY b.state, b.period ORDER BY u.made_at DESC, u.forecast_id DESC) = 1"""


def best_model_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast to publish for every series and month, from the model that had done best so far; saved as a table."""
    path = f"{run_folder(spark, 'best_model_forecasts')}/forecasts"
    write_parquet(fe.best_model_forecasts(_errors(spark, folder)), path)
    return spark.read.parquet(path)


FORECAST_INTERVALS_SQL = f"""WITH u AS (SELECT *, actual / predicted AS ratio FROM ({FORECAST_ERRORS_SQL})
  WHERE predicted > 0 AND epoch_us(made_at) <= epoch_us((period + 1)::TIMESTAMP)),
r AS (SELECT f.forecast_id, count(p.forecast_id)::BIGINT AS n_errors,
        quantile_cont(p.ratio, 0.1) AS low, quantile_cont(p.ratio, 0.9) AS high
      FROM u f LEFT JOIN u p ON p.model = f.model AND p.horizon = f.horizon
        AND epoch_us((p.period + 1)::TIMESTAMP) <= epoch_us(f.made_at) GROUP BY f.forecast_id)
SELECT u.forecast_id, model, state, period, horizon, predicted AS predicted_sales, n_errors,
  predicted * low AS lower, predicted * high AS upper, actual, actual BETWEEN predicted * low AND predicted * high AS inside
FROM u JOIN r USING (forecast_id)"""


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Every issued forecast with the 80% range that the errors known at that time suggest."""
    return forecast_ranges(_errors(spark, folder))


# all but the p-value and the better model, which need Student's distribution
MODEL_COMPARISON_SQL = f"""WITH c AS (SELECT state, period, horizon, model, avg(pct_error) AS e FROM ({FORECAST_ERRORS_SQL})
  WHERE pct_error IS NOT NULL AND epoch_us(made_at) <= epoch_us((period + 1)::TIMESTAMP) GROUP BY ALL),
m AS (SELECT a.model AS model_a, b.model AS model_b, a.period, count(*) AS n, count(*) FILTER (a.e < b.e) AS wins, avg(a.e - b.e) AS diff
      FROM c a JOIN c b ON a.state IS NOT DISTINCT FROM b.state AND a.period = b.period AND a.horizon = b.horizon AND a.model < b.model
      GROUP BY ALL)
SELECT model_a, model_b, sum(n)::BIGINT AS n_cases, sum(wins)::BIGINT AS a_wins, count(*)::BIGINT AS n_periods, avg(diff) AS mean_diff,
  CASE WHEN min(diff) < max(diff) THEN avg(diff) / (stddev_samp(diff) / sqrt(count(*))) END AS t
FROM m GROUP BY ALL"""


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """For every two models, which forecasts better where both did, and whether that could be chance."""
    return compare_models(_errors(spark, folder))
