import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.operators import metrics
from salescope.operators.forecast_ranges import forecast_ranges
from salescope.operators.model_comparison import compare_models
from salescope.plans import scoring as sc
from tests.oracle import assert_matches

CASES = [
    (sc.forecast_actual_vs_predicted, sc.FORECAST_ACTUAL_VS_PREDICTED_SQL, ["forecast_id"]),
    (sc.forecast_mae, sc.FORECAST_MAE_SQL, ["run_id", "state"]),
    (sc.forecast_mape, sc.FORECAST_MAPE_SQL, ["run_id", "state"]),
    (sc.forecast_rmse, sc.FORECAST_RMSE_SQL, ["run_id", "state"]),
    (sc.forecast_scores, sc.FORECAST_SCORES_SQL, ["run_id", "state"]),
    (sc.scores_json_roundtrip, sc.FORECAST_SCORES_SQL, ["run_id", "state"]),
    (sc.forecast_scores_by_horizon, sc.FORECAST_SCORES_BY_HORIZON_SQL, ["model", "horizon"]),
    (sc.model_leaderboard, sc.MODEL_LEADERBOARD_SQL, ["state", "model"]),
    (sc.latest_run_scores, sc.LATEST_RUN_SCORES_SQL, ["model", "state"]),
    (sc.forecasts_issued_late, sc.FORECASTS_ISSUED_LATE_SQL, ["forecast_id"]),
    (sc.best_model_forecasts, sc.BEST_MODEL_FORECASTS_SQL, ["state", "period"]),
    (sc.forecast_intervals, sc.FORECAST_INTERVALS_SQL, ["forecast_id"]),
    (sc.forecast_bias_by_model, sc.FORECAST_BIAS_BY_MODEL_SQL, ["model", "horizon"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_scoring_jobs_match_reference_sql(spark, sf_mid, job, sql, key):
    assert assert_matches(job(spark, sf_mid), sf_mid, sql, key=key) > 0


def test_metric_known_answer(spark):
    df = spark.createDataFrame([(100.0, 110.0), (0.0, 10.0), (200.0, 160.0)], "y double, p double")
    row = metrics.scores(df, [], "y", "p").first()
    assert row["mae"] == pytest.approx(20.0)
    assert row["mape"] == pytest.approx(15.0)
    assert row["rmse"] == pytest.approx(600**0.5)


def test_all_zero_actuals_give_null_mape(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, None)], "y double, p double")
    row = metrics.scores(df, [], "y", "p").first()
    assert row["n"] == 1 and row["mape"] is None and row["mae"] == 1.0


def test_model_comparison_matches_reference_sql(spark, sf_mid):
    found = sc.model_comparison(spark, sf_mid)
    assert assert_matches(found.drop("p_value", "better"), sf_mid, sc.MODEL_COMPARISON_SQL, key=["model_a", "model_b"]) > 0


def _errors(spark, rows):
    """Made-up forecasts (model, state, month of 2021, predicted, actual), each issued as its month begins."""
    table = [(i, m, s, dt.date(2021, month + 1, 1) - dt.timedelta(days=1), 1, p, a, 100 * abs(a - p) / a if a else None, dt.datetime(2021, month, 1)) for i, (m, s, month, p, a) in enumerate(rows)]
    return spark.createDataFrame(table, "forecast_id long, model string, state string, period date, horizon int, predicted double, actual double, pct_error double, made_at timestamp")


def test_a_steadily_better_model_is_named(spark):
    rows = [(m, s, month, 100.0, 100.0 + off + month % 3) for month in range(1, 9) for s in ("X", None) for m, off in (("a", 2), ("b", 20))]
    rows += [("b", "only b", 1, 100.0, 100.0), ("c", "only c", 1, 100.0, 100.0)]
    (row,) = compare_models(_errors(spark, rows)).collect()
    assert (row.model_a, row.model_b, row.n_cases, row.a_wins, row.n_periods, row.better) == ("a", "b", 16, 16, 8, "a")
    assert row.p_value < 1e-6


def test_models_that_differ_by_chance_are_not_ranked(spark):
    # differences of 1, -1, 2 and -1 points: t = 0.25 / (1.5 / 2), and P(|t| > 1/3) with 3 degrees of freedom is 0.7608
    rows = [("a", "X", month, 100.0 + a, 100.0) for month, a in enumerate((2, 1, 3, 1), 1)] + [("b", "X", month, 100.0 + b, 100.0) for month, b in enumerate((1, 2, 1, 2), 1)]
    (row,) = compare_models(_errors(spark, rows)).collect()
    assert row.t == pytest.approx(1 / 3) and row.p_value == pytest.approx(0.7608, abs=1e-4) and row.better is None


def test_ranges_use_only_errors_known_at_the_time(spark):
    rng = np.random.default_rng(5)
    rows = [(m, str(i), month, 100.0, float(a)) for m in "ab" for month in range(1, 12) for i, a in enumerate(rng.integers(0, 300, 30))]
    errors = _errors(spark, rows).withColumn("pct_error", F.lit(None).cast("double"))
    for r in forecast_ranges(errors).collect():
        known = [a / p for m, _, month, p, a in rows if m == r.model and month < r.period.month]
        assert r.n_errors == len(known)
        if known:
            assert [r.lower, r.upper] == pytest.approx(list(100 * np.quantile(known, [0.1, 0.9])))
        else:
            assert r.lower is None and r.upper is None and r.inside is None
