import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.operators import boosting
from salescope.operators.metrics import score_columns
from salescope.plans import training
from salescope.session import materialize

LOADED = dt.datetime(2018, 1, 1, tzinfo=dt.UTC)


def _lines(spark, folder=None, later=1.0):
    """Made-up lines: three states of different size with the same yearly pattern; lines from July 2021 on are multiplied."""
    rng = np.random.default_rng(3)
    rows = []
    for state, size in (("A", 100.0), ("B", 2_000.0), ("C", 30.0)):
        for i in range(54):
            year, month = 2018 + i // 12, i % 12 + 1
            sales = size * (2 + math.sin(month)) * rng.uniform(0.9, 1.1) * (later if (year, month) >= (2021, 7) else 1.0)
            rows.append((f"{month}/15/{year}", state, "Chairs", float(sales), 3, LOADED))
    lines = spark.createDataFrame(rows, "order_date string, state string, sub_category string, sales double, quantity long, loaded_at timestamp")
    if folder:
        lines.write.parquet(f"{folder}/order_lines.parquet")
    return lines


@pytest.fixture(scope="module")
def forecast(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("lines"))
    _lines(spark, folder)
    return materialize(training.saved_model_forecast(spark, folder)), folder


def test_model_beats_the_previous_month(forecast):
    rows = forecast[0].toPandas()
    tested = rows[rows["fold"].notna()]
    # 48 months with features, six to a fold
    assert tested.groupby("fold").size().tolist() == [18] * 6 and rows["fold"].isna().sum() == 3
    assert np.isfinite(rows["predicted_sales"]).all()
    assert abs(tested.predicted_sales - tested.actual_sales).sum() < 0.8 * abs(tested.previous_sales - tested.actual_sales).sum()


def test_later_lines_change_no_earlier_prediction(spark, forecast, tmp_path):
    _lines(spark, str(tmp_path), later=50.0)
    changed = training.saved_model_forecast(spark, str(tmp_path))
    both = forecast[0].join(changed.select("state", "order_date", F.col("predicted_sales").alias("again")), ["state", "order_date"]).toPandas()
    same = np.isclose(both["again"], both["predicted_sales"], rtol=1e-9)
    until = both["order_date"] <= dt.date(2021, 7, 31)
    assert until.any() and same[until].all() and not same[~until].all()


def test_fewer_trees_are_chosen_for_noise(spark):
    rng = np.random.default_rng(1)
    rows = [(f"s{i % 5}", dt.date(2020, 1, 31), float(rng.exponential(100)), *map(float, rng.exponential(100, 6))) for i in range(400)]
    noise = spark.createDataFrame(rows, "state string, order_date date, sales double, " + ", ".join(f"sales_lag_{k} double" for k in range(1, 7))).coalesce(1)
    known, aside = materialize(noise.limit(200)), materialize(noise.offset(200))
    assert boosting.best_tree_count(known, aside, "state", 25, loss="squared", depth=5, rate=0.5) < 25


def test_total_forecast_scores_equal_those_of_its_rows(spark, forecast):
    out = materialize(training.total_sales_forecast(spark, forecast[1]))
    again = out.agg(*score_columns("actual_sales", "predicted_sales")).first()
    assert again["n"] == 6
    for row in out.collect():
        assert (row.mae, row.mape, row.rmse) == pytest.approx((again["mae"], again["mape"], again["rmse"]))


def test_backtests_report_every_fold(spark, forecast):
    scored = training.pooled_model_backtest(spark, forecast[1]).toPandas()
    assert len(scored) == 18 and (scored["n_test"] == 6).all() and (scored["better"] == "model").mean() > 0.5
    stopped = training.early_stopped_backtest(spark, forecast[1]).orderBy("fold").collect()
    assert [(r.fold, r.n_train, r.n_aside, r.n_test) for r in stopped] == [(2, 36, 36, 36), (3, 72, 36, 36)]
    assert all(1 <= r.chosen_trees <= r.most_trees for r in stopped)


@pytest.mark.parametrize("months", [0, 5])
def test_too_few_months_give_no_rows(spark, tmp_path, months):
    _lines(spark).where(F.col("order_date").isin([f"{m}/15/2018" for m in range(1, months + 1)])).write.parquet(str(tmp_path / "order_lines.parquet"))
    for job in (training.saved_model_forecast, training.pooled_model_backtest, training.total_sales_forecast, training.error_by_tree_count, training.early_stopped_backtest):
        assert job(spark, str(tmp_path)).isEmpty()
