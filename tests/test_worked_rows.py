"""Jobs on a few made-up rows whose results were worked out by hand."""

import datetime as dt

import pytest
from salescope.plans import monthly, scoring
from salescope.sources import ORDER_LINES_SCHEMA
from salescope.sources.schemas import FORECASTS_SCHEMA


def _store(spark, folder, lines, forecasts=()):
    names = ["row_id", "order_date", "state", "sub_category", "sales", "quantity", "loaded_at"]
    full = [tuple(dict(zip(names, row, strict=True)).get(c) for c in ORDER_LINES_SCHEMA.fieldNames()) for row in lines]
    spark.createDataFrame(full, ORDER_LINES_SCHEMA).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame(list(forecasts), FORECASTS_SCHEMA).write.parquet(f"{folder}/forecasts.parquet")
    return str(folder)


JAN, FEB, MAR = dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 3, 31)
LINES = [
    (1, "1/5/2020", "A", "Chairs", 10.0, 1, dt.datetime(2020, 1, 6)),
    (2, "1/31/2020", "A", None, 5.5, 1, dt.datetime(2020, 2, 1)),
    (3, "2/30/2020", "A", "Chairs", 99.0, 1, dt.datetime(2020, 3, 1)),  # no such day
    (4, "3/2/2020", "B", "Tables", 20.0, 2, dt.datetime(2020, 3, 3)),
    (5, "1/9/2020", "A", "Chairs", 1.25, 1, dt.datetime(2021, 6, 1)),  # loaded long after January closed
]
EARLY, LATER = dt.datetime(2019, 12, 20), dt.datetime(2019, 12, 28)
FORECASTS = [
    (1, 1, "m", 1, "A", JAN, 1, 10.75, EARLY),  # 16.75 sold: off by 6
    (2, 1, "m", 1, "A", FEB, 2, 4.0, EARLY),  # nothing sold: off by 4, no percentage
    (3, 1, "m", 1, None, MAR, 3, 22.0, EARLY),  # all states sold 20: off by 2
    (4, 2, "m", 1, "A", JAN, 1, 15.75, LATER),
    (4, 2, "m", 1, "A", JAN, 1, 15.75, LATER),  # a copy counts once
    (5, 3, "n", 2, "A", JAN, 1, 12.75, EARLY),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return _store(spark, tmp_path_factory.mktemp("worked"), LINES, FORECASTS)


def test_monthly_sales_with_an_empty_month(spark, folder):
    got = monthly.monthly_sales(spark, folder).orderBy("month_end").collect()
    assert [(r.month_end, r.sales) for r in got] == [(JAN, 16.75), (FEB, 0.0), (MAR, 20.0)]


def test_late_line_restates_its_month(spark, folder):
    got = monthly.late_line_restatement(spark, folder).orderBy("month_end").collect()
    assert [(r.month_end, r.n_lines, r.n_late_lines, r.sales_at_close, r.final_sales) for r in got] == [(JAN, 3, 1, 15.5, 16.75), (MAR, 1, 0, 20.0, 20.0)]


def test_forecast_scores(spark, folder):
    got = {(r.run_id, r.state): (r.n, r.mae, r.mape, r.rmse) for r in scoring.forecast_scores(spark, folder).collect()}
    assert set(got) == {(1, "A"), (1, None), (2, "A"), (3, "A")}
    assert got[1, "A"] == pytest.approx((2, 5.0, 600 / 16.75, 26**0.5))
    assert got[1, None] == pytest.approx((1, 2.0, 10.0, 2.0))
    assert got[2, "A"] == pytest.approx((1, 1.0, 100 / 16.75, 1.0))
    assert got[3, "A"] == pytest.approx((1, 4.0, 400 / 16.75, 4.0))


def test_model_leaderboard(spark, folder):
    got = {(r.state, r.model): (r["rank"], r.n_runs, r.mean_mae) for r in scoring.model_leaderboard(spark, folder).collect()}
    assert got == {("A", "m"): (1, 2, 3.0), ("A", "n"): (2, 1, 4.0), (None, "m"): (1, 1, 2.0)}


def test_latest_run_scores(spark, folder):
    got = {(r.model, r.state): (r.run_id, r.mae) for r in scoring.latest_run_scores(spark, folder).collect()}
    assert got == {("m", "A"): (2, 1.0), ("m", None): (1, 2.0), ("n", "A"): (3, 4.0)}
