import pytest

from salescope.plans import monthly
from tests.oracle import assert_matches

CASES = [
    (monthly.feature_table, monthly.FEATURE_TABLE_SQL, ["order_date"]),
    (monthly.keyed_feature_table, monthly.KEYED_FEATURE_TABLE_SQL, ["state", "order_date"]),
    (monthly.monthly_sales, monthly.MONTHLY_SALES_SQL, ["month_end"]),
    (monthly.monthly_sales_by_state, monthly.MONTHLY_SALES_BY_STATE_SQL, ["state", "month_end"]),
    (
        monthly.monthly_category_quantity_by_state,
        monthly.MONTHLY_CATEGORY_QUANTITY_BY_STATE_SQL,
        ["state", "month_end", "sub_category"],
    ),
    (monthly.chairs_bookcases_monthly_sales, monthly.CHAIRS_BOOKCASES_MONTHLY_SALES_SQL, ["month_end"]),
    (monthly.rolling_mean_12, monthly.ROLLING_MEAN_12_SQL, ["month_end"]),
    (monthly.rolling_mean_12_by_state, monthly.ROLLING_MEAN_12_BY_STATE_SQL, ["state", "month_end"]),
    (monthly.last_months_by_state, monthly.LAST_MONTHS_BY_STATE_SQL, ["state", "month_end"]),
    (monthly.min_monthly_sales_by_state, monthly.MIN_MONTHLY_SALES_BY_STATE_SQL, ["state"]),
    (monthly.daily_sales_points, monthly.DAILY_SALES_POINTS_SQL, ["order_day", "sales"]),
    (monthly.lines_by_date, monthly.LINES_BY_DATE_SQL, ["pos"]),
    (monthly.chairs_bookcases_lines, monthly.CHAIRS_BOOKCASES_LINES_SQL, ["row_id", "loaded_at"]),
    (monthly.late_line_restatement, monthly.LATE_LINE_RESTATEMENT_SQL, ["month_end"]),
    (monthly.late_line_restatement_by_state, monthly.LATE_LINE_RESTATEMENT_BY_STATE_SQL, ["state", "month_end"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_monthly_jobs_match_reference_sql(spark, sf_small, job, sql, key):
    assert_matches(job(spark, sf_small), sf_small, sql, key=key)


def test_feature_table_shape(spark, sf_mid):
    df = monthly.feature_table(spark, sf_mid).toPandas().sort_values("order_date")
    assert df["trend"].iloc[0] == 6
    assert list(df["trend"]) == list(range(6, 6 + len(df)))
    # each lag is the sales of the listed month that many rows earlier
    full = df["sales"].tolist()
    for k in range(1, 7):
        assert df[f"sales_lag_{k}"].iloc[k:].tolist() == full[: len(full) - k]


def test_positions_with_a_hot_day(spark):
    import datetime as dt

    from salescope.operators.ordering import day_id_positions

    # one day holds most rows; copies share an id
    rows = [(dt.date(2020, 1, 2), i) for i in range(3000)] + [(dt.date(2020, 1, 1), 7), (dt.date(2020, 1, 3), 1)]
    rows += [(dt.date(2020, 1, 2), 5), (dt.date(1969, 1, 2), -5), (dt.date(2020, 1, 2), 1 << 40)]
    df = spark.createDataFrame(rows, "d date, rid bigint")
    got = day_id_positions(df, "d", "rid").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    assert [(r.d, r.rid) for r in got] == sorted(rows)
