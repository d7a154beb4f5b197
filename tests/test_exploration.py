import math

import pytest

from salescope.operators import profiling, stats
from salescope.plans import exploration as ex
from tests.oracle import assert_matches

CASES = [
    (ex.describe_numeric, ex.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (ex.null_counts, ex.NULL_COUNTS_SQL, ["column_name"]),
    (ex.any_null, ex.ANY_NULL_SQL, None),
    (ex.table_shape, ex.TABLE_SHAPE_SQL, None),
    (ex.product_value_counts, ex.PRODUCT_VALUE_COUNTS_SQL, ["product_name"]),
    (ex.state_line_counts, ex.STATE_LINE_COUNTS_SQL, ["state"]),
    (ex.state_sales_mean_count, ex.STATE_SALES_MEAN_COUNT_SQL, ["state"]),
    (ex.top_states, ex.TOP_STATES_SQL, ["rank"]),
    (ex.head_rows, ex.HEAD_ROWS_SQL, ["pos"]),
    (ex.correlation_matrix, ex.CORRELATION_MATRIX_SQL, ["x_col", "y_col"]),
    (ex.pair_grid, ex.PAIR_GRID_SQL, ["x_col", "y_col", "sub_category", "x_bin", "y_bin"]),
    (ex.sales_histogram_by_group, ex.SALES_HISTOGRAM_BY_GROUP_SQL, ["grouping", "group_value", "bin"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_exploration_jobs_match_reference_sql(spark, sf_small, job, sql, key):
    assert_matches(job(spark, sf_small), sf_small, sql, key=key)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    row = profiling.describe_numeric(df, ["v"]).first()
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)


def test_quartiles_with_groups_ties_and_nulls(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 400)):
        for v in rng.integers(0, 20, n):
            rows.append((g, float(v)))
    rows += [("c", None), ("d", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    from salescope.operators.quantiles import exact_quantiles

    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], ["a", "b", "c"]).collect()}
    for g in "abcd":
        vals = [v for k, v in rows if k == g and v is not None and not math.isnan(v)]
        want = np.quantile(vals, [0.1, 0.5, 0.9])
        assert [got[g]["a"], got[g]["b"], got[g]["c"]] == pytest.approx(list(want))


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "x double, y double")
    rows = {(r.x_col, r.y_col): r.r for r in stats.correlation_matrix(df, ["x", "y"]).collect()}
    assert rows[("x", "y")] is None and rows[("y", "y")] == 1.0


PAIRS = [(1, 2), (2, 1), (2, 4), (4, 4), (5, 9), (6, 7)]


def test_pearson_known_answer(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in PAIRS], "x double, y double")
    row = stats.pearson_test(df, "x", "y").first()
    assert row["n"] == 6
    assert row["r"] == pytest.approx(0.8429094851, abs=1e-9)
    assert row["p_value"] == pytest.approx(0.0350778497, abs=1e-9)


def test_spearman_known_answer(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in PAIRS], "x double, y double")
    row = stats.spearman_test(df, "x", "y").first()
    assert row["rho"] == pytest.approx(0.8088235294, abs=1e-9)
    assert row["p_value"] == pytest.approx(0.0513290632, abs=1e-9)


GROUPS = [("a", v) for v in (1, 2, 3, 4)] + [("b", v) for v in (2, 4, 6, 8, 10)] + [("c", v) for v in (1, 1, 2, 9)]


def test_levene_known_answer(spark):
    df = spark.createDataFrame([(g, float(v)) for g, v in GROUPS], "g string, y double")
    row = stats.levene_test(df, "g", "y").first()
    assert (row["n_groups"], row["n"], row["df1"], row["df2"]) == (3, 13, 2, 10)
    assert row["w"] == pytest.approx(0.5079751709, abs=1e-9)
    assert row["p_value"] == pytest.approx(0.6164390641, abs=1e-9)
    assert row["variances_differ"] is False


def test_welch_known_answer(spark):
    rows = [(g, float(v)) for g, v in GROUPS] + [("single", 5.0), ("flat", 3.0), ("flat", 3.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, y double")
    row = stats.welch_anova(df, "g", "y").first()
    assert (row["n_groups"], row["n_excluded"], row["df1"]) == (3, 2, 2)
    assert row["f"] == pytest.approx(2.2672043654, abs=1e-9)
    assert row["df2"] == pytest.approx(5.5998127141, abs=1e-9)
    assert row["p_value"] == pytest.approx(0.1899751686, abs=1e-9)
    assert row["effect_size"] == pytest.approx(0.2577926209, abs=1e-9)


def test_group_tests_run_on_tables(spark, sf_small):
    rep = {r.grouping: r for r in ex.group_difference_report(spark, sf_small).collect()}
    assert set(rep) == {"state", "sub_category"}
    lev = ex.levene_sales_by_state(spark, sf_small).first()
    assert rep["state"].levene_w == pytest.approx(lev.w)
    assert 0 <= lev.p_value <= 1


def test_approx_quartiles_within_rank_tolerance(spark, sf_small):
    import numpy as np
    import pyarrow.parquet as pq

    got = {r.column_name: r for r in ex.approx_describe_numeric(spark, sf_small).collect()}
    tbl = pq.read_table(f"{sf_small}/order_lines.parquet").to_pandas()
    for c in ex.NUMERIC_COLUMNS:
        vals = np.sort(tbl[c].dropna().astype(float).to_numpy())
        n = len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = got[c][name]
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_kde_integrates_to_group_counts(spark, sf_small):
    import numpy as np

    df = ex.sales_kde_by_group(spark, sf_small).toPandas()
    assert set(df.groupby("sub_category").size()) == {200}
    assert (df["y"] >= 0).all()


def test_quantiles_do_not_depend_on_partitions_or_row_order(spark):
    import numpy as np

    from salescope.operators import quantiles

    rng = np.random.default_rng(11)
    rows = [("hot", float(v)) for v in rng.normal(size=3000).round(3)]
    rows += [("cold", float(v)) for v in rng.integers(0, 5, 40)] + [("one", 7.0), ("hot", None), ("hot", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    for dealt in (df.repartition(64), df.orderBy("v").repartition(64, "v")):
        got = {r["g"]: r for r in quantiles.exact_quantiles(dealt, ["g"], "v", [0.25, 0.5, 0.9], ["a", "b", "c"]).collect()}
        for g in ("hot", "cold", "one"):
            vals = [v for k, v in rows if k == g and v is not None and v == v]
            assert [got[g]["a"], got[g]["b"], got[g]["c"]] == pytest.approx(list(np.quantile(vals, [0.25, 0.5, 0.9])))
