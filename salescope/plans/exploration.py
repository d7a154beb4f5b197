"""Exploration jobs over order lines: profiles, frequencies, correlation, group tests, distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import distributions, profiling, stats
from salescope.operators.effects import term_effects
from salescope.sources import read_order_lines

# Numeric measures of an order line (identifiers excluded), in report order.
NUMERIC_COLUMNS = ("postal_code", "sales", "quantity", "discount", "profit")
# Groupings whose sales the exploration compares.
TEST_GROUPINGS = ("state", "sub_category")
HISTOGRAM_GROUPINGS = ("sub_category", "ship_mode", "segment")


def _describe_sql() -> str:
    parts = []
    for c in NUMERIC_COLUMNS:
        v = f"{c}::DOUBLE"
        parts.append(
            f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({v}) AS mean, stddev_samp({v}) AS std, "
            f"min({v}) AS min, quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM order_lines"
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of each numeric order-line column."""
    return profiling.describe_numeric(read_order_lines(spark, folder), NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric profile with sketch quartiles, for tables too large for exact ones."""
    return profiling.approx_describe_numeric(read_order_lines(spark, folder), NUMERIC_COLUMNS)


_ORDER_LINE_COLUMNS = (
    "row_id order_id order_date ship_date ship_mode customer_id customer_name segment country city state "
    "postal_code region product_id category sub_category product_name sales quantity discount profit loaded_at"
).split()
_DOUBLE_COLUMNS = {"sales", "discount", "profit"}


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _DOUBLE_COLUMNS else f"({c} IS NULL)"


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)})::BIGINT AS n_missing FROM order_lines"
    for c in _ORDER_LINE_COLUMNS
)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (NULL, or NaN in DOUBLE columns) in every order-line column."""
    return profiling.null_counts(read_order_lines(spark, folder))


ANY_NULL_SQL = (
    "SELECT coalesce(bool_or("
    + " OR ".join(_missing_sql(c) for c in _ORDER_LINE_COLUMNS)
    + "), false) AS any_missing FROM order_lines"
)


def any_null(spark: SparkSession, folder: str) -> DataFrame:
    """Whether any order-line cell is missing."""
    return profiling.any_null(read_order_lines(spark, folder))


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 22::INTEGER AS n_columns FROM order_lines"


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of the order lines."""
    return profiling.table_shape(read_order_lines(spark, folder))


PRODUCT_VALUE_COUNTS_SQL = """SELECT product_name, count(*)::BIGINT AS n FROM order_lines
WHERE product_name IS NOT NULL GROUP BY 1 ORDER BY n DESC, product_name"""


def product_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact product name occurs."""
    return profiling.value_counts(read_order_lines(spark, folder), "product_name")


STATE_LINE_COUNTS_SQL = "SELECT state, count(sales)::BIGINT AS n FROM order_lines GROUP BY 1"


def state_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a sales value per state."""
    return profiling.group_count(read_order_lines(spark, folder), "state", "sales")


STATE_SALES_MEAN_COUNT_SQL = """SELECT state, mean_sales, n,
  row_number() OVER (ORDER BY mean_sales DESC NULLS LAST, state)::INTEGER AS rank
FROM (SELECT state, avg(sales) AS mean_sales, count(sales)::BIGINT AS n FROM order_lines GROUP BY 1)"""


def state_sales_mean_count(spark: SparkSession, folder: str) -> DataFrame:
    """Mean line sales and count per state, ranked by mean."""
    return profiling.group_mean_count(read_order_lines(spark, folder), "state", "sales")


TOP_STATES_SQL = """SELECT row_number() OVER (ORDER BY n DESC, state)::INTEGER AS rank, state, n
FROM (SELECT state, count(sales)::BIGINT AS n FROM order_lines GROUP BY 1) ORDER BY n DESC, state LIMIT 20"""


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 states with the most lines carrying sales."""
    return profiling.top_k_groups(read_order_lines(spark, folder), "state", "sales", 20)


HEAD_ROWS_SQL = """SELECT row_number() OVER (ORDER BY row_id)::INTEGER AS pos, * FROM
(SELECT * FROM order_lines ORDER BY row_id LIMIT 5)"""


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The five order lines with the smallest row_id."""
    return profiling.head_rows(read_order_lines(spark, folder), "row_id", 5)


def _corr_sql() -> str:
    parts = []
    for a in NUMERIC_COLUMNS:
        for b in NUMERIC_COLUMNS:
            x, y = f"{a}::DOUBLE", f"{b}::DOUBLE"
            r = (
                f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 THEN "
                + ("1.0" if a == b else f"greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x}))))")
                + " END"
            )
            parts.append(f"SELECT '{a}' AS x_col, '{b}' AS y_col, regr_count({y}, {x})::BIGINT AS n, {r} AS r FROM order_lines")
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = _corr_sql()


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns over pairwise-complete rows."""
    return stats.correlation_matrix(read_order_lines(spark, folder), NUMERIC_COLUMNS)


def pearson_sales_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of line sales with quantity and its two-sided p-value."""
    return stats.pearson_test(read_order_lines(spark, folder), "sales", "quantity")


def spearman_sales_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman rho of line sales with quantity and its two-sided p-value."""
    return stats.spearman_test(read_order_lines(spark, folder), "sales", "quantity")


def levene_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Median-centred Levene test of equal sales variance across states."""
    return stats.levene_test(read_order_lines(spark, folder), "state", "sales")


def levene_sales_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Median-centred Levene test of equal sales variance across sub-categories."""
    return stats.levene_test(read_order_lines(spark, folder), "sub_category", "sales")


def welch_anova_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's test of equal mean sales across states."""
    return stats.welch_anova(read_order_lines(spark, folder), "state", "sales")


def welch_anova_sales_by_sub_category(spark: SparkSession, folder: str) -> DataFrame:
    """Welch's test of equal mean sales across sub-categories."""
    return stats.welch_anova(read_order_lines(spark, folder), "sub_category", "sales")


def group_difference_report(spark: SparkSession, folder: str) -> DataFrame:
    """Variance and mean difference tests of sales for each grouping the exploration examines."""
    return stats.group_difference_report(read_order_lines(spark, folder), TEST_GROUPINGS, "sales")


def sales_histogram_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Line sales counted on shared bins by sub-category, ship mode and segment."""
    return distributions.grouped_histogram(read_order_lines(spark, folder), "sales", HISTOGRAM_GROUPINGS)


def sales_kde_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian density of line sales per sub-category, scaled to counts on the shared histogram bins."""
    lines = read_order_lines(spark, folder)
    layout = distributions.shared_bins(lines, "sales")
    return distributions.grouped_kde(lines, "sales", "sub_category", layout["width"])


def sales_driver_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Which order attributes move line sales once the others are accounted for."""
    lines = read_order_lines(spark, folder)
    return term_effects(lines, "sales", ["state", "sub_category", "ship_mode", "segment"], ["quantity", "discount"])


def pair_grid(spark: SparkSession, folder: str) -> DataFrame:
    """2-D bin counts of every pair of numeric columns by sub-category."""
    return distributions.pair_grid(read_order_lines(spark, folder), NUMERIC_COLUMNS, "sub_category")


def _bin_sql(x: str, lo: str, hi: str, b: str) -> str:
    """The bin rule of ``distributions.bin_index`` in DuckDB SQL."""
    step = f"(({hi} - {lo}) / {b})"
    guess = f"least(greatest(floor(({x} - {lo}) / {step}), 0), {b} - 1)"
    left = f"({guess} * {step} + {lo})"
    right = f"(CASE WHEN {guess} + 1 >= {b} THEN {hi} ELSE ({guess} + 1) * {step} + {lo} END)"
    fixed = f"(CASE WHEN {x} < {left} THEN {guess} - 1 WHEN {x} >= {right} AND {guess} + 1 < {b} THEN {guess} + 1 ELSE {guess} END)"
    return f"(CASE WHEN {b} <= 1 OR {hi} = {lo} THEN 1 ELSE {fixed} + 1 END)::INTEGER"


PAIR_GRID_SQL = (
    "WITH r AS (SELECT "
    + ", ".join(f"min({c}::DOUBLE) AS {c}_lo, max({c}::DOUBLE) AS {c}_hi" for c in NUMERIC_COLUMNS)
    + " FROM order_lines),\nb AS (SELECT sub_category, "
    + ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN {_bin_sql(c + '::DOUBLE', c + '_lo', c + '_hi', '10')} END AS {c}_bin"
        for c in NUMERIC_COLUMNS
    )
    + " FROM order_lines, r WHERE sub_category IS NOT NULL)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS x_col, '{c}' AS y_col, sub_category, {a}_bin AS x_bin, {c}_bin AS y_bin, count(*)::BIGINT AS n "
        f"FROM b WHERE {a}_bin IS NOT NULL AND {c}_bin IS NOT NULL GROUP BY ALL"
        for i, a in enumerate(NUMERIC_COLUMNS)
        for c in NUMERIC_COLUMNS[i + 1 :]
    )
)

SALES_HISTOGRAM_BY_GROUP_SQL = f"""WITH v AS (SELECT * FROM order_lines WHERE sales IS NOT NULL),
s AS (SELECT count(*) AS n, min(sales) AS lo, max(sales) AS hi,
        quantile_cont(sales, 0.75) - quantile_cont(sales, 0.25) AS iqr FROM v),
w AS (SELECT *, CASE WHEN iqr > 0 THEN least((hi - lo) / (log2(n) + 1), 2 * iqr * pow(n, -1.0 / 3))
                     ELSE (hi - lo) / (log2(n) + 1) END AS width FROM s),
l AS (SELECT lo, hi, CASE WHEN hi = lo THEN 1 ELSE greatest(1, ceil((hi - lo) / width))::INTEGER END AS b FROM w),
g AS (SELECT 'sub_category' AS grouping, sub_category AS group_value, sales FROM v WHERE sub_category IS NOT NULL
      UNION ALL SELECT 'ship_mode', ship_mode, sales FROM v WHERE ship_mode IS NOT NULL
      UNION ALL SELECT 'segment', segment, sales FROM v WHERE segment IS NOT NULL),
c AS (SELECT grouping, group_value, {_bin_sql('sales', 'lo', 'hi', 'b')} AS bin, count(*) AS n FROM g, l GROUP BY ALL),
grid AS (SELECT DISTINCT grouping, group_value, unnest(generate_series(1, b)) AS bin FROM c, l)
SELECT grid.grouping, grid.group_value, grid.bin::INTEGER AS bin,
  CASE WHEN grid.bin - 1 >= b THEN hi ELSE (grid.bin - 1) * ((hi - lo) / b) + lo END AS bin_lo,
  CASE WHEN grid.bin >= b THEN hi ELSE grid.bin * ((hi - lo) / b) + lo END AS bin_hi,
  coalesce(c.n, 0)::BIGINT AS n
FROM grid CROSS JOIN l LEFT JOIN c USING (grouping, group_value, bin)"""
