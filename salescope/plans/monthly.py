"""Jobs over the monthly series built from order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import money_sum, month_end, parse_mdy
from salescope.operators.features import feature_table as build_feature_table
from salescope.operators.ordering import day_id_positions
from salescope.operators.series import (
    counted_lines,
    last_periods,
    monthly_groups,
    monthly_sum,
    rolling_mean,
    series_minimum,
)
from salescope.session import run_folder
from salescope.sources import FEATURE_TABLE_SCHEMA, read_order_lines
from salescope.sources.files import write_parquet

# The sub-categories whose series the exploration studies for trend and autocorrelation.
EXPLORED_CATEGORIES = ("Chairs", "Bookcases")

# Valid-date lines, shared by the reference SQL below (DuckDB dialect).
COUNTED_LINES_SQL = """
counted AS (
  SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                 THEN try_strptime(order_date, '%m/%d/%Y')::DATE END AS order_day
  FROM order_lines
), valid AS (SELECT * FROM counted WHERE order_day IS NOT NULL)"""


def _feature_table_sql(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    part = f"PARTITION BY {', '.join(keys)} " if keys else ""
    lags = ",\n    ".join(
        f"lag(sales, {i}) OVER (w) AS sales_lag_{i}" for i in range(1, 7)
    )
    cats = ",\n    ".join(
        f"coalesce(sum(CASE WHEN sub_category = '{c}' THEN coalesce(quantity, 0) END), 0)::BIGINT AS {c.lower()}"
        for c in ("Bookcases", "Chairs", "Furnishings", "Tables")
    )
    return f"""WITH {COUNTED_LINES_SQL.strip()},
monthly AS (
  SELECT {k}last_day(order_day) AS order_date,
    {cats},
    coalesce(sum(sales::DECIMAL(38,4)), 0)::DOUBLE AS sales,
    bool_or(sub_category IS NOT NULL) AS listed
  FROM valid GROUP BY ALL
), f AS (
  SELECT *, {lags},
    (row_number() OVER (w) - 1)::BIGINT AS trend
  FROM monthly WHERE listed
  WINDOW w AS ({part}ORDER BY order_date)
)
SELECT {k}order_date, bookcases, chairs, furnishings, tables, sales,
  round(sin(2 * pi() * month(order_date) / 12), 12) + 0.0 AS month_sin,
  round(cos(2 * pi() * month(order_date) / 12), 12) + 0.0 AS month_cos,
  sales_lag_1, sales_lag_2, sales_lag_3, sales_lag_4, sales_lag_5, sales_lag_6, trend
FROM f WHERE trend >= 6"""


FEATURE_TABLE_SQL = _feature_table_sql([])
KEYED_FEATURE_TABLE_SQL = _feature_table_sql(["state"])


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job: order lines to the monthly feature table, written (replacing any earlier
    copy) and returned as read back from storage."""
    table = build_feature_table(read_order_lines(spark, folder))
    path = f"{run_folder(spark, 'feature_table')}/feature_table"
    write_parquet(table, path)
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(path)


def keyed_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of every state's own series, in one job."""
    return build_feature_table(read_order_lines(spark, folder), keys=["state"])


MONTHLY_SALES_SQL = f"""WITH {COUNTED_LINES_SQL.strip()},
sums AS (SELECT last_day(order_day) AS month_end, coalesce(sum(sales::DECIMAL(38,4)), 0)::DOUBLE AS sales
         FROM valid GROUP BY 1),
cal AS (SELECT last_day(m::DATE) AS month_end
        FROM (SELECT unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS m FROM sums))
SELECT cal.month_end, coalesce(sums.sales, 0.0) AS sales FROM cal LEFT JOIN sums USING (month_end)"""


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Total sales per calendar month, interior empty months as 0."""
    return monthly_sum(read_order_lines(spark, folder))


MONTHLY_SALES_BY_STATE_SQL = f"""WITH {COUNTED_LINES_SQL.strip()},
sums AS (SELECT state, last_day(order_day) AS month_end, coalesce(sum(sales::DECIMAL(38,4)), 0)::DOUBLE AS sales
         FROM valid GROUP BY 1, 2),
cal AS (SELECT state, last_day(unnest(generate_series(date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH))::DATE) AS month_end
        FROM sums GROUP BY state)
SELECT cal.state, cal.month_end, coalesce(sums.sales, 0.0) AS sales FROM cal LEFT JOIN sums USING (state, month_end)"""


def _state_series(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_sum(read_order_lines(spark, folder), keys=["state"])


def monthly_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every state's monthly sales series, interior empty months as 0."""
    return _state_series(spark, folder)


MONTHLY_CATEGORY_QUANTITY_BY_STATE_SQL = f"""WITH {COUNTED_LINES_SQL.strip()}
SELECT state, last_day(order_day) AS month_end, sub_category,
  coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales::DECIMAL(38,4)), 0)::DOUBLE AS sales
FROM valid WHERE sub_category IS NOT NULL GROUP BY 1, 2, 3"""


def monthly_category_quantity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and sales per state, month and sub-category; observed combinations only."""
    lines = read_order_lines(spark, folder).where(F.col("sub_category").isNotNull())
    out = monthly_groups(
        lines,
        ["state"],
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        money_sum("sales").alias("sales"),
        extra=["sub_category"],
    )
    return out.select("state", "month_end", "sub_category", "quantity", "sales")


def explored_series(spark: SparkSession, folder: str, categories=EXPLORED_CATEGORIES) -> DataFrame:
    """Monthly sales of the chosen sub-categories, interior empty months as 0."""
    lines = read_order_lines(spark, folder).where(F.col("sub_category").isin(list(categories)))
    return monthly_sum(lines)


CHAIRS_BOOKCASES_MONTHLY_SALES_SQL = MONTHLY_SALES_SQL.replace(
    "FROM order_lines", "FROM order_lines WHERE sub_category IN ('Chairs', 'Bookcases')"
)


def chairs_bookcases_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The Chairs and Bookcases monthly sales series."""
    return explored_series(spark, folder)


ROLLING_MEAN_12_SQL = f"""WITH s AS ({CHAIRS_BOOKCASES_MONTHLY_SALES_SQL})
SELECT month_end, sales,
  CASE WHEN count(sales) OVER w = 12 THEN avg(sales) OVER w END AS rolling_mean
FROM s WINDOW w AS (ORDER BY month_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""


def rolling_mean_12(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month mean of the Chairs and Bookcases monthly sales."""
    return rolling_mean(explored_series(spark, folder), [], "month_end", "sales", 12)


ROLLING_MEAN_12_BY_STATE_SQL = f"""WITH s AS ({MONTHLY_SALES_BY_STATE_SQL})
SELECT state, month_end, sales,
  CASE WHEN count(sales) OVER w = 12 THEN avg(sales) OVER w END AS rolling_mean
FROM s WINDOW w AS (PARTITION BY state ORDER BY month_end ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"""


def rolling_mean_12_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing twelve-month mean of every state's monthly sales."""
    return rolling_mean(_state_series(spark, folder), ["state"], "month_end", "sales", 12)


LAST_MONTHS_BY_STATE_SQL = f"""WITH s AS ({MONTHLY_SALES_BY_STATE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY month_end DESC)::INTEGER AS months_back FROM s)
SELECT state, month_end, sales, months_back FROM r WHERE months_back <= 6"""


def last_months_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The six latest months of every state's series."""
    out = last_periods(_state_series(spark, folder), ["state"], "month_end", 6)
    return out.select("state", "month_end", "sales", F.col("months_back").cast("int"))


MIN_MONTHLY_SALES_BY_STATE_SQL = f"""WITH s AS ({MONTHLY_SALES_BY_STATE_SQL})
SELECT state, min(sales) AS min_sales, arg_min(month_end, (sales, month_end)) AS month_end FROM s GROUP BY state"""


def min_monthly_sales_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's smallest monthly sales and the earliest month reaching it."""
    return series_minimum(_state_series(spark, folder), ["state"], "month_end", "sales")


DAILY_SALES_POINTS_SQL = f"""WITH {COUNTED_LINES_SQL.strip()}
SELECT order_day, sales FROM valid"""


def daily_sales_points(spark: SparkSession, folder: str) -> DataFrame:
    """One (day, sales) point per valid-dated order line; no aggregation."""
    return counted_lines(read_order_lines(spark, folder)).select("order_day", "sales")


LINES_BY_DATE_SQL = f"""WITH {COUNTED_LINES_SQL.strip()}
SELECT row_number() OVER (ORDER BY order_day, row_id)::BIGINT AS pos, row_id, order_day, sales FROM valid"""


def lines_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-dated order lines in chronological order, numbered by (day, row_id)."""
    counted = counted_lines(read_order_lines(spark, folder)).select("row_id", "order_day", "sales")
    return day_id_positions(counted, "order_day", "row_id").select("pos", "row_id", "order_day", "sales")


CHAIRS_BOOKCASES_LINES_SQL = """SELECT * FROM order_lines WHERE sub_category IN ('Chairs', 'Bookcases')"""


def chairs_bookcases_lines(spark: SparkSession, folder: str, categories=EXPLORED_CATEGORIES) -> DataFrame:
    """Order lines of the chosen sub-categories, all columns unchanged."""
    return read_order_lines(spark, folder).where(F.col("sub_category").isin(list(categories)))


def _restatement_sql(keys: list[str]) -> str:
    k = "".join(f"{c}, " for c in keys)
    return f"""WITH {COUNTED_LINES_SQL.strip()},
m AS (SELECT *, last_day(order_day) AS month_end,
        epoch_us(loaded_at) >= epoch_us(((last_day(order_day) + 1) + INTERVAL 1 MONTH)::TIMESTAMP) AS late
      FROM valid),
a AS (SELECT {k}month_end, count(*)::BIGINT AS n_lines, count(*) FILTER (WHERE late)::BIGINT AS n_late_lines,
        coalesce(sum(CASE WHEN NOT late THEN sales::DECIMAL(38,4) END), 0)::DOUBLE AS sales_at_close,
        coalesce(sum(sales::DECIMAL(38,4)), 0)::DOUBLE AS final_sales
      FROM m GROUP BY ALL)
SELECT *, final_sales - sales_at_close AS restated,
  CASE WHEN sales_at_close <> 0 THEN 100.0 * (final_sales - sales_at_close) / sales_at_close END AS restated_pct
FROM a"""


LATE_LINE_RESTATEMENT_SQL = _restatement_sql([])
LATE_LINE_RESTATEMENT_BY_STATE_SQL = _restatement_sql(["state"])


def late_line_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """How much each month's sales change after the month closes (the end of the following month, UTC)
    because of lines loaded late: sales known at close, final sales, and the restatement."""
    return _restatement(spark, folder, [])


def late_line_restatement_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The late-line restatement of every state's monthly sales, in one job."""
    return _restatement(spark, folder, ["state"])


def _restatement(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    month = month_end(parse_mdy(F.col("order_date")))
    close_us = F.unix_date(F.add_months(F.date_add(month, 1), 1)).cast("bigint") * F.lit(86_400_000_000)
    late = F.unix_micros(F.col("loaded_at")) >= close_us
    out = monthly_groups(
        read_order_lines(spark, folder),
        keys,
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        F.count_if(late).cast("bigint").alias("n_late_lines"),
        money_sum(F.when(~late, F.col("sales"))).alias("sales_at_close"),
        money_sum("sales").alias("final_sales"),
    )
    restated = F.col("final_sales") - F.col("sales_at_close")
    return out.select(
        *keys,
        "month_end",
        "n_lines",
        "n_late_lines",
        "sales_at_close",
        "final_sales",
        restated.alias("restated"),
        F.when(F.col("sales_at_close") != 0, F.try_divide(F.lit(100.0) * restated, F.col("sales_at_close"))).alias(
            "restated_pct"
        ),
    )
