import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from salescope.sources import ORDER_LINES_SCHEMA
from salescope.streaming import monthly_stream, refresh, versioned


def _line(row_id, order_date, state, sub, sales, qty, loaded):
    # made-up order line for the test
    return (row_id, "OR-1", order_date, None, None, "C-1", None, None, None, None, state, None, None, "P-1", None, sub, None, sales, qty, None, None, loaded)


LINES = [
    _line(1, "1/5/2020", "A", "Chairs", 10.0, 1, dt.datetime(2020, 1, 6)),
    _line(2, "1/31/2020", "A", None, 5.5, None, dt.datetime(2020, 2, 1)),
    _line(3, "2/30/2020", "A", "Chairs", 99.0, 9, dt.datetime(2020, 3, 1)),
    _line(4, "3/2/2020", "B", "Tables", None, 2, dt.datetime(2020, 3, 3)),
    _line(4, "3/2/2020", "B", "Tables", None, 2, dt.datetime(2020, 3, 3)),
    _line(5, "1/9/2020", "A", "Chairs", 1.25, 3, dt.datetime(2021, 6, 1)),
]


def test_stream_restart_counts_every_line_once(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    df = spark.createDataFrame(LINES, ORDER_LINES_SCHEMA)
    for i, part in enumerate((df.where(F.col("row_id") <= 2), df.where(F.col("row_id") > 2))):
        part.coalesce(1).write.parquet(f"{root}/landing/drop_{i}")
        q = monthly_stream.start_monthly_sales_stream(spark, f"{root}/landing/*", f"{root}/table", f"{root}/ck")
        q.awaitTermination()
    # a third run with nothing new changes nothing
    monthly_stream.start_monthly_sales_stream(spark, f"{root}/landing/*", f"{root}/table", f"{root}/ck").awaitTermination()
    got = {(r.state, r.month_end, r.sub_category): (r.sales, r.quantity, r.n_lines) for r in monthly_stream.read_monthly_sales_table(spark, f"{root}/table").collect()}
    assert got == {
        ("A", dt.date(2020, 1, 31), "Chairs"): (11.25, 4, 2),
        ("A", dt.date(2020, 1, 31), None): (5.5, 0, 1),
        ("B", dt.date(2020, 3, 31), "Tables"): (0.0, 4, 2),
    }


def test_refresh_is_idempotent_per_bound(spark):
    store = tempfile.mkdtemp(prefix="refresh-test-") + "/store"
    df = spark.createDataFrame(LINES, ORDER_LINES_SCHEMA)
    bound = dt.datetime(2020, 2, 15)
    assert refresh.refresh(spark, df, store, bound) == 1
    assert refresh.refresh(spark, df, store, bound) == 1
    assert refresh.refresh(spark, df, store) == 2
    assert refresh.refresh(spark, df, store) == 2
    stored = versioned.read_latest(spark, f"{store}/aggregates", refresh.AGG_SCHEMA)
    rows = {(r.order_date, r.sub_category): (float(r.sales), r.quantity, r.n_lines) for r in stored.collect()}
    assert rows[(dt.date(2020, 1, 31), "Chairs")] == (11.25, 4, 2)
    assert rows[(dt.date(2020, 3, 31), "Tables")] == (0.0, 4, 2)
    assert sum(n for _, _, n in rows.values()) == 5


def _stop(*_):
    raise RuntimeError("stopped before the record")


def test_refresh_stopped_before_its_record_is_repeated(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="refresh-test-") + "/store"
    df = spark.createDataFrame(LINES, ORDER_LINES_SCHEMA)
    refresh.refresh(spark, df, store, dt.datetime(2020, 2, 15))
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "_record", _stop)
        with pytest.raises(RuntimeError):
            refresh.refresh(spark, df, store)
    assert refresh.progress(spark, store) == (1, dt.datetime(2020, 2, 15))
    assert refresh.refresh(spark, df, store) == 2
    stored = versioned.read_latest(spark, f"{store}/aggregates", refresh.AGG_SCHEMA)
    assert stored.agg(F.sum("n_lines")).first()[0] == 5


def test_stream_stopped_before_its_record_is_repeated(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="stream-test-")
    spark.createDataFrame(LINES, ORDER_LINES_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/drop")

    def run():
        monthly_stream.start_monthly_sales_stream(spark, f"{root}/landing/*", f"{root}/table", f"{root}/ck").awaitTermination()

    with monkeypatch.context() as patch:
        patch.setattr(versioned, "_record", _stop)
        with pytest.raises(Exception, match="stopped before the record"):
            run()
    assert monthly_stream.read_monthly_sales_table(spark, f"{root}/table").count() == 0
    run()
    assert monthly_stream.read_monthly_sales_table(spark, f"{root}/table").agg(F.sum("n_lines")).first()[0] == 5


def test_stream_reads_a_file_for_each_core_at_once(spark, tmp_path):
    lines = spark.createDataFrame([], ORDER_LINES_SCHEMA)
    for i in range(spark.sparkContext.defaultParallelism):
        lines.coalesce(1).write.parquet(f"{tmp_path}/landing/drop_{i}")
    query = monthly_stream.start_monthly_sales_stream(spark, f"{tmp_path}/landing/*", f"{tmp_path}/table", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert [p.name for p in (tmp_path / "checkpoint" / "commits").glob("[0-9]*")] == ["0"]
