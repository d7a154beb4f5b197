from pyspark.sql import functions as F

from salescope.operators.distributions import spread_rows
from salescope.session import bounded_broadcast


def _is_broadcast(df, capsys) -> bool:
    capsys.readouterr()
    df.explain("extended")
    return "strategy=broadcast" in capsys.readouterr().out


def test_broadcast_only_below_the_measured_limit(spark, capsys):
    small = spark.range(10).withColumn("v", F.col("id") * 2)
    assert _is_broadcast(bounded_broadcast(small, max_bytes=480), capsys)
    assert not _is_broadcast(bounded_broadcast(small, max_bytes=479), capsys)
    assert sorted(r.v for r in bounded_broadcast(small, max_bytes=479).collect()) == [2 * i for i in range(10)]


def test_rows_are_spread_only_when_partitions_are_few(spark):
    cores = spark.sparkContext.defaultParallelism
    few = spark.range(100).coalesce(1)
    many = spark.range(0, 100, 1, cores * 2)
    assert spread_rows(few).rdd.getNumPartitions() == cores
    assert spread_rows(many).rdd.getNumPartitions() == cores * 2
