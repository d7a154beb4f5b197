"""Global row positions without a single-partition window.

A window with no partition key sorts every row in one task. Instead the rows are range-partitioned by
the full sort key, each partition numbers its own rows, and the sizes of the partitions before it are
added. A value shared by a large share of the rows (a busy day) spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import materialize


def day_id_positions(df: DataFrame, day: str, row_id: str, out: str = "pos") -> DataFrame:
    """1-based position of each row sorted by (``day``, ``row_id``); rows tied on both are copies."""
    # stored, so that positions and partition sizes come from the same partitioning
    ranged = materialize(df.repartitionByRange(day, row_id).withColumn("_part", F.spark_partition_id()))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(day, row_id)
    numbered = ranged.withColumn("_nr", F.row_number().over(within)).join(offsets, "_part")
    return numbered.withColumn(out, (F.col("_offset") + F.col("_nr")).cast("bigint")).drop("_offset", "_nr", "_part")
