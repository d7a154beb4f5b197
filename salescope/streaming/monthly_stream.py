"""Monthly sales and quantity per state, month and sub-category, maintained from a stream of lines.

The stream reads order-line files as they land. Lines are aggregated by (state, month end,
sub-category) with no watermark, and the group of lines without a valid date is dropped after the
aggregate: a line loaded months after its order date still updates its
month. The state store holds one row per group, so it is bounded by states x months x categories,
not by lines. Each micro-batch emits the groups it changed (update mode) and ``foreachBatch``
upserts them into a versioned table keyed by batch id, so a batch that is replayed after its version was
published changes nothing. A table therefore belongs to one checkpoint. Progress lives in the checkpoint folder; a restart resumes where the last batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from salescope.functions.numeric import MONEY
from salescope.operators.series import monthly_groups
from salescope.sources import ORDER_LINES_SCHEMA
from salescope.streaming.versioned import latest, publish, read_latest

KEYS = ["state", "month_end", "sub_category"]
RESULT_SCHEMA = StructType(
    [
        StructField("state", StringType()),
        StructField("month_end", DateType()),
        StructField("sub_category", StringType()),
        StructField("sales", DoubleType()),
        StructField("quantity", LongType()),
        StructField("n_lines", LongType()),
    ]
)


def monthly_totals(lines: DataFrame) -> DataFrame:
    """The aggregate itself; works on a batch or a streaming frame (NULL sub-category is a group)."""
    out = monthly_groups(
        lines,
        ["state"],
        F.coalesce(F.sum(F.col("sales").cast(MONEY)), F.lit(0).cast(MONEY)).cast("double").alias("sales"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity"),
        F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        extra=["sub_category"],
    )
    return out.select(*RESULT_SCHEMA.fieldNames())


def _upsert(table: str):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        last = latest(spark, table)
        if last is not None and last["version"] >= batch_id:
            return
        rows = read_latest(spark, table, RESULT_SCHEMA).withColumn("new", F.lit(False)).unionByName(changed.withColumn("new", F.lit(True)))
        # the batch is read once: a second use would run its stateful step again
        values = F.struct(*[c for c in RESULT_SCHEMA.fieldNames() if c not in KEYS])
        merged = rows.groupBy(*KEYS).agg(F.max_by(values, "new").alias("values"))
        publish(merged.select(*KEYS, "values.*"), table, batch_id)

    return apply


def start_monthly_sales_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the stream over Parquet order-line files landing in ``source``.

    With ``available_now`` it processes what has landed (``files_per_batch`` files per micro-batch, by default one for each core of the cluster)
    and stops; otherwise it keeps running with the default trigger. The aggregation state is small
    (one row per state, month and sub-category), so it is kept in ``state_partitions`` partitions
    (default: the cluster's parallelism) rather than the session's shuffle setting; Spark records the
    number in the checkpoint on the first start and keeps it on restarts.
    """
    cores = max(1, spark.sparkContext.defaultParallelism)
    lines = spark.readStream.schema(ORDER_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch or cores).parquet(source)
    writer = (
        monthly_totals(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert(table))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    parts = state_partitions or cores
    # the query runs in a copy of the session taken at start, so the setting applies to it alone
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def read_monthly_sales_table(spark: SparkSession, table: str) -> DataFrame:
    """The current contents of the table the stream maintains."""
    return read_latest(spark, table, RESULT_SCHEMA)
