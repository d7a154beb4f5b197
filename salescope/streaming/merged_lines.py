"""A table of current order lines, kept up to date from CSV exports that overlap.

An export repeats lines that earlier ones held, sometimes corrected. Each merge replaces a line's older version by the
newest: the one in the last file by name, and there the last one. The order of merges makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from salescope.sources.csv_ingest import ACCEPTED_SCHEMA
from salescope.streaming.versioned import latest, publish, read_latest

MERGED_SCHEMA = StructType([*ACCEPTED_SCHEMA.fields]).add("n_versions", LongType())


def newest_versions(lines: DataFrame) -> DataFrame:
    """One row per ``row_id``: all columns of its newest version and the sum of ``n_versions``.

    A missing field of the newest version stays missing. Rows without ``row_id`` cannot be matched and all stay.
    """
    fields = [c for c in lines.columns if c != "n_versions"]
    newest = F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("newest")
    known = lines.where("row_id IS NOT NULL").groupBy("row_id").agg(newest, F.sum("n_versions").alias("n_versions"))
    return known.select("newest.*", "n_versions").unionByName(lines.where("row_id IS NULL"))


def merge_lines(spark: SparkSession, accepted: DataFrame, table: str) -> DataFrame:
    """Merge accepted export lines into the stored ``table`` and return its new state.

    Readers see the old state until the new one is complete, so a merge that stopped can be repeated. Each line is
    to be merged once: a second time counts it as one more version.
    """
    last = latest(spark, table)
    new = accepted.withColumn("n_versions", F.lit(1).cast("long"))
    publish(newest_versions(read_latest(spark, table, MERGED_SCHEMA).unionByName(new)), table, last["version"] + 1 if last else 1)
    return read_latest(spark, table, MERGED_SCHEMA)
