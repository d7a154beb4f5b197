"""Versioned snapshot tables: each update writes a complete snapshot and then publishes it.

A snapshot goes to a new folder under ``<table>/snapshots``; one record in ``<table>/versions`` then names
the folder, its version and the load time its data reach. Readers follow the records only, so they never
see half a snapshot, and an update that stops before its record has changed nothing. Earlier snapshots
stay until the table's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_RECORD = "version long, folder string, loaded_until timestamp"


def _record(spark: SparkSession, table: str, version: int, folder: str, loaded_until: dt.datetime | None) -> None:
    record = spark.createDataFrame([(version, folder, loaded_until)], _RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{table}/versions")


def publish(df: DataFrame, table: str, version: int, loaded_until: dt.datetime | None = None) -> None:
    """Write ``df`` as the snapshot ``version`` of ``table`` and make it the one that readers see."""
    folder = f"snapshots/{version}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(f"{table}/{folder}")
    _record(df.sparkSession, table, version, folder, loaded_until)


def latest(spark: SparkSession, table: str) -> Row | None:
    """The record (version, folder, loaded_until) of the newest published snapshot, or None."""
    try:
        records = spark.read.schema(_RECORD).parquet(f"{table}/versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return records.orderBy(F.desc("version"), "folder").first()


def read_latest(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The newest published snapshot, or an empty frame with ``schema``."""
    last = latest(spark, table)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/{last['folder']}")
