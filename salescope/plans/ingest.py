"""Ingest jobs: raw CSV export lines to typed order lines and a quarantine of rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators.features import feature_table
from salescope.session import run_folder
from salescope.sources import FEATURE_TABLE_SCHEMA, read_order_csv_lines
from salescope.sources.csv_ingest import parse_lines, read_accepted, read_export_lines, read_quarantine, write_ingest
from salescope.sources.files import write_parquet
from salescope.streaming.merged_lines import merge_lines


def _ingest(spark: SparkSession, folder: str) -> str:
    path = f"{run_folder(spark, 'csv_ingest')}/order_lines_ingest"
    write_ingest(parse_lines(read_order_csv_lines(spark, folder), keep_skipped=False), path)
    return path


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines from the accepted export lines (rejected lines go to the quarantine)."""
    return read_accepted(spark, _ingest(spark, folder))


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines the ingest rejects, with the first reason each fails."""
    return read_quarantine(spark, _ingest(spark, folder))


def export_files_to_feature_table(spark: SparkSession, exports: str) -> DataFrame:
    """Scan the CSV export files under ``exports``, set bad lines aside and build the monthly feature table.

    Accepted lines, the quarantine and the feature table are stored in a new folder of the work root.
    """
    path = run_folder(spark, "export_files")
    write_ingest(parse_lines(read_export_lines(spark, exports), keep_skipped=False), f"{path}/lines")
    write_parquet(feature_table(read_accepted(spark, f"{path}/lines")), f"{path}/feature_table")
    return spark.read.schema(FEATURE_TABLE_SCHEMA).parquet(f"{path}/feature_table")


# Over the accepted lines as a table ``accepted``; parsing them is not SQL's work.
MERGED_CSV_EXPORTS_SQL = """SELECT *, count(*) OVER (PARTITION BY row_id, CASE WHEN row_id IS NULL THEN file_name || '/' || line_no END)::BIGINT AS n_versions
FROM accepted
QUALIFY row_id IS NULL OR row_number() OVER (PARTITION BY row_id ORDER BY file_name DESC, line_no DESC) = 1"""


def merged_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The current order lines of all exports: a line exported several times counts once, as last exported."""
    return merge_lines(spark, csv_ingest(spark, folder), f"{run_folder(spark, 'merged_exports')}/order_lines")
