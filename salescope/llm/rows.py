"""Row identity that holds from one read of a stored table to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_address(docs: DataFrame) -> tuple[Column, Column]:
    """(hash of the file's path, position in the file) of every row of a Parquet table.

    Numbers that Spark deals out by partition change when the table is read again with more or fewer
    executors, because it is then cut differently; these do not.
    """
    place = docs.metadataColumn("_metadata")
    return F.xxhash64(place["file_path"]), place["row_index"]
