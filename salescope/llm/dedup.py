"""Exact deduplication by Grace hashing.

Texts are partitioned by a hash until each part's distinct texts fit in memory: first over the cluster
by Spark's shuffle, then, only where a part is still too large, into spill files by further hashes. A part
that fits is deduplicated in a hash table that compares complete texts (a Python dict: open addressing,
whole keys compared). Each task first removes copies among its own rows the same way, so a text that
makes up a third of the corpus reaches the shuffle once per task.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salescope.llm.rows import row_address
from salescope.session import ship_package

#: Bytes of distinct texts that one task holds in memory before it spills.
TABLE_BYTES = 128_000_000
SPILL_FILES = 16
_ENTRY_BYTES = 200
_OUT_BYTES = 8_000_000

#: A text, the row that stays for it (whether its id is null, id, position) and its number of rows.
Group = tuple[bytes, tuple, int]


def distinct_texts(groups: Iterable[Group], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Group]:
    """Merge groups with equal texts, spilling to files when the distinct texts outgrow ``table_bytes``."""
    table: dict[bytes, tuple[tuple, int]] = {}
    held = 0
    groups = iter(groups)
    for text, row, n in groups:
        known = table.get(text)
        if known:
            table[text] = (min(known[0], row), known[1] + n)
            continue
        table[text] = (row, n)
        held += len(text) + _ENTRY_BYTES
        if held > table_bytes and len(table) > 1:
            yield from _spilled(table, groups, table_bytes, level)
            return
    for text, (row, n) in table.items():
        yield text, row, n


def _spilled(table: dict, rest: Iterator[Group], table_bytes: int, level: int) -> Iterator[Group]:
    files = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
    try:
        for group in chain(((text, *table[text]) for text in table), rest):
            pickle.dump(group, files[xxh64_intdigest(group[0], level) % SPILL_FILES])
        table.clear()
        for file in files:
            file.seek(0)
            yield from distinct_texts(_read(file), table_bytes, level + 1)
            file.close()
    finally:
        for file in files:
            file.close()


def _read(file) -> Iterator[Group]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def normalised(text: bytes) -> bytes:
    """Each run of ASCII white space becomes one space; null has become an empty text before."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def normalised_text(text: Column) -> Column:
    """The same as a column expression."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


_LOCAL = pa.schema([("text", pa.binary()), ("no_id", pa.bool_()), ("doc_id", pa.int64()), ("row", pa.int64()), ("n", pa.int64())])


def _deduplicate_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        (normalised(text or b""), (doc_id is None, doc_id or 0, row), 1)
        for b in batches
        for text, doc_id, row in zip(b["text"].cast("binary").to_pylist(), b["doc_id"].to_pylist(), b["row"].to_pylist(), strict=True)
    )
    out, held = [], 0
    for text, (no_id, doc_id, row), n in distinct_texts(rows):
        out.append((text, no_id, doc_id, row, n))
        held += len(text)
        if held > _OUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), _LOCAL.types, strict=True)], schema=_LOCAL)
            out, held = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out, strict=True), _LOCAL.types, strict=True)], schema=_LOCAL)


def _merge_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = ((r["text"], (r["no_id"], r["doc_id"], r["row"]), r["n"]) for b in batches for r in b.to_pylist())
    out = [(sha256(text).hexdigest(), None if no_id else doc_id, row, n) for text, (no_id, doc_id, row), n in distinct_texts(groups)]
    columns = list(zip(*out, strict=True)) or [[], [], [], []]
    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()), strict=True)], names=["digest", "keep_id", "keep_row", "group_size"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 for every row of the Parquet table ``docs`` (BIGINT doc_id, text).

    Of equal texts the row with the smallest doc_id stays; null ids come last, and of rows that tie one
    stays, always the same.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64(*row_address(docs)).alias("row"))
    local = rows.mapInArrow(_deduplicate_rows, "text binary, no_id boolean, doc_id long, row long, n long")
    dealt = local.repartition(F.xxhash64("text"))
    groups = dealt.mapInArrow(_merge_groups, "digest string, keep_id long, keep_row long, group_size long")
    digests = rows.select("doc_id", "row", F.sha2(normalised_text(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    return digests.join(groups, F.col("text_sha256") == F.col("digest")).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact copies among all documents, ignoring differences in white space; one row per document."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
