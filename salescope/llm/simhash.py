"""SimHash near-duplicate detection with deletion-variant signatures.

A fingerprint is cut into two halves. If two fingerprints differ in at most two bits, one half differs
in at most one, so both hold a common variant of that half with one bit deleted. Every distinct
fingerprint is indexed under its 64 variants; equality on a variant brings candidates together and
their whole fingerprints are compared.

Where a large family of near copies crowds a variant, comparing all its pairs would grow with the
square of the family. Its members are linked exactly by another route instead: fingerprints within one
bit of the same 64-bit value differ from each other in at most two bits, at most 65 of them exist, and
any two fingerprints that differ in one or two bits share such a value.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salescope.llm.components import connected_components
from salescope.llm.hashing import text_bytes
from salescope.llm.rows import row_address
from salescope.session import materialize, ship_package

SHINGLE_WORDS = 3
MAX_BITS = 2
_BLOCK = 1 << 16


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is 1 if it is set in over half the shingles' XXH64 hashes.

    A-Z are lower-cased, words are runs without ASCII white space, repeated shingles count each time.
    A text of fewer words is one shingle; a text without words has the fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    if count == 1:
        return xxh64_intdigest(b" ".join(found), 42)
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.dtype("<u8"), count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        block = hashes[at : at + _BLOCK]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text as a BIGINT holding the 64 bits. Null counts as empty."""

    @F.arrow_udf("long")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(x, words) for x in text_bytes(column)], np.uint64).view(np.int64))

    return of(text)


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of column ``fp`` differing in 1 to ``max_bits`` (1 or 2) bits."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    bits = F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)])
    low_half = F.lit(0xFFFFFFFF)
    variants = prints.select("fp", F.posexplode(bits).alias("deleted", "bit")).select(
        "fp", "deleted", F.when(F.col("deleted") < 32, F.col("fp").bitwiseAND(low_half)).otherwise(F.shiftrightunsigned("fp", 32)).alias("half"), "bit"
    )
    bit_in_half = F.when(F.col("deleted") < 32, F.col("bit")).otherwise(F.shiftrightunsigned("bit", 32))
    variants = variants.select("fp", "deleted", F.col("half").bitwiseAND(F.bitwise_not(bit_in_half)).alias("half"))
    buckets = materialize(variants.groupBy("deleted", "half").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).filter("n > 1"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = buckets.filter("n = 2").select("a", "b").filter(differing <= max_bits)

    crowded = variants.join(buckets.filter("n > 2").select("deleted", "half"), ["deleted", "half"], "left_semi").select("fp").distinct()
    near = crowded.select("fp", F.explode(F.concat(F.array(F.lit(0).cast("long")), bits)).alias("bit")).select("fp", F.col("fp").bitwiseXOR(F.col("bit")).alias("centre"))
    around = near.groupBy("centre").agg(F.collect_list("fp").alias("members")).filter(F.size("members") > 1)
    hub = F.when(F.array_contains("members", F.col("centre")), F.col("centre"))
    if max_bits == 2:
        hub = F.coalesce(hub, F.array_min("members"))
    stars = around.select(hub.alias("a"), F.explode("members").alias("b")).filter("a != b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """file, at, doc_id, fp, component_id and kept for every row of the Parquet table ``docs`` (doc_id, text).

    Documents belong together if a chain of fingerprints, each within ``max_bits`` of the next, joins
    them; component_id is the smallest doc_id of all that are joined. One row of each component is kept:
    the one with that id (null ids come last), and of rows that tie the one with the smallest address,
    which is ``file`` and ``at``.
    """
    ship_package(docs.sparkSession)
    file, at = row_address(docs)
    prints = materialize(docs.select(file.alias("file"), at.alias("at"), "doc_id", fingerprint(F.col("text"), words).alias("fp")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "at"))
    distinct = materialize(prints.groupBy("fp").agg(first.alias("first")))
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    members = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = members.groupBy("root").agg(F.min("first").alias("first"))
    groups = members.select("fp", "root").join(smallest, "root").select("fp", "first")
    kept = (F.col("file") == F.col("first.file")) & (F.col("at") == F.col("first.at"))
    return prints.join(groups, "fp").select("file", "at", "doc_id", "fp", F.col("first.doc_id").alias("component_id"), kept.alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints link: doc_id, fingerprint (hex), component_id."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The Parquet table ``docs`` with one document of each near-duplicate group; columns unchanged."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select(F.col("file").alias("_file"), F.col("at").alias("_at"))
    file, at = row_address(docs)
    return docs.join(dropped, (file == F.col("_file")) & (at == F.col("_at")), "left_anti")
