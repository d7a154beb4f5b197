"""Fuzzy line deduplication by MinHash, with DataFrame functions only.

Each distinct line gets a MinHash signature over character shingles; of a long line, a share of the shingles
that their hashes choose is enough. Bands of the signature that agree bring candidate lines together. The rest
of the signature drops those that are plainly different, the exact Jaccard similarity of their character shingles
decides about the others, and a distributed union-find joins what is similar. Of each component the first line
in the table stays.

In a band of many lines each is first compared with two of them, which joins most families of near copies.
The lines that this leaves outside the band's largest family are then compared with all others of the band,
by bitmaps of their shingles. These never rule out a similar pair, and leave few others to compare exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.rows import row_address
from salescope.session import bounded_broadcast, materialize, run_folder

#: Least Jaccard similarity of two lines that count as the same, and the characters of a shingle.
SIMILARITY = 0.8
SHINGLE = 5
#: Two lines become candidates if one band agrees, which has a value for each of 2^PART_BITS parts of the line.
BANDS, PART_BITS = 10, 2
#: A line of this many bytes is signed by a quarter of its shingles, one four times as long by a quarter of those, and so on.
SAMPLED_FROM = 100
#: Values of the signature that are kept with two bits each, and how many of them may differ: similar lines differ in more once in about 2,000 pairs.
SKETCH, MAY_DIFFER = 32, 12
#: 64-bit words of a line's bitmap.
WORDS = 32
#: Most bits of a filter that is sent to all tasks (16 MB).
FILTER_BITS = 1 << 27
#: Larger tables than this are joined by a shuffle.
BROADCAST_BYTES = 8 << 20


def _lines(docs: DataFrame) -> DataFrame:
    """Every line: file and at (the document's address), line_no (from 0), place (in this read), line and its 64-bit key."""
    file, at = row_address(docs)
    lines = docs.select(file.alias("file"), at.alias("at"), F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    return lines.select("file", "at", "line_no", F.monotonically_increasing_id().alias("place"), "line", F.xxhash64("line").alias("key"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table of the shared work folder and read again."""
    path = run_folder(df.sparkSession, "lines")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _among(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``df`` whose hash in ``column`` is in the only column of ``wanted``, and a few others.

    The values of ``wanted`` set bits of a filter that all tasks get, so that most rows are dropped before any shuffle.
    """
    spark = df.sparkSession
    words = min(FILTER_BITS, 1 << (16 * wanted.count()).bit_length()) // 64 or 1
    per_part = min(words, 512)

    def word(value: Column) -> Column:
        return F.shiftright(value, 6).bitwiseAND(F.lit(words - 1))

    value = F.col(wanted.columns[0])
    bits = wanted.select(word(value).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int")).alias("bits"))
    bits = bits.unionByName(spark.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    parts = bits.groupBy(F.shiftright("word", per_part.bit_length() - 1).alias("_part")).agg(F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias("_bits"))
    own = word(F.col(column))
    held = F.get("_bits", F.pmod(own, F.lit(per_part)).cast("int"))
    is_set = F.call_function("shiftright", held, F.col(column).bitwiseAND(F.lit(63)).cast("int")).bitwiseAND(F.lit(1)) == 1
    return df.join(F.broadcast(parts), (F.shiftright(own, per_part.bit_length() - 1) == F.col("_part")) & is_set).select(*df.columns)


def _small(df: DataFrame) -> DataFrame:
    return bounded_broadcast(df, BROADCAST_BYTES)


def _filled(line: Column) -> Column:
    return F.trim(line) != ""


def _masks(line: Column) -> Column:
    """Bits that must be 0 in the hash of a shingle that signs the line.

    Lines near a border between two shares are signed by both, so that similar lines have one in common.
    """
    size, masks = F.octet_length(line), [4**k - 1 for k in range(12)]
    found = F.when(size < SAMPLED_FROM, F.array(F.lit(masks[0])))
    for k, (mask, finer) in enumerate(zip(masks, masks[1:], strict=False)):
        found = found.when(size < SAMPLED_FROM * 3 // 2 * 4**k, F.array(F.lit(mask), F.lit(finer))).when(size < SAMPLED_FROM * 4 ** (k + 1), F.array(F.lit(finer)))
    return found.otherwise(F.array(F.lit(masks[-1])))


def _shingle_hashes(lines: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and h, the hash of a shingle, for every shingle of every line."""
    # four bytes a character, so that a shingle is cut out without walking through the line
    wide = lines.select(*keep, F.encode("line", "UTF-32").alias("wide"))
    starts = F.sequence(F.lit(1), F.length("wide") - 4 * SHINGLE + 1, F.lit(4))
    return wide.select(*keep, "wide", F.explode(starts).alias("at")).select(*keep, F.hash(F.substring("wide", F.col("at"), F.lit(4 * SHINGLE))).alias("h"))


def _signatures(lines: DataFrame) -> DataFrame:
    """(band, key, sketch) for every band of every distinct line that is not blank. Lines that share a band are candidates.

    The hash of a shingle deals it to one of the parts of its line, and each band compares one smallest value of every part.
    """
    # dealt out by key first: all later steps find a line's shingles in one task, so no signature is shuffled
    filled = lines.filter(_filled(F.col("line")) & (F.length("line") >= SHINGLE)).select("key", "line").dropDuplicates(["key"])
    # the first mask passes all that the others do, so each shingle is cut out once
    sampled = _shingle_hashes(filled.select("key", "line", _masks(F.col("line")).alias("masks")), "key", "masks").filter(F.col("h").bitwiseAND(F.col("masks")[0]) == 0)
    shingles = sampled.select("key", "h", F.explode("masks").alias("mask"))
    part = F.shiftrightunsigned("h", 32 - PART_BITS).alias("part")
    mins = shingles.filter(F.col("h").bitwiseAND(F.col("mask")) == 0).groupBy("key", "mask", part).agg(*[F.min(F.hash("h", F.lit(b))).alias(f"m{b}") for b in range(BANDS)])
    bands = [F.bit_xor(F.xxhash64(F.lit(b), "mask", "part", f"m{b}")) for b in range(BANDS)]
    each = SKETCH >> PART_BITS
    bits = reduce(Column.bitwiseOR, [F.shiftleft(F.col(f"m{b}").bitwiseAND(F.lit(3)).cast("long"), 2 * b) for b in range(each)])
    sketch = F.bit_or(F.call_function("shiftleft", bits, F.col("part") * F.lit(2 * each)))
    # stored with one row for each line, which takes a third of the room
    stored = _stored(mins.groupBy("key", "mask").agg(sketch.alias("sketch"), F.array(*bands).alias("bands")).drop("mask"))
    return stored.select("key", "sketch", F.explode("bands").alias("band"))


def _may_match(a: str, b: str) -> Column:
    """False if two sketches differ in too many values for similar lines."""
    differ = F.col(a).bitwiseXOR(F.col(b))
    return F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555))) <= MAY_DIFFER


def _bands(signatures: DataFrame) -> DataFrame:
    """Bands of two lines or more: their number, and the smallest and the largest key with their sketches."""
    ends = [F.min("key").alias("low"), F.min_by("sketch", "key").alias("low_sketch"), F.max("key").alias("high"), F.max_by("sketch", "key").alias("high_sketch")]
    return signatures.groupBy("band").agg(F.count("*").alias("n"), *ends).filter("n > 1")


def _candidates(signatures: DataFrame, bands: DataFrame) -> DataFrame:
    """Pairs (a, b) of line keys: in each band, every line with the smallest and the largest key."""
    pairs = bands.filter(_may_match("low_sketch", "high_sketch")).select(F.col("low").alias("a"), F.col("high").alias("b"))
    crowded = signatures.join(_small(bands.filter("n > 2")), "band")
    for end in ("low", "high"):
        pairs = pairs.unionByName(crowded.filter(_may_match("sketch", f"{end}_sketch")).select(F.col(end).alias("a"), F.col("key").alias("b")))
    return _ordered(pairs)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _texts(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """(key, line) of each of the lines that ``keys`` names."""
    keys = materialize(keys.distinct())
    return _among(lines.select("key", "line"), "key", keys).dropDuplicates(["key"]).join(keys, "key", "left_semi")


def _bitmaps(texts: DataFrame) -> DataFrame:
    """(key, n, w0, w1, ...): the number of different shingles of a line and a bitmap in which each of them sets one bit."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("h").bitwiseAND(F.lit(63)))
    words = _shingle_hashes(texts, "key").distinct().groupBy("key", F.pmod(F.shiftright("h", 6), F.lit(WORDS)).alias("word")).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n"))
    return words.groupBy("key").agg(F.sum("n").alias("n"), *[F.coalesce(F.max(F.when(F.col("word") == w, F.col("bits"))), F.lit(0).cast("long")).alias(f"w{w}") for w in range(WORDS)])


def _may_overlap(a: str, b: str, similarity: float) -> Column:
    """False only if two lines are not similar: each bit that differs takes a shingle that one of them lacks.

    Shingles with equal hashes count once, which the added 1 makes up for.
    """
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"{a}w{w}").bitwiseXOR(F.col(f"{b}w{w}"))) for w in range(WORDS)])
    return differ * (1 + similarity) <= (F.col(f"{a}n") + F.col(f"{b}n")) * (1 - similarity) + 1


def _left_over(signatures: DataFrame, bands: DataFrame, links: DataFrame, lines: DataFrame | None = None, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) that share a band, are not connected by ``links`` and may be similar.

    Lines of a band's largest family need no comparison with each other, so a family of any size costs
    only its comparisons with the lines outside it. With ``lines``, bitmaps rule out most pairs that are not similar.
    """
    roots = _small(connected_components(links))
    crowded = signatures.join(_small(bands.filter("n > 3").select("band", "low", "high")), "band")
    members = _stored(crowded.join(roots, F.col("key") == F.col("node"), "left").select("band", "key", "sketch", "low", "high", F.coalesce("root", "key").alias("root")))
    families = members.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(F.max_by("root", "n").alias("main"), F.count("*").alias("families"))
    rest = members.filter("key != low and key != high").join(_small(families.filter("families > 1").select("band", "main")), "band")
    rest = _stored(rest.select("band", "key", "sketch", "root", (F.col("root") != F.col("main")).alias("outside")))
    if lines is None:
        return _ordered(_within_bands(rest, F.lit(True)))
    # most lines are ruled out by their sketches against all others, and need no bitmap
    near = _stored(_with_match(rest))
    near = _stored(near.join(_bitmaps(_texts(lines, near.select("key"))), "key"))
    return _ordered(_within_bands(near, _may_overlap("one_", "other_", similarity)))


def _with_match(rest: DataFrame) -> DataFrame:
    """The rows of ``rest`` whose sketch may match that of another family's line in the band, each row once."""
    other = rest.select([F.col(c).alias(f"other_{c}") for c in rest.columns])
    apart = (F.col("root") != F.col("other_root")) & (F.col("outside") | F.col("other_outside"))
    return rest.join(other, (F.col("band") == F.col("other_band")) & apart & _may_match("sketch", "other_sketch"), "left_semi")


def _within_bands(rest: DataFrame, may_match: Column) -> DataFrame:
    """The pairs (a, b) of a band, one of them outside its largest family, that sketches and ``may_match`` let pass."""
    one, other = (rest.select([F.col(c).alias(f"{side}_{c}") for c in rest.columns]) for side in ("one", "other"))
    apart = (F.col("one_root") != F.col("other_root")) & (~F.col("other_outside") | (F.col("one_key") < F.col("other_key")))
    found = one.filter("one_outside").join(other, (F.col("one_band") == F.col("other_band")) & apart & _may_match("one_sketch", "other_sketch") & may_match)
    return found.select(F.col("one_key").alias("a"), F.col("other_key").alias("b"))


def _shingles(line: Column) -> Column:
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), F.lit(1)), lambda x: F.xxhash64(x)))


def _alike(a: Column, b: Column, similarity: float) -> Column:
    """True if the shingle sets of two lines overlap enough. Lambdas name the sets, so each is built once."""

    def enough(sets: Column) -> Column:
        total = F.size(sets["a"]) + F.size(sets["b"])
        return F.exists(F.array(F.size(F.array_intersect(sets["a"], sets["b"]))), lambda n: (n > 0) & (n >= similarity * (total - n)))

    return F.exists(F.array(F.struct(_shingles(a).alias("a"), _shingles(b).alias("b"))), enough)


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of keys whose lines are similar enough."""
    pairs = materialize(pairs)
    # the joins carry the lines themselves: their shingle sets take many times the room
    texts = _texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("key")))
    both = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
    return materialize(both.filter(_alike(F.col("line_a"), F.col("line_b"), similarity)).select("a", "b"))


def similar_lines(lines: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Verified pairs (a, b) of keys of different lines whose shingle sets are similar enough."""
    signatures = _signatures(lines)
    # most bands hold one line, and counting them takes a third of the room that their lines would
    shared = materialize(signatures.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band"))
    signatures = _stored(_among(signatures, "band", shared))
    bands = materialize(_bands(signatures))
    links = _verified(_candidates(signatures, bands), lines, similarity)
    return links.unionByName(_verified(_left_over(signatures, bands, links, lines, similarity), lines, similarity))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The lines to drop from the Parquet table ``docs``: file, at and ``dropped``, line numbers from 0.

    Lines are cut at line breaks. A line goes if an equal or similar line stands earlier in the table,
    in the same document or another. Blank lines always stay; null texts have none to drop. ``file``
    and ``at`` are the row's address; rows that keep all lines are left out.
    """
    lines = _lines(docs)
    places = _stored(lines.filter(_filled(F.col("line"))).select("file", "at", "line_no", "place", "key"))
    roots = connected_components(similar_lines(lines, similarity))
    grouped = places.join(_small(roots), F.col("key") == F.col("node"), "left").select("file", "at", "line_no", "place", F.coalesce("root", "key").alias("component"))
    kept = grouped.groupBy("component").agg(F.min("place").alias("kept"), F.count("*").alias("n")).filter("n > 1")
    repeats = grouped.join(_small(kept), "component").filter("place != kept")
    return repeats.groupBy("file", "at").agg(F.sort_array(F.collect_list("line_no")).alias("dropped"))


def _with_dropped(docs: DataFrame, similarity: float, *columns: str | Column) -> DataFrame:
    """The ``columns`` of ``docs`` with ``_dropped``, the numbers of the lines to drop; null if all stay."""
    found = repeated_lines(docs, similarity).toDF("_file", "_at", "_dropped")
    file, at = row_address(docs)
    rows = docs.select(*columns, file.alias("_own_file"), at.alias("_own_at"))
    return rows.join(found, (F.col("_own_file") == F.col("_file")) & (F.col("_own_at") == F.col("_at")), "left")


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without lines that repeat earlier ones, exactly or nearly; columns unchanged, n_chars renewed.

    Documents always stay; one whose lines all stand elsewhere keeps an empty text.
    """
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_dropped")
    text = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    out = _with_dropped(docs, similarity, "*").withColumn("text", F.when(F.col("_dropped").isNotNull(), text).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_dropped").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeated lines in all documents: doc_id, n_lines, n_dropped and the dropped lines' numbers."""
    n_lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines")
    # lines are counted before the join, which then moves no text
    found = _with_dropped(spark.read.parquet(f"{folder}/documents.parquet"), SIMILARITY, "doc_id", n_lines)
    dropped = F.coalesce("_dropped", F.array().cast("array<int>"))
    return found.select("doc_id", "n_lines", F.size(dropped).cast("long").alias("n_dropped"), dropped.alias("dropped"))
