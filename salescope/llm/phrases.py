"""Phrases whose words stand together more often than their parts would suggest.

Every word of the corpus starts a suffix, of which only the first few words matter. Suffixes are routed by
their two leading words, so that equal phrases meet in one task, and sorted there by multikey three-way
quicksort: a partition is split into the suffixes whose word at the current depth is smaller than, equal to
or greater than a pivot's. The equal part shares one more word, so its size is the count of that phrase.
Partitions too small for a frequent phrase are abandoned. All partitions are split at once, with array operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from salescope.llm.hashing import MIX
from salescope.session import materialize, ship_package

#: Words of the longest phrase, its least count, and the share of a phrase's places that a longer one may cover.
MAX_WORDS, LEAST, COVERED = 3, 10, 50
#: Phrases reported per language, and the parts in which a language is ranked first.
TOP, PARTS = 2_000, 64
#: Suffixes that one map step counts before they are routed, and that one bucket holds on average.
WINDOW, BUCKET = 1 << 19, 1 << 19
#: Words that make up at least this part of the corpus: suffixes that start with two of them are routed by their third word too.
COMMON = 1_000

_END = b","
_CLEAN = bytes(44 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def _numbering() -> dict[bytes, int]:
    """Numbers words as they are looked up; 0 is the end of a piece of text."""
    known: dict[bytes, int] = defaultdict()
    known.default_factory = known.__len__
    known[_END] = 0
    return known


def _windows(batches: Iterable[pa.RecordBatch], ahead: int, window: int = WINDOW) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """(language, distinct words, tokens as numbers of words) of about ``window`` tokens and ``ahead`` following ones.

    Number 0 is the end of a piece of text. Null languages are ``und``, null texts empty. Texts are kept as
    numbers until a window is full, and a text longer than a window is cut into several.
    """
    held: dict[str, tuple[dict[bytes, int], list[np.ndarray]]] = {}
    size: dict[str, int] = defaultdict(int)
    end = np.zeros(ahead, np.int32)
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            lang = lang.as_py() if lang.is_valid else "und"
            tokens = text.as_py().encode().translate(_CLEAN).replace(_END, b" , ").split() if text.is_valid else []
            tokens.append(_END)
            while len(tokens) > window + ahead:
                known = _numbering()
                numbers = np.fromiter(map(known.__getitem__, tokens[: window + ahead]), np.int32)
                yield lang, list(known), numbers
                tokens = tokens[window:]
            known, parts = held.setdefault(lang, (_numbering(), []))
            parts.append(np.fromiter(map(known.__getitem__, tokens), np.int32, len(tokens)))
            size[lang] += len(tokens)
            if size[lang] >= window:
                yield lang, list(known), np.concatenate([*parts, end])
                del held[lang], size[lang]
    for lang, (known, parts) in held.items():
        yield lang, list(known), np.concatenate([*parts, end])


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, word, n) for every word of the corpus."""
    ship_package(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _windows(batches, 0):
            counts = np.bincount(numbers, minlength=len(words))[1:]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), pa.array(words[1:], pa.binary()).cast(pa.string()), pa.array(counts)], names=["lang", "word", "n"])

    return docs.select("lang", "text").mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def frequent_prefixes(keys: np.ndarray, weights: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Multikey three-way quicksort of suffixes, abandoning partitions that weigh too little.

    ``keys`` has a row for each depth and a column for each suffix; ``weights`` says how often each suffix
    occurs and ``least[depth]`` how much a shared prefix must weigh. Yields (a suffix with the prefix, weight
    of the prefix, number of its words) for all partitions that one step found. Key 0 ends a suffix.
    """
    order = np.arange(keys.shape[1])
    starts, depths = np.zeros(min(1, len(order)), np.int64), np.zeros(min(1, len(order)), np.int64)
    while len(order):
        sizes = np.diff(np.append(starts, len(order)))
        part = np.repeat(np.arange(len(starts)), sizes)
        word = keys[depths[part], order]
        # the middle suffix gives the pivot
        pivot = word[starts + sizes // 2][part]
        side = 3 * part + (word >= pivot) + (word > pivot)
        moved = np.argsort(side, kind="stable")
        order, side = order[moved], side[moved]
        total = np.bincount(side, weights[order], 3 * len(starts)).astype(np.int64)
        depth = np.repeat(depths, 3)
        equal = np.arange(len(total)) % 3 == 1
        firsts = np.searchsorted(side, np.arange(len(total)))
        ended = np.zeros(len(total), bool)
        held = np.flatnonzero(total)
        ended[held] = keys[depth[held], order[firsts[held]]] == 0
        heavy = total >= least[depth]
        found = np.flatnonzero(heavy & equal & ~ended)
        for level in range(len(keys)):
            some = found[depth[found] == level]
            if len(some):
                yield order[firsts[some]], total[some], level + 1
        depth += equal
        go_on = heavy & ~(equal & ended) & (depth < len(keys))
        order = order[go_on[side]]
        kept = np.flatnonzero(go_on)
        lengths = np.bincount(side, minlength=len(total))[kept]
        starts, depths = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)[: len(kept)], depth[kept]


def phrase_counts(docs: DataFrame, words: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST, window: int = WINDOW) -> DataFrame:
    """(lang, phrase, n) for all phrases of two to ``max_words`` words that occur at least ``least`` times."""
    ship_package(docs.sparkSession)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # at most COMMON rows
    common = {(r["lang"], r["word"].encode()) for r in words.filter(F.col("n") * COMMON >= total).select("lang", "word").collect()}
    buckets = max(1, total // BUCKET)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, known, numbers in _windows(batches, max_words - 1, window):
            count = len(numbers) - max_words + 1
            keys = np.stack([numbers[i : i + count] for i in range(max_words)])
            for i in range(1, max_words):
                keys[i][keys[i - 1] == 0] = 0
            keys = keys[:, keys[1] > 0]
            if not keys.shape[1]:
                continue
            # equal suffixes are counted before they are sent
            order = np.lexsort(keys[::-1])
            keys = keys[:, order]
            first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            counts, keys = np.diff(np.append(first, keys.shape[1])), keys[:, first]
            hashes = np.fromiter(map(xxh64_intdigest, known), np.uint64, len(known))
            is_common = np.fromiter(((lang, word) in common for word in known), bool, len(known)) if common else np.zeros(len(known), bool)
            spread = is_common[keys[0]] & is_common[keys[1]]
            target = (hashes[keys[0]] * MIX + hashes[keys[1]]) * MIX
            if max_words > 2:
                target = np.where(spread, (target + hashes[keys[2]]) * MIX, target)
            target = ((target >> np.uint64(33)) % np.uint64(buckets)).astype(np.int64) * 2 + spread
            order = np.argsort(target, kind="stable")
            ends = np.flatnonzero(np.append(np.diff(target[order]) != 0, True)) + 1
            rows = []
            for some in np.split(order, ends[:-1]):
                used, local = np.unique(keys[:, some], return_inverse=True)
                rows.append((int(target[some[0]]), lang, b" ".join([known[i] for i in used]), local.astype(np.int32).tobytes(), counts[some].astype(np.int64).tobytes()))
            for at in range(0, len(rows), 64):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[at : at + 64], strict=True), _ROUTED.types, strict=True)], schema=_ROUTED)

    def sort(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket, lang = (x.as_py() for x in key)
        known = _numbering()
        parts, weights = [], []
        for words_, local, counts in zip(table["words"].to_pylist(), table["keys"].to_pylist(), table["counts"].to_pylist(), strict=True):
            numbers = np.fromiter(map(known.__getitem__, words_.split(b" ")), np.int32)
            parts.append(numbers[np.frombuffer(local, np.int32).reshape(max_words, -1)])
            weights.append(np.frombuffer(counts, np.int64))
        keys, names = np.concatenate(parts, axis=1), list(known)
        # suffixes that start with two common words lie in several buckets: what is rare here may be frequent in all
        enough = np.where(np.arange(max_words) < 2, 1 if bucket % 2 else least, least)
        phrases, found = [], []
        for suffixes, counts, length in frequent_prefixes(keys, np.concatenate(weights), enough):
            if length > 1:
                phrases += [b" ".join([names[i] for i in suffix]).decode() for suffix in keys[:length, suffixes].T]
                found.append(counts)
        return pa.table({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.string()), "n": np.concatenate([np.zeros(0, np.int64), *found])})

    routed = docs.select("lang", "text").mapInArrow(route, "bucket long, lang string, words binary, keys binary, counts binary")
    found = routed.groupBy("bucket", "lang").applyInArrow(sort, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)


_ROUTED = pa.schema([("bucket", pa.int64()), ("lang", pa.string()), ("words", pa.binary()), ("keys", pa.binary()), ("counts", pa.binary())])


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, least: int = LEAST, covered: int = COVERED, window: int = WINDOW) -> DataFrame:
    """Scored phrases of ``docs`` (lang, text): lang, phrase, a, l, r, n and score.

    A-Z count as a-z; phrases do not reach over punctuation or line breaks. ``a`` counts the phrase, ``l`` and
    ``r`` the two parts of its weakest cut, ``n`` all words of the language, and score is a million times
    a * a / (l * r), rounded down. A phrase goes if a longer frequent phrase covers ``covered`` percent of its
    places. Null languages are ``und``; null and empty texts hold no words; repeated rows count each time.
    ``window`` is how many words one map step counts together; it changes no result.
    """
    words = materialize(word_counts(docs))
    phrases = materialize(phrase_counts(docs, words, max_words, least, window))
    parts = words.filter(F.col("n") >= least).select("lang", F.col("word").alias("phrase"), "n").unionByName(phrases)
    split = F.split("phrase", " ")

    def piece(begin: Column, length: Column) -> Column:
        return F.array_join(F.slice("split", begin, length), " ")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), split.alias("split")).select("*", F.explode(F.sequence(F.lit(1), F.size("split") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("left"), piece(F.col("k") + 1, F.size("split") - F.col("k")).alias("right"))
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    whole = {c: F.col(c).cast("decimal(16,0)") for c in "alr"}
    cuts = cuts.withColumn("above", whole["a"] * whole["a"] * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", whole["l"] * whole["r"])
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest)

    inner = phrases.select("lang", "n", split.alias("split")).filter(F.size("split") > 2)
    inner = inner.select("*", F.explode(F.sequence(F.lit(2), F.size("split") - 1)).alias("length"))
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.size("split") - F.col("length") + 1)).alias("begin"))
    around = inner.select("lang", piece(F.col("begin"), F.col("length")).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language in all documents, strongest first."""
    found = collocations(spark.read.parquet(f"{folder}/documents.parquet"))
    # a first ranking of parts of each language keeps a large one out of a single task
    for keys in (("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))), ("lang",)):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= TOP)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
