"""Ranked lexical search with Block-Max MaxScore.

The documents of a task are indexed in segments. A segment keeps, for every word that a query asks for, a list
of the documents that hold it, compressed in blocks; each block also stores the best pairs of word count and
document length in it, which bound the scores inside. Once the corpus statistics are known, every task
searches its segments. The words of a query whose bounds together cannot reach the worst score among the best
documents so far are non-essential: they name no candidates, and a candidate of the other words is dropped
as soon as the bounds of the blocks that it falls into rule it out, before those blocks are decompressed.
The best documents of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.hashing import text_bytes
from salescope.session import materialize, ship_package

#: Documents returned for each query.
BEST = 20
#: Documents of a segment (at most 65,536), words that close it early, and documents of a block.
SEGMENT, SEGMENT_WORDS, BLOCK = 4_096, 1 << 23, 128
#: Queries that are searched in one pass over the documents.
QUERIES = 2_048

# letters and digits of ASCII, and everything beyond ASCII
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The words of a text: letters, digits and characters beyond ASCII; A-Z count as a-z."""
    return text.translate(_CLEAN).split()


def _packed(numbers: np.ndarray) -> bytes:
    """Small numbers in as few bytes each as the largest needs, after one byte that says how many."""
    width = 1 if numbers.max() < 1 << 8 else 2 if numbers.max() < 1 << 16 else 4 if numbers.max() < 1 << 32 else 8
    return bytes([width]) + numbers.astype(f"<u{width}").tobytes()


def _unpacked(data: bytes, count: int) -> tuple[np.ndarray, bytes]:
    end = 1 + count * data[0]
    return np.frombuffer(data[1:end], f"<u{data[0]}").astype(np.int64), data[end:]


_SEGMENT = pa.schema(
    [
        ("ids", pa.binary()),  # document ids
        ("sizes", pa.binary()),  # words of each document
        ("term", pa.list_(pa.int32())),  # of each block: its term,
        ("first", pa.list_(pa.int32())),  # its first document,
        ("count", pa.list_(pa.int32())),  # the number of its documents,
        ("pairs", pa.list_(pa.int32())),  # the number of its best pairs,
        ("block", pa.list_(pa.binary())),  # and its compressed documents and counts
        ("best_tf", pa.binary()),
        ("best_size", pa.binary()),
    ]
)


def _segment(ids: list[int], sizes: list[int], parts: list[np.ndarray], in_block: int) -> pa.RecordBatch:
    """Index documents; ``parts`` has, for each word occurrence, term * 65,536 + document."""
    keys, tf = np.unique(np.concatenate([np.zeros(0, np.int64), *parts]), return_counts=True)
    term, doc = keys >> 16, keys & 0xFFFF
    size = np.array(sizes, np.int64)
    begins = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
    within = np.arange(len(term)) - np.repeat(begins, np.diff(np.append(begins, len(term))))
    firsts = np.flatnonzero(within % in_block == 0)
    counts = np.diff(np.append(firsts, len(term)))
    of_block = np.repeat(np.arange(len(firsts)), counts)
    # of documents with as high a count, only shorter ones can score more
    order = np.lexsort((size[doc], -tf, of_block))
    falling = size[doc][order] - of_block * (int(size.max(initial=0)) + 1)
    best = order[np.append(True, falling[1:] < np.minimum.accumulate(falling)[:-1])[: len(order)]]
    steps = np.diff(doc, prepend=0)
    steps[firsts] = 0
    blocks = [_packed(steps[a : a + n]) + _packed(tf[a : a + n]) for a, n in zip(firsts, counts, strict=True)]
    pairs = np.bincount(of_block[best], minlength=len(firsts))
    row = [np.array(ids, np.int64).tobytes(), size.tobytes(), term[firsts], doc[firsts], counts, pairs, blocks, tf[best].astype(np.int64).tobytes(), size[doc[best]].tobytes()]
    return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _SEGMENT.types, strict=True)], schema=_SEGMENT)


class _Postings:
    """One segment, ready to be searched: scores are those of a term of weight 1."""

    def __init__(self, row: dict, documents: int, words: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.lengths = self._length(np.frombuffer(row["sizes"], np.int64), documents, words)
        self.first, self.count, self.blocks = np.array(row["first"]), np.array(row["count"]), row["block"]
        term = np.array(row["term"], np.int64)
        pairs = np.array(row["pairs"], np.int64)
        self.bounds = np.zeros(0, np.int64)
        self.lists: dict[int, tuple[int, int, int]] = {}
        if len(term):
            best = self._score(np.frombuffer(row["best_tf"], np.int64), self._length(np.frombuffer(row["best_size"], np.int64), documents, words))
            self.bounds = np.maximum.reduceat(best, np.cumsum(pairs) - pairs)
            begins = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
            tops = np.maximum.reduceat(self.bounds, begins)
            self.lists = {t: (a, b, top) for t, a, b, top in zip(term[begins].tolist(), begins.tolist(), [*begins[1:].tolist(), len(term)], tops.tolist(), strict=True)}
        self.decoded: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.whole: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @staticmethod
    def _length(sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
        return 75 + 25 * sizes * documents // words

    @staticmethod
    def _score(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1_000_000_000 * tf // (1000 * tf + 12 * length)

    def decode(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a block and their scores."""
        if block not in self.decoded:
            steps, rest = _unpacked(self.blocks[block], self.count[block])
            docs = self.first[block] + np.cumsum(steps)
            self.decoded[block] = docs, self._score(_unpacked(rest, self.count[block])[0], self.lengths[docs])
        return self.decoded[block]

    def all_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a term and their scores."""
        if term not in self.whole:
            begin, end, _ = self.lists[term]
            self.whole[term] = tuple(map(np.concatenate, zip(*map(self.decode, range(begin, end)), strict=True)))
        return self.whole[term]

    def search(self, query: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score at least ``least`` for (term, weight) pairs, and above 0."""
        held = sorted((weight * self.lists[term][2], term, weight) for term, weight in query if term in self.lists)
        reach = np.cumsum([bound for bound, _, _ in held])
        others = int(np.searchsorted(reach, least, side="left")) if held else 0
        total = np.zeros(len(self.ids), np.int64)
        for _, term, weight in held[others:]:
            docs, scores = self.all_of(term)
            total[docs] += weight * scores
        found = np.flatnonzero(total)
        for i in range(others - 1, -1, -1):
            found = found[total[found] + reach[i] >= least]
            if not len(found):
                break
            _, term, weight = held[i]
            begin, end, _ = self.lists[term]
            block = begin + np.maximum(np.searchsorted(self.first[begin:end], found, side="right") - 1, 0)
            possible = total[found] + weight * self.bounds[block] + (reach[i - 1] if i else 0) >= least
            found, block = found[possible], block[possible]
            for b in np.unique(block):
                docs, scores = self.decode(b)
                total[docs] += weight * scores
        found = found[total[found] >= max(1, least)]
        return self.ids[found], total[found]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_some(docs: DataFrame, queries: list[tuple], k: int, in_segment: int, in_block: int) -> DataFrame:
    """Search for a bounded list of (id, text) queries."""
    asked = [Counter(terms((text or "").encode())) for _, text in queries]
    known = {term: i for i, term in enumerate(sorted(set().union(*asked)))}

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, parts, held = [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), strict=True):
                words = terms(text)
                if not words:
                    continue
                found = np.fromiter(map(known.get, words, repeat(-1)), np.int64, len(words))
                parts.append((found[found >= 0] << 16) + len(ids))
                ids.append(doc_id)
                sizes.append(len(words))
                held += len(words)
                if len(ids) == in_segment or held >= SEGMENT_WORDS:
                    yield _segment(ids, sizes, parts, in_block)
                    ids, sizes, parts, held = [], [], [], 0
        if ids:
            yield _segment(ids, sizes, parts, in_block)

    columns = ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'array<binary>' if f.type.value_type == pa.binary() else 'array<int>'}" for f in _SEGMENT)
    segments = materialize(docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL").mapInArrow(index, columns))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Documents that hold each term, then all documents (term -1) and their words (-2)."""
        held, documents, words = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for sizes, term, count in zip(batch["sizes"].to_pylist(), batch["term"], batch["count"], strict=True):
                np.add.at(held, term.values.to_numpy(), count.values.to_numpy())
                documents += len(sizes) // 8
                words += int(np.frombuffer(sizes, np.int64).sum())
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, [-1, -2])), pa.array(np.append(held[at], [documents, words]))], names=["term", "n"])

    # as many rows as the queries have different words
    stats = {r["term"]: r["n"] for r in segments.select("sizes", "term", "count").mapInArrow(measure, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents, words = stats.get(-1, 0), stats.get(-2, 0)
    weight = {i: math.floor(1000 * math.log((2 * documents + 2) / (2 * stats[i] + 1))) for i in known.values() if i in stats}
    wanted = [[(known[t], n * weight[known[t]]) for t, n in query.items() if weight.get(known[t])] for query in asked]

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best = [none] * len(wanted)
        for batch in batches:
            for row in batch.to_pylist():
                segment = _Postings(row, documents, words)
                for i, query in enumerate(wanted):
                    ids, scores = best[i]
                    found = segment.search(query, int(scores[-1]) if len(scores) == k else 0)
                    if len(found[0]):
                        best[i] = _best(np.append(ids, found[0]), np.append(scores, found[1]), k)
        query = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        ids, scores = map(np.concatenate, zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    found = segments.mapInArrow(search, "query long, doc_id long, score long")
    return _merged(found.withColumn("part", F.spark_partition_id() % 64), k, "query", "part").drop("part")


def _merged(found: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = BEST, in_segment: int = SEGMENT, in_block: int = BLOCK) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score (above 0); equal scores by ascending doc_id. A word's weight
    grows with its rarity, repeated words of a query count each time, and long documents score lower. Documents
    without an id or without a word take no part, also not in the statistics; null and empty queries find
    nothing. Rows that share an id are documents of their own. Queries are searched in blocks of bounded size.
    ``in_segment`` and ``in_block`` set how many documents are indexed and compressed together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    blocks = -(-queries.count() // QUERIES)
    out = None
    for block in range(blocks):
        some = [tuple(r) for r in queries.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).select("item_id", "text").collect()]
        if not any(terms((text or "").encode()) for _, text in some):
            continue
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(some)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = _merged(_search_some(docs, some, k, in_segment, in_block), k, "query").join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.unionByName(found)
    return spark.createDataFrame([], f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long") if out is None else out


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
