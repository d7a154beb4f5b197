"""Packing of tokenized documents into training sequences by the sum-of-squares rule.

Windows are filled online. ``levels[h]`` counts the open windows that hold h tokens. Each document goes
to the fill level, or to a new window, that leaves the smallest sum of squared counts, which keeps the
levels even and so leaves few gaps. Documents longer than a window first fill whole windows of their
own. Windows still open at the end are closed by pouring the emptiest ones into the gaps of the fullest.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.hashing import text_bytes
from salescope.session import ship_package

SEQUENCE_TOKENS = 2048
#: The id that ends every document.
END_ID = 1
#: Windows open at once in a task, which bounds its memory; beyond it they are closed as at the end.
MAX_OPEN = 4096
#: Words whose ids a Python worker remembers, over all its tasks.
MAX_WORDS = 400_000
#: Texts of a batch that are held as Python objects at once, and new words that are encoded at once.
AT_ONCE = 256
_OUT_BYTES = 8_000_000
_ID = 4

#: A part of a document: doc_id, start, ids (4 bytes each), all tokens of the document.
Piece = tuple[int | None, int, bytes, int]


class WordTokens:
    """Token ids of texts, word by word.

    Valid for tokenizers that drop white space and never join words across it, as the word-level BPE
    vocabularies do: a text's ids are then those of its words in a row, and each word is looked up once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}

    def ids(self, text: bytes) -> bytes:
        """Little-endian 32-bit ids of a text."""
        words, known = text.split(), self._known
        new = [w for w in set(words) if w not in known]
        if not new:
            return b"".join(map(known.__getitem__, words))
        found = {w: ids for at in range(0, len(new), AT_ONCE) for w, ids in self._encoded(new[at : at + AT_ONCE])}
        if len(known) + len(found) <= MAX_WORDS:
            known.update(found)
            return b"".join(map(known.__getitem__, words))
        return b"".join([found[w] if w in found else known[w] for w in words])

    def _encoded(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Every word with its ids. One call for all words takes less time than one for each."""
        texts = [w.decode("utf-8", "replace") for w in words]
        encoded = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
        starts = np.array([begin for begin, _ in encoded.offsets], np.int64)
        ends = (np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])) * _ID).tolist()
        ids = np.array(encoded.ids, "<u4").tobytes()
        return zip(words, (ids[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True)


@lru_cache(1)
def _worker_tokens(path: str) -> WordTokens:
    """One table per Python worker: Spark runs many tasks in each, and most words come again."""
    return WordTokens(path)


class SumOfSquares:
    """Open windows by fill level."""

    def __init__(self, size: int, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}
        self.open = 0

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document; yields the windows that are full."""
        doc, start, ids, total = piece
        while len(ids) >= self.size * _ID:
            yield [(doc, start, ids[: self.size * _ID], total)]
            start, ids = start + self.size, ids[self.size * _ID :]
        if not ids:
            return
        need = len(ids) // _ID
        # moving a window from level h to h + need changes the sum of squares by 2 (n[h + need] - n[h] + 1)
        before, after = self.levels[1 : self.size - need + 1], self.levels[need + 1 :]
        cost = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if len(cost):
            cost[-1] -= before[-1] > 0  # a full window is no longer counted
        level = int(cost.argmin()) + 1 if len(cost) and cost.min() <= 2 * self.levels[need] + 1 else 0
        window = []
        if level:
            window = self.windows[level].pop()
            self.levels[level] -= 1
            self.open -= 1
        window.append((doc, start, ids, total))
        if level + need == self.size:
            yield window
            return
        self.windows.setdefault(level + need, []).append(window)
        self.levels[level + need] += 1
        self.open += 1
        if self.open > self.max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Close all open windows; only the last can be less than full."""
        queue = [w for level in sorted(self.windows, reverse=True) for w in self.windows[level]]
        self.levels[:] = 0
        self.windows, self.open = {}, 0
        at, end = 0, len(queue) - 1
        while at <= end:
            window = queue[at]
            gap = self.size * _ID - sum(len(p[2]) for p in window)
            while gap and at < end:
                doc, start, ids, total = queue[end].pop()
                window.append((doc, start, ids[:gap], total))
                if len(ids) > gap:
                    queue[end].append((doc, start + gap // _ID, ids[gap:], total))
                gap -= min(gap, len(ids))
                if not queue[end]:
                    end -= 1
            yield window
            at += 1


_OUT = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack ``docs`` (BIGINT doc_id, text) into sequences of at most ``size`` tokens, one row per piece.

    Returns doc_id, start (the document's tokens before the piece), length, ids (BINARY, little-endian
    32-bit), doc_tokens, sequence_id and offset in the sequence. Every document ends with ``end_id``, so
    null and empty texts are one token. Repeated ids are separate documents. Each task packs the rows it
    reads, in order; its last sequence may be short. ``tokenizer`` is a vocabulary file on the executors.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, packer = _worker_tokens(tokenizer), SumOfSquares(size)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0

        def full() -> Iterator[list[Piece]]:
            for b in _parts(batches):
                for doc_id, text in zip(b["doc_id"].to_pylist(), text_bytes(b["text"]), strict=True):
                    ids = tokens.ids(text) + end
                    yield from packer.add((doc_id, 0, ids, len(ids) // _ID))
            yield from packer.close()

        for window in full():
            offset = 0
            for doc, start, ids, total in window:
                rows.append((doc, start, len(ids) // _ID, ids, total, sequence, offset))
                offset += len(ids) // _ID
            sequence += 1
            held += offset * _ID
            if held > _OUT_BYTES:
                yield _batch(rows)
                rows, held = [], 0
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, AT_ONCE):
            yield batch.slice(at, AT_ONCE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), _OUT.types, strict=True)], schema=_OUT)


def tokenizer_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece, with a checksum of its ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
