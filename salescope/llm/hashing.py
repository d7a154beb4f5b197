"""Hashed word and character n-gram features of whole texts, computed with array operations."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)
#: The bucket of a word that repeats the word before it, whichever word it is.
REPEATED = 0
#: Texts are processed in pieces of about this many bytes, cut at white space.
PIECE_BYTES = 1 << 20

_BLANKS = (b"\t", b"\n", b"\v", b"\f", b"\r", b" ")
_ANY_BLANK = re.compile(b"[\t-\r ]")
_SPACE = np.zeros(256, bool)
_SPACE[list(b"".join(_BLANKS))] = True


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _cut(text: bytes, begin: int, piece_bytes: int) -> int:
    """Where to end a piece that begins at ``begin``: at the last white space that fits, or else at the next one."""
    if len(text) - begin <= piece_bytes:
        return len(text)
    cut = max(text.rfind(blank, begin + 1, begin + piece_bytes) for blank in _BLANKS)
    if cut < 0:
        found = _ANY_BLANK.search(text, begin + piece_bytes)
        cut = found.start() if found else len(text)
    return cut


def pieces(texts: Iterable[bytes], piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Join short texts and cut long ones: yields (bytes, text numbers, where each text begins).

    Every text starts with a line break of its own, which marks the start of its first word. A text is cut at
    white space only, so a word of any length stays whole. The rest of a cut text opens the next piece.
    """
    parts: list[bytes] = []
    numbers: list[int] = []
    starts: list[int] = []
    held = 0
    for number, text in enumerate(texts):
        at = 0
        while True:
            end = _cut(text, at, piece_bytes)
            parts.append(b"\n" + text[at:end])
            numbers.append(number)
            starts.append(held)
            held += end - at + 1
            at = end
            if held >= piece_bytes or at < len(text):
                yield b"".join(parts), numbers, starts
                parts, numbers, starts, held = [], [], [], 0
            if at >= len(text):
                break
    if parts:
        yield b"".join(parts), numbers, starts


class Features:
    """Maps each word, and each character n-gram inside a word and its borders, to one of 2**bits buckets.

    N-grams are taken over UTF-8 bytes. ``lengths`` includes the border characters, so ``" th"`` is an
    n-gram of length 3 that starts a word.
    """

    def __init__(self, lengths: tuple[int, ...], bits: int, lower: bool = False):
        self.lengths, self.bits, self.lower = lengths, bits, lower
        self._up = self._down = np.zeros(0, np.uint64)

    def each(self, texts: list[bytes], piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[list[int], list[int], list[tuple[np.ndarray, np.ndarray]]]]:
        """For each piece of the texts: text numbers, where each text begins, and the features of every kind."""
        open_text, last_word = -1, -1
        for piece, numbers, starts in pieces(texts, piece_bytes):
            *grams, (at, words) = self.of(piece)
            # a word repeats the one before it only within a text, which may have begun in the piece before
            before = np.append(-1, words[:-1])
            first = np.searchsorted(at, starts)
            held = first < len(at)
            before[first[held]] = -1
            if numbers[0] == open_text and len(at) and (len(starts) == 1 or at[0] < starts[1]):
                before[0] = last_word
            in_last = len(words) > 0 and at[-1] >= starts[-1]
            if in_last:
                last_word = words[-1]
            elif numbers[-1] != open_text:
                last_word = -1
            open_text = numbers[-1]
            yield numbers, starts, [*grams, (at, np.where(words == before, REPEATED, words))]

    def of(self, piece: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, buckets) of the n-grams of each length, then of the whole words."""
        chars = np.frombuffer((piece.lower() if self.lower else piece) + b"\n", np.uint8)
        n = len(chars)
        if len(self._up) < n + 1:
            self._up, self._down = _powers(BASE, n + 1), _powers(INVERSE, n + 1)
        space = _SPACE[chars]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(np.where(space, 32, chars).astype(np.uint64) * self._up[:n], out=sums[1:])
        breaks = np.cumsum(space, dtype=np.int32)
        shift = np.uint64(64 - self.bits)
        for length in self.lengths:
            if n >= length:
                at = np.flatnonzero(breaks[length - 2 : n - 1] == breaks[: n - length + 1])
                yield at, (((sums[at + length] - sums[at]) * self._down[at] * MIX) >> shift).astype(np.int64)
        first = np.flatnonzero(~space[1:] & space[:-1]) + 1
        last = np.flatnonzero(space[1:] & ~space[:-1]) + 1
        words = (((sums[last] - sums[first]) * self._down[first] * MIX + MIX) >> shift).astype(np.int64)
        yield first, words

    def bags(self, texts: list[bytes], at_once: int = 256, piece_bytes: int = PIECE_BYTES) -> list[tuple[np.ndarray, np.ndarray]]:
        """The distinct buckets of each text with their counts."""
        out = []
        for begin in range(0, len(texts), at_once):
            some = texts[begin : begin + at_once]
            found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in some]
            for numbers, starts, features in self.each(some, piece_bytes):
                for at, buckets in features:
                    for number, part in zip(numbers, np.split(buckets, np.searchsorted(at, starts[1:])), strict=True):
                        found[number].append(part)
            for parts in found:
                buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
                out.append((buckets.astype(np.int32), counts.astype(np.int32)))
        return out

    def sums(self, texts: list[bytes], weights: np.ndarray, piece_bytes: int = PIECE_BYTES) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the sum of its features' weights and the number of its features."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for numbers, starts, features in self.each(texts, piece_bytes):
            for at, buckets in features:
                running = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                cuts = np.concatenate([np.searchsorted(at, starts), [len(at)]])
                np.add.at(total, numbers, running[cuts[1:]] - running[cuts[:-1]])
                np.add.at(count, numbers, np.diff(cuts))
        return total, count

    def presence(self, texts: list[bytes], weights: np.ndarray, piece_bytes: int = PIECE_BYTES) -> np.ndarray:
        """For each text, the sum of the weights of the distinct features that it holds; most weights are 0."""
        total = np.zeros(len(texts))
        held = np.zeros(0, np.int64)

        def add(keys: np.ndarray) -> None:
            np.add.at(total, keys >> self.bits, weights[keys & ((1 << self.bits) - 1)])

        for numbers, starts, features in self.each(texts, piece_bytes):
            owner, found = np.array(numbers), [held]
            for at, buckets in features:
                hit = np.flatnonzero(weights[buckets])
                found.append((owner[np.searchsorted(starts, at[hit], side="right") - 1] << self.bits) + buckets[hit])
            keys = np.unique(np.concatenate(found))
            # the last text may go on in the next piece
            closed = np.searchsorted(keys, numbers[-1] << self.bits)
            add(keys[:closed])
            held = keys[closed:]
        add(held)
        return total


def text_bytes(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes; null is empty."""
    return [x or b"" for x in column.cast("binary").to_pylist()]
