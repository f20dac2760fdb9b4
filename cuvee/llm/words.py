"""Words, lines and n-grams of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. All functions work on many texts at once, so that no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are processed in blocks of about so many bytes, which bounds the memory of a task.
BLOCK_BYTES = 2 << 20
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1

_rng = np.random.default_rng(20)
EXACT = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
LOWER = EXACT.copy()
LOWER[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
CHAR_START = (np.arange(256) & 0xC0) != 0x80


def _powers(base: int) -> np.ndarray:
    out = np.full(_PIECE + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POW, _INV = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """Hashes of the byte spans [start, end), which are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = int(np.searchsorted(ends, a + _PIECE, "right"))
        if j <= i:  # one span longer than a piece
            total, at, end = 0, a, int(ends[i])
            while at < end:
                part = table[data[at : min(at + _PIECE, end)]]
                total += int((part * _POW[: len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at - a, 1 << 64)
                at += _PIECE
            out[i], i = total % (1 << 64), i + 1
            continue
        part = table[data[a : int(ends[j - 1])]]
        part *= _POW[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        out[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * _INV[starts[i:j] - a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """A block of texts: their bytes one after the other, and where each begins and the last ends."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.offsets])

    def spans(self, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that aren't marked in space; a run ends with its text."""
        if not len(self.data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = ~space
        first = np.ones(len(inside) + 1, bool)
        first[1:] = space
        first[self.offsets] = True
        starts = np.flatnonzero(inside & first[:-1])
        last = np.append(space[1:], True)
        edges = self.offsets[(self.offsets > 0)] - 1
        last[edges] = True
        return starts, np.flatnonzero(inside & last) + 1


@dataclass
class Words:
    """The words of a block of texts; words of text i are first[i] up to first[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text's index for each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(position of the first word, hash) of all runs of n words that lie within one text."""
        if len(self.hashes) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        m = len(self.hashes) - n + 1
        out = np.zeros(m, np.uint64)
        for k in range(n):
            out *= np.uint64(_BASE)
            out += self.hashes[k : k + m]
        at = np.flatnonzero(np.repeat(self.first[1:], self.counts())[:m] >= np.arange(m) + n)
        return at, mix(out[at])


def words_of(texts: Texts, lower: bool = False) -> Words:
    """All words; with lower, the letters A to Z count as a to z."""
    starts, ends = texts.spans(SPACE[texts.data])
    return Words(span_hashes(texts.data, starts, ends, LOWER if lower else EXACT), starts, ends, np.searchsorted(starts, texts.offsets))


def text_blocks(batch: pa.RecordBatch, column: str = "text", block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """The batch cut into blocks of rows, each with its texts; a null text is empty."""
    arr = pc.fill_null(batch.column(column), "").cast(pa.large_string())
    if not len(arr):
        return
    _, offsets, data = arr.buffers()
    offsets = np.frombuffer(offsets, np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(arr):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        yield batch.slice(i, j - i), Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur earlier or later in the array too."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def repeats_earlier(keys: np.ndarray) -> np.ndarray:
    """Which values occur earlier in the array."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out
