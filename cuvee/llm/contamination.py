"""Finds benchmark items in training texts, copied, edited or paraphrased.

All word n-grams of each item are seeds, as an edit may leave any of them. Where a text holds a seed, the item is
aligned with the words around it (Smith-Waterman); the alignment's score, as a share of what a full copy would score,
tells a leak.

Benchmark items are the stated query set: they go to all tasks in blocks of bounded size, one pass over the texts each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cuvee.llm.words import Texts, Words, text_blocks, words_of

SEED_WORDS = 3
MATCH, MISMATCH, GAP = 2, -1, -1
#: A leak scores at least this share of a full copy.
MIN_SHARE = 0.5
#: Bytes of benchmark texts that are sent along with one pass.
BLOCK_BYTES = 16 << 20
_BITS = 22
_AT_ONCE = 64


class Lookup:
    """Positions of 64-bit keys in a sorted table; a bit table turns most other values away first."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.bits = np.zeros(1 << _BITS, bool)
        self.bits[keys >> np.uint64(64 - _BITS)] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into values, index into the keys) of all equal pairs."""
        at = np.flatnonzero(self.bits[values >> np.uint64(64 - _BITS)])
        low, high = (np.searchsorted(self.keys, values[at], side) for side in ("left", "right"))
        n = high - low
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), self.order[np.repeat(low, n) + within]


def _words(texts: pa.Array) -> Words:
    """The words of all texts, in lower case in any script."""
    lower = pa.RecordBatch.from_arrays([pc.utf8_lower(texts)], names=["text"])
    return words_of(next(text_blocks(lower, block_bytes=1 << 62))[1])


def _passage(text: str, first: int, last: int) -> str:
    """The text from one of its words to another."""
    data = np.frombuffer(text.encode(), np.uint8)
    words = words_of(Texts(data, np.array([0, len(data)])))
    return data[words.starts[first] : words.ends[last]].tobytes().decode()


@dataclass
class Items:
    """A block of benchmark items, their words, and the seeds: hash, item and position in the item."""

    ids: list
    words: Words

    def __post_init__(self) -> None:
        at, hashes = self.words.ngrams(SEED_WORDS)
        self.seeds, self.seed_item = Lookup(hashes), self.words.text_of()[at]
        self.seed_at = at - self.words.first[self.seed_item]


def align(items: list[np.ndarray], texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(score, number of text words up to the end of the alignment) of the best local alignment of each pair."""
    n, rows, cols = len(items), max(map(len, items)), max(map(len, texts))
    a, b = np.zeros((n, rows), np.uint64), np.ones((n, cols), np.uint64)
    for k, (x, y) in enumerate(zip(items, texts, strict=True)):
        a[k, : len(x)], b[k, : len(y)] = x, y
    ramp = -GAP * np.arange(cols, dtype=np.int32)
    last = np.zeros((n, cols + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for i in range(rows):
        now = np.maximum(last[:, :-1] + np.where(a[:, i : i + 1] == b, MATCH, MISMATCH), last[:, 1:] + GAP)
        np.maximum(now, 0, out=now)
        last[:, 1:] = np.maximum.accumulate(now + ramp, axis=1) - ramp  # gaps along the row
        top = last.argmax(axis=1)
        score = last[np.arange(n), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
    return best, end


def find_leaks(words: Words, items: Items) -> list[tuple[int, int, float, int, int]]:
    """(text, item, score, first word, last word) of the best alignment of each item that leaks into a text."""
    at, hashes = words.ngrams(SEED_WORDS)
    hit, seed = items.seeds.find(hashes)
    if not len(hit):
        return []
    hit = at[hit]
    text, item = np.searchsorted(words.first, hit, "right") - 1, items.seed_item[seed]
    begin = hit - items.seed_at[seed]  # where the item would begin
    sizes = items.words.counts()
    order = np.lexsort((begin, item, text))
    text, item, begin = text[order], item[order], begin[order]
    slack = sizes[item] // 4 + 4
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (begin[1:] > begin[:-1] + slack[1:])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(text)) - 1
    text, item, slack = text[first], item[first], slack[first]
    low = np.maximum(begin[first] - slack, words.first[text])
    high = np.minimum(begin[last] + sizes[item] + slack, words.first[text + 1])

    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    by_size = np.argsort(high - low, kind="stable")
    for k in range(0, len(by_size), _AT_ONCE):
        part = by_size[k : k + _AT_ONCE]
        own = [items.words.hashes[items.words.first[i] : items.words.first[i + 1]] for i in item[part]]
        theirs = [words.hashes[a:b] for a, b in zip(low[part], high[part], strict=True)]
        score, end = align(own, theirs)
        share = score / (MATCH * sizes[item[part]])
        for j in np.flatnonzero(share >= MIN_SHARE):
            p = part[j]
            key = (int(text[p]), int(item[p]))
            if key not in best or share[j] > best[key][0]:
                back = align([own[j][::-1]], [theirs[j][: end[j]][::-1]])[1][0]
                stop = int(low[p] + end[j] - words.first[text[p]])
                best[key] = (float(share[j]), stop - int(back), stop - 1)
    return [(t, i, *found) for (t, i), found in sorted(best.items())]


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= BLOCK_BYTES:
            yield Items(ids, _words(pa.array(texts, pa.string())))
            ids, texts, size = [], [], 0
    if ids:
        yield Items(ids, _words(pa.array(texts, pa.string())))


def _with_seeds(benchmark: DataFrame) -> Iterator[Items]:
    return (items for items in item_blocks(benchmark) if len(items.seed_item))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, score, passage: every benchmark item that a text holds, with the text's own words.

    docs: doc_id, text; benchmark: item_id, text; other columns are ignored. score is the share of a full copy's
    score, 0.5 or more. Upper and lower case match. Null and empty texts hold nothing, and items of fewer
    than three words are too short to tell. Repeated rows are reported for each row. Empty tables give no rows.
    """
    kinds, item_kind = dict(docs.dtypes), dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {kinds['doc_id']}, item_id {item_kind}, score double, passage string"
    found = docs.sparkSession.createDataFrame([], schema)

    def finder(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, _ in text_blocks(batch):
                    out = find_leaks(_words(rows.column("text")), items)
                    passages = [_passage(rows.column("text")[t].as_py(), a, b) for t, _, _, a, b in out]
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("doc_id").take(pa.array([x[0] for x in out], pa.int64())),
                            pa.array([items.ids[x[1]] for x in out]).cast(pa.int32() if item_kind == "int" else pa.int64()),
                            pa.array([x[2] for x in out], pa.float64()),
                            pa.array(passages, pa.string()),
                        ],
                        names=["doc_id", "item_id", "score", "passage"],
                    )

        return run

    for items in _with_seeds(benchmark):
        found = found.union(docs.select("doc_id", "text").mapInArrow(finder(items), schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs whose text holds no benchmark item, with all their columns; cases as in leaks."""

    def cleaner(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, _ in text_blocks(batch):
                    clean = np.ones(len(rows), bool)
                    clean[[x[0] for x in find_leaks(_words(rows.column("text")), items)]] = False
                    yield rows.filter(pa.array(clean))

        return run

    kept = docs
    for items in _with_seeds(benchmark):
        kept = kept.mapInArrow(cleaner(items), docs.schema)
    return kept


def find_leaks_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All benchmark items that documents hold."""
    return leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
