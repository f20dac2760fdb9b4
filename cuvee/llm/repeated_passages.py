"""Finds long passages that a text shares with another, word for word or slightly changed.

Seeds are all runs of SEED_WORDS words, so that edits leave some of them in a passage. A run's second occurrence in a
text is another seed than its first, and so on. Each seed is matched with the first and the last text that have it:
where one of them holds only a part of a passage, the other still links the texts that hold more. The matches of two
texts are chained in the order of both, with a cost for gaps; a Fenwick tree finds each match's best forerunner. The
words between the matches of a chain are then aligned, which gives the passage's bounds and how much of it is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.storage import saved
from cuvee.llm.words import mix, repeated, text_blocks, words_of

SEED_WORDS = 6
#: The seeds are matched in so many shares, one after the other.
SHARES = 2
#: Bytes of text that are read at once, and of all texts for each part in which seeds are matched.
BLOCK_BYTES, PART_BYTES = 8 << 20, 2 << 20
#: Score of a match in a chain, and cost of each word that lies between matches in either text.
SEED_SCORE, GAP_COST = 6.0, 0.2
#: Two texts are compared if they share so many seeds; a chain has two places or more.
MIN_SEEDS = 3
#: A passage has so many words or more, of which this share is equal.
MIN_WORDS, MIN_EQUAL = 50, 0.75
#: Words beyond the outer matches of a chain in which its ends are looked for: the shortest passage fits in on either side.
MARGIN = MIN_WORDS
#: Bytes of a word's hash when words are aligned; two different words look equal once in 16 million comparisons.
_WORD_BYTES = 3
#: What a word that differs costs at the ends of a passage, where an equal one counts 1.
_DIFFERENT = 3


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def occurrence(keys: np.ndarray) -> np.ndarray:
    """How many equal values stand before each one."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else np.zeros(0, int)
    out = np.zeros(len(keys), np.int64)
    out[order] = np.arange(len(keys)) - np.repeat(new, np.diff(np.append(new, len(keys))))
    return out


def seeds(docs: DataFrame, parts: int, share: int) -> DataFrame:
    """part, seeds, rows, places: the word runs of a block of texts that fall into each part, and where they begin.

    The values of a block are packed. Of all parts every SHARES-th is made, from share on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, block_bytes=BLOCK_BYTES):
                words = words_of(texts, lower=True)
                at, found = words.ngrams(SEED_WORDS)
                text = words.text_of()[at]
                found = mix(found + occurrence(found ^ mix(text.astype(np.uint64))).astype(np.uint64))
                part = (found % np.uint64(parts)).astype(np.int32)
                mine = np.flatnonzero(part % SHARES == share)
                mine = mine[np.argsort(part[mine], kind="stable")]
                at, found, text, part = at[mine], found[mine], text[mine], part[mine]
                numbers, first = np.unique(part, return_index=True)
                row = rows.column("row").to_numpy()[text]
                packed = [_packed(x, first) for x in (found, row, (at - words.first[text]).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([pa.array(numbers), *packed], names=["part", "seeds", "rows", "places"])

    return docs.select(_row_key(docs).alias("row"), "text").mapInArrow(run, "part int, seeds binary, rows binary, places binary")


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """The bytes of the values from each first one up to the next."""
    return pa.array([values[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(values)), strict=True)], pa.binary())


def _matched(part: pa.Table) -> pa.Table:
    """row, source, at, source_at: the place of each seed in a text and in the first or last one that has it."""
    seed, row, at = (np.frombuffer(b"".join(part.column(c).to_pylist()), t) for c, t in (("seeds", np.int64), ("rows", np.int64), ("places", np.int32)))
    some = np.flatnonzero(repeated(seed))
    some = some[np.lexsort((row[some], seed[some]))]
    seed, row, at = seed[some], row[some], at[some]
    new = np.flatnonzero(np.append(True, seed[1:] != seed[:-1])[: len(seed)])
    sizes = np.diff(np.append(new, len(seed)))
    first, last = np.repeat(new, sizes), np.repeat(new + sizes - 1, sizes)
    # the smaller row is the source; the last text meets the first one once
    later, between = np.flatnonzero(row != row[first]), np.flatnonzero((row != row[first]) & (row != row[last]))
    own, source = np.append(later, last[between]), np.append(first[later], between)
    return pa.table({"row": row[own], "source": row[source], "at": at[own], "source_at": at[source]})


def matches(docs: DataFrame) -> DataFrame:
    """row, source, and the places of the seeds that two texts share, of which one is the first or last to have them.

    All seeds are matched, one share of them after the other, so that only one share at a time lies on the disks. A text has
    each seed once, so that a seed of all texts is still a small part of a table's seeds.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = SHARES * (1 + size // (SHARES * PART_BYTES))
    found = []
    for share in range(SHARES):
        dealt = seeds(docs, parts, share).repartition(max(parts // SHARES, docs.sparkSession.sparkContext.defaultParallelism), "part")
        found.append(saved(dealt.groupBy("part").applyInArrow(_matched, "row bigint, source bigint, at int, source_at int"), "matched-seeds"))
    # no more places than one text has
    places = F.sort_array(F.collect_list(F.struct("at", "source_at"))).alias("places")
    return reduce(DataFrame.union, found).groupBy("row", "source").agg(places).filter(F.size("places") >= MIN_SEEDS)


def outline(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The matches that cover the same words as all: the ends of each unbroken run of them, and every SEED_WORDS-th within."""
    order = np.lexsort((x, x - y))
    a, b = x[order], y[order]
    new = np.append(True, (np.diff(a) != 1) | (np.diff(b) != 1))
    first = np.flatnonzero(new)
    within = np.arange(len(a)) - np.repeat(first, np.diff(np.append(first, len(a))))
    return np.sort(order[(within % SEED_WORDS == 0) | np.append(new[1:], True)])


def chains(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """The best chains of matches, each the indices of matches that rise in both texts; x is sorted."""
    if len(x) > 1 and (x - y == x[0] - y[0]).all() and np.diff(x).max() <= SEED_WORDS:
        return [np.arange(len(x))]  # an unbroken copy
    order = np.unique(y, return_inverse=True)[1] + 1
    size = int(order.max()) + 1
    tree = [(-np.inf, -1)] * size  # the best (score + cost so far, match) up to each place in the other text
    scores, before = [], []
    ready = 0
    for i, (a, b) in enumerate(zip(x.tolist(), y.tolist(), strict=True)):
        while x[ready] < a:  # matches at the same word can't follow each other
            gain, k = (scores[ready] + GAP_COST * (int(x[ready]) + int(y[ready])), ready), int(order[ready])
            while k < size:
                tree[k] = max(tree[k], gain)
                k += k & -k
            ready += 1
        best, k = (-np.inf, -1), int(order[i]) - 1
        while k:
            best = max(best, tree[k])
            k -= k & -k
        follow = best[0] - GAP_COST * (a + b)
        scores.append(SEED_SCORE + max(0.0, follow))
        before.append(best[1] if follow > 0 else -1)
    out, used = [], np.zeros(len(x), bool)
    for i in np.argsort(-np.array(scores), kind="stable"):
        chain, k = [], int(i)
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = before[k]
        if len(chain) > 1:
            out.append(np.array(chain[::-1]))
    return out


def _chained(pairs: DataFrame) -> DataFrame:
    """A row for each chain, with its places and the stretch of words around it in both texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("places")
            x, y = (places.flatten().field(k).to_numpy() for k in range(2))
            ends = np.append(0, np.cumsum(places.value_lengths().to_numpy()))
            rows, xs, ys = [], [], []
            for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                kept = a + outline(x[a:b], y[a:b])
                for chain in chains(x[kept], y[kept]):
                    rows.append(i)
                    xs.append(x[kept][chain])
                    ys.append(y[kept][chain])
            same = [batch.column(c).take(pa.array(rows, pa.int64())) for c in names[:2]]
            bounds = [pa.array([int(end(v)) for v in side], pa.int32()) for side in (xs, ys) for end in (lambda v: max(0, v[0] - MARGIN), lambda v: v[-1] + MARGIN + SEED_WORDS)]
            lists = [pa.array(side, pa.list_(pa.int32())) for side in (xs, ys)]
            yield pa.RecordBatch.from_arrays([*same, *bounds, *lists], names=names)

    names = ["row", "source", "low", "high", "source_low", "source_high", "at", "source_at"]
    schema = "row bigint, source bigint, low int, high int, source_low int, source_high int, at array<int>, source_at array<int>"
    return pairs.select("row", "source", "places").mapInArrow(run, schema)


def _stretches(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """row, doc_id, low, high, words: the word hashes of the wanted stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                words = words_of(texts, lower=True)
                hashes = words.hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_WORD_BYTES]
                whole = [hashes[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column("row"), rows.column("doc_id"), pa.array(whole, pa.binary())], names=["row", "doc_id", "words"])

    rows = docs.select(_row_key(docs).alias("row"), "doc_id", "text").mapInArrow(run, f"row bigint, doc_id {dict(docs.dtypes)['doc_id']}, words binary")
    cut = F.substring("words", _WORD_BYTES * F.col("low") + 1, _WORD_BYTES * (F.col("high") - F.col("low")))
    return rows.join(wanted.distinct(), "row").select("row", "doc_id", "low", "high", cut.alias("words")).dropDuplicates(["row", "low", "high"])


def _unpacked(words: pa.BinaryScalar) -> np.ndarray:
    packed = np.frombuffer(words.as_buffer(), np.uint8).reshape(-1, _WORD_BYTES)
    out = np.zeros((len(packed), 4), np.uint8)
    out[:, :_WORD_BYTES] = packed
    return out.view(np.uint32).ravel()


def _extend(equal: np.ndarray) -> int:
    """How many words belong to the passage, going away from it."""
    gain = np.cumsum(np.where(equal, 1, -_DIFFERENT))
    return int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[int, int, int, int, int]:
    """(first, end in a, first, end in b, equal words) of the passage around a chain of matches at x in a and y in b.

    Between two matches words are compared in pairs; where the texts' distances differ, the words left over stand
    where that leaves most others equal.
    """
    equal = SEED_WORDS
    # where the texts' distance stays the same, the words between the first and last match are compared at once
    turns = np.flatnonzero(np.diff(x - y))
    for i, j in zip(np.append(0, turns + 1), np.append(turns, len(x) - 1), strict=True):
        equal += int(np.count_nonzero(a[x[i] : x[j]] == b[y[i] : y[j]]))
    for x0, x1, y0, y1 in zip(x[turns], x[turns + 1], y[turns], y[turns + 1], strict=True):
        n = min(x1 - x0, y1 - y0)
        before = np.append(0, np.cumsum(a[x0 : x0 + n] == b[y0 : y0 + n]))
        after = np.append(0, np.cumsum((a[x1 - n : x1] == b[y1 - n : y1])[::-1]))[::-1]
        equal += int((before + after).max())
    end_a, end_b = int(x[-1]) + SEED_WORDS, int(y[-1]) + SEED_WORDS
    n = min(len(a) - end_a, len(b) - end_b)
    more = a[end_a : end_a + n] == b[end_b : end_b + n]
    n = min(int(x[0]), int(y[0]))
    less = (a[x[0] - n : x[0]] == b[y[0] - n : y[0]])[::-1]
    after, before = _extend(more), _extend(less)
    equal += int(more[:after].sum() + less[:before].sum())
    return int(x[0]) - before, end_a + after, int(y[0]) - before, end_b + after, equal


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, source_id, first_word, n_words, source_first_word, equal_share of each passage that another text has.

    docs: doc_id, text; other columns are ignored. Of the texts that hold a passage, each is reported with the
    first or the last of them in the order of a hash, or with both; the earlier one is the source. Passages have 50 words or more, three quarters of them equal; words are counted from 0, and A to
    Z match in either case. Null, empty and short texts have none. Equal rows count as one text. An empty table gives an empty result.
    """
    found = saved(_chained(matches(docs)), "chains")
    sides = found.select("row", "low", "high").union(found.select("source", "source_low", "source_high"))
    words = _stretches(docs, sides)
    rows = found.join(words, ["row", "low", "high"]).withColumnRenamed("words", "own")
    theirs = words.withColumnsRenamed({"row": "source", "doc_id": "source_id", "low": "source_low", "high": "source_high", "words": "theirs"})
    rows = rows.join(theirs, ["source", "source_low", "source_high"])
    kind = dict(docs.dtypes)["doc_id"]
    names = ["doc_id", "source_id", "first_word", "n_words", "source_first_word", "equal_share"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, out = [], []
            columns = [batch.column(c) for c in ("own", "theirs", "at", "source_at", "low", "source_low")]
            for i, (own, their, at, source_at, low, source_low) in enumerate(zip(*columns, strict=True)):
                a, b = _unpacked(own), _unpacked(their)
                x, y = at.values.to_numpy() - low.as_py(), source_at.values.to_numpy() - source_low.as_py()
                first, end, source_first, source_end, equal = align(a, b, x, y)
                n = max(end - first, source_end - source_first)
                if end - first >= MIN_WORDS and equal >= MIN_EQUAL * n:
                    keep.append(i)
                    out.append((first + low.as_py(), end - first, source_first + source_low.as_py(), equal / n))
            ids = [batch.column(c).take(pa.array(keep, pa.int64())) for c in names[:2]]
            made = [pa.array([o[k] for o in out], t) for k, t in enumerate((pa.int32(), pa.int32(), pa.int32(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*ids, *made], names=names)

    return rows.mapInArrow(run, f"doc_id {kind}, source_id {kind}, first_word int, n_words int, source_first_word int, equal_share double")


def find_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All long passages that documents share with another."""
    return repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
