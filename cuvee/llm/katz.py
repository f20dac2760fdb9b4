"""Katz back-off: a bigram model of the corpus that scores every text.

Bigram and word counts are discounted by Good-Turing, and what that frees goes to the words that a history hasn't
been followed by: P(w | h) is the discounted count's share if the pair is known, else a(h) P(w), where a(h) makes
the probabilities of each history sum to one. Words that training texts lack share what the discounted word counts
leave over. Every word is a history, and so is the start of a text.

Texts are kept in blocks, as numbers of words. What a block needs to know of its words and pairs is summed up over all
blocks: it sends each of its keys once, dealt into parts by value, and gets the sums back in the same order. So a pair
takes some ten bytes of disk, and no key, however frequent, has more rows than there are blocks. `pair_counts`,
`word_counts` and `pair_chances` give the same model as tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.storage import saved
from cuvee.llm.words import text_blocks, words_of

#: Counts up to this are discounted.
DISCOUNTED = 5
#: The count of a pair with at least one in so many uses goes to all tasks once, not to each block that has the pair. There
#: are at most so many of them.
FREQUENT_PAIRS = 100_000
#: So many keys are summed up at once, about.
PART_KEYS = 2_000_000
#: Bytes of text whose pairs are counted at once.
BLOCK_BYTES = 8 << 20
_FOLDS, _HELD_OUT = 7, 2
_END, _START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_TURN = 13
#: Rows of some megabytes are written and read a few at a time.
_LARGE_ROWS = {"compression": "zstd", "parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % _FOLDS == _HELD_OUT, F.lit(False))


def tokens(texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, token) of all words in lower case and an end for each text, in order."""
    words = words_of(texts, lower=True)
    ends = words.first[1:] + np.arange(len(texts))
    out = np.full(len(words.hashes) + len(texts), _END)
    is_word = np.ones(len(out), bool)
    is_word[ends] = False
    out[is_word] = words.hashes
    return np.repeat(np.arange(len(texts)), words.counts() + 1), out


def pairs_of(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, history, word, pair) of all tokens; pair is one value for history and word."""
    text, word = tokens(texts)
    history = np.append(_START, word[:-1])
    history[np.flatnonzero(np.diff(text, prepend=-1))] = _START
    return text, history, word, pair_keys(history, word)


def pair_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One value for history and word."""
    return word ^ ((history << np.uint64(_TURN)) | (history >> np.uint64(64 - _TURN)))


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What share of a count r stays, for r from 0 to DISCOUNTED, then for larger ones.

    counts_of_counts[r]: how many n-grams occur r times. Where these are too few or uneven for Good-Turing, half a
    count is taken instead.
    """
    n, k = counts_of_counts.astype(np.float64), DISCOUNTED
    r = np.arange(1, k + 1)
    with np.errstate(all="ignore"):
        common = (k + 1) * n[k + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - common) / (1 - common)
    kept = np.where((kept > 0) & (kept < 1), kept, 1 - 0.5 / r)
    return np.concatenate(([0.0], kept, [1.0]))


def pair_counts(docs: DataFrame) -> DataFrame:
    """history, word, trained, uses: how often training texts and all texts have each pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch, block_bytes=BLOCK_BYTES):
                text, history, word, pair = pairs_of(texts)
                _, first, at = np.unique(pair, return_index=True, return_inverse=True)
                train = rows.column("train").to_numpy(zero_copy_only=False)
                counts = [np.bincount(at, x, len(first)).astype(np.int64) for x in (train[text], None)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (history[first].view(np.int64), word[first].view(np.int64), *counts)], names=names)

    names = ["history", "word", "trained", "uses"]
    rows = docs.select("text", (~held_out()).alias("train")).mapInArrow(run, "history bigint, word bigint, trained bigint, uses bigint")
    return rows.groupBy("history", "word").agg(F.sum("trained").alias("trained"), F.sum("uses").alias("uses"))


def kept_counts(kept: np.ndarray, count: np.ndarray) -> np.ndarray:
    """What stays of counts."""
    return kept[np.minimum(count, DISCOUNTED + 1)] * count


def _by_count(kept: np.ndarray, count: str) -> Column:
    """What stays of a count."""
    return F.get(F.array(*[F.lit(float(k)) for k in kept]), F.least(F.col(count), F.lit(DISCOUNTED + 1)).cast("int")) * F.col(count)


def counts_of_counts(counts: DataFrame, count: str) -> tuple[np.ndarray, int, int]:
    """How many rows have each count up to DISCOUNTED + 1, then the sum of all counts and the number of those above 0."""
    r = F.least(count, F.lit(DISCOUNTED + 2))
    rows = counts.filter(F.col(count) > 0).groupBy(r.alias("r")).agg(F.count(F.lit(1)).alias("rows"), F.sum(count).alias("n")).collect()
    of = {x["r"]: x["rows"] for x in rows}
    return np.array([0, *(of.get(k, 0) for k in range(1, DISCOUNTED + 2))]), sum(x["n"] for x in rows), sum(of.values())


@dataclass
class WordModel:
    """Figures of single words: the number of tokens and of different ones, and how many words have each small count."""

    counts_of_counts: np.ndarray
    total: int
    distinct: int

    def __post_init__(self) -> None:
        self.kept = discounts(self.counts_of_counts)
        seen = (self.kept[1:-1] * np.arange(1, DISCOUNTED + 1) * self.counts_of_counts[1:-1]).sum()
        above = self.total - (np.arange(1, DISCOUNTED + 1) * self.counts_of_counts[1:-1]).sum()
        n1, n2 = self.counts_of_counts[1:3]
        unseen = max(1.0, n1 * n1 / (2 * max(n2, 1)))  # how many words there are that training texts lack
        left = max(self.total - seen - above, 1.0)
        self.scale = self.total / (seen + above + left) if self.total else 0.0
        self.unknown = left / (seen + above + left) / unseen

    def probability(self, count: str) -> Column:
        """Of a word by its count."""
        known = _by_count(self.kept, count) * F.lit(float(self.scale / max(self.total, 1)))
        return F.when(F.col(count) > 0, known).otherwise(F.lit(float(self.unknown)))

    def probabilities(self, count: np.ndarray) -> np.ndarray:
        """Of words by their counts."""
        return np.where(count > 0, kept_counts(self.kept, count) * (self.scale / max(self.total, 1)), self.unknown)


def word_counts(pairs: DataFrame) -> DataFrame:
    """word, count: how often training texts have each word or end."""
    return pairs.groupBy("word").agg(F.sum("trained").alias("count"))


def pair_chances(pairs: DataFrame, words: DataFrame, model: WordModel) -> DataFrame:
    """history, word, trained, uses, count (of the word), chance: the probability of each word after its history."""
    kept = discounts(counts_of_counts(pairs, "trained")[0])
    rows = pairs.join(words.withColumn("alone", model.probability("count")), "word")
    # a history whose counts are all large frees nothing by itself and gives one count
    figures = rows.groupBy("history").agg(
        F.sum("trained").alias("total"), F.sum(_by_count(kept, "trained")).alias("known"), F.sum(F.when(F.col("trained") > 0, F.col("alone")).otherwise(0.0)).alias("seen")
    )
    whole = F.col("known") + F.greatest(F.col("total") - F.col("known"), F.lit(1.0))
    weight = F.when(F.col("total") > 0, (1 - F.col("known") / whole) / F.greatest(1 - F.col("seen"), F.lit(1e-12))).otherwise(1.0)
    rows = rows.join(figures.select("history", whole.alias("whole"), weight.alias("weight")), "history")
    chance = F.when(F.col("trained") > 0, _by_count(kept, "trained") / F.col("whole")).otherwise(F.col("weight") * F.col("alone"))
    return rows.select("history", "word", "trained", "uses", "count", chance.alias("chance"))


def blocks_of(docs: DataFrame) -> DataFrame:
    """One row for each block of texts: their ids, training flags and sizes, the words, and each token's place in these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for rows, texts in text_blocks(batch, block_bytes=BLOCK_BYTES):
                text, token = tokens(texts)
                words, at = np.unique(np.append(token, _START), return_inverse=True)
                train = rows.column("train").to_numpy(zero_copy_only=False)
                packed = [x.tobytes() for x in (train, np.bincount(text, minlength=len(texts)).astype(np.int32), words)]
                places = pa.compress(at[:-1].astype(np.int32).tobytes(), "zstd", asbytes=True)
                ids = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), rows.column("doc_id"))
                columns = [pa.array([block]), ids, *(pa.array([x], pa.binary()) for x in (*packed, places)), pa.array([len(token)])]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "doc_ids", "train", "sizes", "words", "tokens", "n_tokens"])
                block += 1

    schema = "block bigint, doc_ids array<bigint>, train binary, sizes binary, words binary, tokens binary, n_tokens bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text", (~held_out()).alias("train")).mapInArrow(run, schema)


class Block:
    """The tokens of a block of texts: for each the text, whether it is for training, and the places of word and history."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, k: int = 0):
        def column(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(rows.column(name)[k].as_buffer(), kind)

        self.number, self.doc_ids = rows.column("block")[k].as_py(), rows.column("doc_ids")[k].values
        self.sizes, self.words = column("sizes", np.int32), column("words", np.uint64)
        self.word = np.frombuffer(pa.decompress(rows.column("tokens")[k].as_buffer(), 4 * int(self.sizes.sum()), "zstd"), np.int32)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.train = column("train", bool)[self.text]
        start = np.searchsorted(self.words, _START)
        self.history = np.append(start, self.word[:-1])
        self.history[np.cumsum(self.sizes) - self.sizes] = start

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """The different pairs in order, and each token's place in them."""
        return np.unique(pair_keys(self.words[self.history], self.words[self.word]), return_inverse=True)


_PARCEL = "part int, block bigint, keys binary, amounts binary"
_SUMS = "part int, block bigint, sums binary, keys binary, tally array<bigint>"


def _whole_and_weight(sums: np.ndarray) -> np.ndarray:
    """What a history's discounted counts are divided by, and the weight of words that don't follow it.

    In single precision, which halves what is stored and changes a score by less than one part in a million.
    """
    total, known, seen = sums
    # a history whose counts are all large frees nothing by itself and gives one count
    whole = known + np.maximum(total - known, 1.0)
    return np.stack([whole, np.where(total > 0, (1 - known / whole) / np.maximum(1 - seen, 1e-12), 1.0)]).astype(np.float32)


def _parcels(block: int, keys: np.ndarray, amounts: np.ndarray, parts: int) -> pa.Table:
    """A block's keys, which are in order, and their amounts (a row for each kind), cut into parts by the keys' values."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    spans = list(zip(first, np.append(first[1:], len(keys)), strict=True))
    packed = [pa.array([x[..., a:b].tobytes() for a, b in spans], pa.binary()) for x in (keys, amounts)]
    return pa.table([pa.array(part[first]), pa.array(np.full(len(first), block)), *packed], names=["part", "block", "keys", "amounts"])


def summed(parcels: DataFrame, kind: type, often: float = np.inf, figures: Callable[[np.ndarray], np.ndarray] = np.asarray) -> DataFrame:
    """The sums over all blocks of each key's amounts, or figures of these, for every block in the order of its keys.

    A row without block has those of keys whose first sum is at least `often`, which the blocks don't get, and the part's
    tally: how many keys have each first sum up to DISCOUNTED + 1 or a larger one, then the total of these sums.
    """

    def run(rows: pa.Table) -> pa.Table:
        sizes = pc.binary_length(rows.column("keys")).to_numpy() // 8
        keys = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("keys")])
        amounts = np.concatenate([np.frombuffer(x.as_buffer(), kind).reshape(-1, n) for x, n in zip(rows.column("amounts"), sizes, strict=True)], axis=1)
        keys, at = np.unique(keys, return_inverse=True)
        sums = np.stack([np.bincount(at, x, len(keys)) for x in amounts]).astype(kind)
        frequent, ends, told = sums[0] >= often, np.cumsum(sizes), figures(sums)
        back = [told[:, x[~frequent[x]]].tobytes() for x in (at[e - n : e] for e, n in zip(ends, sizes, strict=True))]
        tally = np.bincount(np.minimum(sums[0], DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
        n, part = len(back), rows.column("part")[0].as_py()
        columns = [
            pa.array([part] * (n + 1), pa.int32()), pa.array([*rows.column("block").to_pylist(), None], pa.int64()), pa.array([*back, sums[:, frequent].tobytes()], pa.binary()),
            pa.array([None] * n + [keys[frequent].tobytes()], pa.binary()), pa.array([None] * n + [[*tally.tolist(), int(sums[0].sum())]], pa.list_(pa.int64())),
        ]
        return pa.table(columns, names=["part", "block", "sums", "keys", "tally"])

    return parcels.groupBy("part").applyInArrow(run, _SUMS)


def _tally(sums: DataFrame) -> tuple[np.ndarray, int, int]:
    """What counts_of_counts gives, from the tallies of all parts."""
    rows = [r["tally"] for r in sums.filter("block is null").select("tally").collect()]
    tally = np.array([[0] * (DISCOUNTED + 4), *rows]).sum(axis=0)
    return np.append(0, tally[1 : DISCOUNTED + 2]), int(tally[-1]), int(tally[1:-1].sum())


def _scores(docs: DataFrame) -> tuple[DataFrame, int]:
    """doc_id, n_tokens, n_known, base_score, score of each text, and the number of training tokens."""
    blocks = saved(blocks_of(docs), "text-blocks", **_LARGE_ROWS)
    parts = max(2 * docs.sparkSession.sparkContext.defaultParallelism, (blocks.agg(F.sum("n_tokens")).first()[0] or 0) // PART_KEYS)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(batch, k) for batch in batches for k in range(len(batch))):
            counts = np.bincount(block.word[block.train], minlength=len(block.words))
            yield from _parcels(block.number, block.words, counts.astype(np.int64)[None], parts).to_batches()

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (Block(batch, k) for batch in batches for k in range(len(batch))):
            keys, at = block.pairs()
            counts = np.bincount(at[block.train], minlength=len(keys))
            yield from _parcels(block.number, keys, counts.astype(np.int64)[None], parts).to_batches()

    word_sums = saved(summed(blocks.mapInArrow(words, _PARCEL), np.int64), "word-counts", compression="zstd")
    model = WordModel(*_tally(word_sums))
    pair_sums = saved(summed(blocks.mapInArrow(pairs, _PARCEL), np.int64, max(model.total / FREQUENT_PAIRS, 1)), "pair-counts", compression="zstd")
    kept = discounts(_tally(pair_sums)[0])
    rows = pair_sums.filter("block is null").select("keys", "sums").collect()  # at most FREQUENT_PAIRS pairs
    frequent, often = (np.frombuffer(b"".join(r[c] for r in rows), kind) for c, kind in (("keys", np.uint64), ("sums", np.int64)))
    order = np.argsort(frequent)
    frequent, often = frequent[order], often[order]

    def sums_of(sums: pa.Table, of: str, kind: type, width: int = 1) -> np.ndarray:
        """What a block got back, in the order of its keys."""
        own = sums.filter(pc.equal(sums.column("of"), of)).sort_by("part").column("sums")
        return np.concatenate([np.zeros((width, 0), kind), *(np.frombuffer(x.as_buffer(), kind).reshape(width, -1) for x in own)], axis=1)

    def counts_of(block: Block, sums: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word of the block, and for each token that of its pair."""
        keys, at = block.pairs()
        everywhere = np.isin(keys, frequent)
        counts = np.zeros(len(keys), np.int64)
        counts[everywhere] = often[np.searchsorted(frequent, keys[everywhere])]
        counts[~everywhere] = sums_of(sums, "pairs", np.int64)[0]
        return sums_of(sums, "words", np.int64)[0], counts[at]

    def histories(rows: pa.Table, sums: pa.Table) -> pa.Table:
        """What follows each history: training tokens, what stays of their counts, and the chances of the different words."""
        block = Block(rows)
        count, together = counts_of(block, sums)
        history, word, together = (x[block.train] for x in (block.history, block.word, together))
        # each use of a pair adds its share
        shares = [np.ones(len(word)), kept_counts(kept, together) / together, model.probabilities(count)[word] / together]
        return _parcels(block.number, block.words, np.stack([np.bincount(history, x, len(block.words)) for x in shares]), parts)

    def scores(rows: pa.Table, sums: pa.Table) -> pa.Table:
        block = Block(rows)
        count, together = counts_of(block, sums)
        whole, weight = sums_of(sums, "histories", np.float32, 2).astype(np.float64)
        back_off = weight[block.history] * model.probabilities(count)[block.word]
        chance = np.where(together > 0, kept_counts(kept, together) / whole[block.history], back_off)
        base = np.log10((count + 1) / (model.total + model.distinct + 1))[block.word]
        n_known, base, score = (np.bincount(block.text, x, len(block.sizes)) for x in (count[block.word] > 0, base, np.log10(chance)))
        columns = [block.doc_ids, block.sizes.astype(np.int64), n_known.astype(np.int64), base, score]
        return pa.table([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    def sent_back(**sums: DataFrame) -> DataFrame:
        return reduce(DataFrame.union, [x.filter("block is not null").select("block", "part", "sums", F.lit(of).alias("of")) for of, x in sums.items()])

    own = blocks.drop("n_tokens").groupBy("block")
    parcels = own.cogroup(sent_back(words=word_sums, pairs=pair_sums).groupBy("block")).applyInArrow(histories, _PARCEL)
    history_sums = saved(summed(parcels, np.float64, figures=_whole_and_weight), "history-figures", compression="zstd")
    sums = sent_back(words=word_sums, pairs=pair_sums, histories=history_sums).groupBy("block")
    return own.cogroup(sums).applyInArrow(scores, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"), model.total


def score_texts(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for each row of docs (doc_id, text).

    base_score is an add-one model of single words, score the back-off model; both are log10 probabilities. A null or
    empty text has its end as the only token. A row without doc_id belongs to the training texts. Repeated rows count
    and are scored each. Without training texts nothing is known and all scores are zero. An empty table gives none.
    """
    scores, train_tokens = _scores(docs.select("doc_id", "text"))
    return scores.select(
        F.col("doc_id").cast(dict(docs.dtypes)["doc_id"]).alias("doc_id"), held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Back-off scores of all documents, learned from those that aren't held out."""
    return score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
