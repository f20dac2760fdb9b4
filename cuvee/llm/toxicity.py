"""A toxicity score from character n-grams, which also knows words that training never saw.

A word is the average of the vectors of its character n-grams, and a text the average of its words; a linear softmax
turns that into a chance. Vectors and softmax are trained together on labelled texts. A misspelt or inflected insult
shares most n-grams with the known one, and so its vector. Since everything between a vector and the softmax is linear,
scoring a text needs one number per n-gram only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.words import CHAR_START, Texts, mix, text_blocks

#: About so many texts of each class are used for training, chosen by the hash of their id.
TEXTS_PER_CLASS = 3000
#: Texts with this score or more count as toxic.
TOXIC_SCORE = 0.3
#: Lengths of n-grams; a word's begin and end count as a character each.
GRAMS = (3, 4, 5, 6)
BUCKETS, DIMENSIONS, STEPS = 1 << 20, 8, 500
#: An n-gram gets a vector if the two classes have it in shares that are so many standard errors apart.
LEAST_SPREADS = 6
_FOLDS, _HELD_OUT = 4, 2
_RATE, _DECAY = 0.05, 1e-9
_BASE = 0x9E3779B97F4A7C15

_CHARS = [chr(c) for c in range(0x10000)]
_LOWER = np.array([ord(c.lower()) if c.isalnum() and len(c.lower()) == 1 else ord(c) if c.isalnum() else 0 for c in _CHARS], np.uint32)
#: Combining accents belong to their word.
_LOWER[0x300:0x370] = np.arange(0x300, 0x370)


@dataclass
class Grams:
    """The n-grams of all words of a block of texts: the bucket and the word of each, and the text of each word."""

    bucket: np.ndarray
    word: np.ndarray
    text: np.ndarray


def grams_of(texts: Texts) -> Grams:
    """N-grams of the words, runs of letters and digits; capitals count as small letters."""
    chars = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.append(0, np.cumsum(CHAR_START[texts.data]))[texts.offsets]
    chars = np.where(chars < len(_LOWER), _LOWER[np.minimum(chars, len(_LOWER) - 1)], chars)
    chars = np.insert(chars, starts, 0)  # a gap before each text and after the last one
    inside = chars != 0
    first = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    word = np.zeros(len(chars), np.int32)
    word[first] = 1
    word = np.cumsum(word, dtype=np.int32) - 1
    value = mix(chars.astype(np.uint64))
    total, clear, buckets, words = value, np.ones(len(chars), bool), [], []
    for n in range(2, max(GRAMS) + 1):
        total = total[:-1] * np.uint64(_BASE) + value[n - 1 :]
        clear = clear[:-1] & inside[n - 2 : -1] if n > 2 else clear[:-1]  # a gap may stand at the edges only
        if n in GRAMS:
            at = np.flatnonzero(clear)
            buckets.append((mix(total[at]) % np.uint64(BUCKETS)).astype(np.int32))
            words.append(word[at + 1])
    return Grams(np.concatenate(buckets), np.concatenate(words), np.searchsorted(starts + np.arange(len(starts)), first, "right") - 1)


def _means(values: np.ndarray, of: np.ndarray, n: int) -> np.ndarray:
    """The average of the values that belong to each of n groups; 0 for an empty one."""
    return np.bincount(of, values, n) / np.maximum(np.bincount(of, minlength=n), 1)


def telling(blocks: list[Texts], toxic: np.ndarray) -> np.ndarray:
    """The buckets that texts of the two classes have in shares that differ by more than chance."""
    having, text = np.zeros((2, BUCKETS)), 0
    for texts in blocks:
        grams = grams_of(texts)
        of = grams.text[grams.word]
        order = np.argsort(of, kind="stable")
        for part in np.split(grams.bucket[order], np.cumsum(np.bincount(of, minlength=len(texts)))[:-1]):
            having[int(toxic[text])][np.unique(part)] += 1
            text += 1
    size = np.array([[(~toxic).sum()], [toxic.sum()]])
    share = having.sum(0) / size.sum()
    spread = np.sqrt(share * (1 - share) * (1 / size).sum())
    return np.flatnonzero(np.abs(having[1] / size[1] - having[0] / size[0]) > LEAST_SPREADS * spread)


def shares(blocks: list[Texts], used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, n-gram, share): how much each n-gram in use counts in the average of each text."""
    place, out, text = np.full(BUCKETS, -1), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    place[used] = np.arange(len(used))
    for texts in blocks:
        grams = grams_of(texts)
        keep = place[grams.bucket] >= 0
        word = grams.word[keep]
        out.append((text + grams.text[word], place[grams.bucket[keep]], 1 / np.bincount(grams.word)[word] / np.bincount(grams.text)[grams.text[word]]))
        text += len(texts)
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


class ToxicityModel:
    """What each n-gram adds to the softmax margin, and the margin of a text without words."""

    def __init__(self, blocks: list[Texts], toxic: np.ndarray, weight: np.ndarray):
        """Trains on texts with their class and weight."""
        self.margins = np.zeros(BUCKETS, np.float32)
        total = [float(weight[~toxic].sum()), float(weight[toxic].sum())]
        self.bias = float(np.log((total[1] + 0.5) / (total[0] + 9.5)))  # all there is to say without both classes
        if not all(total):
            return
        used = telling(blocks, toxic)
        text, column, share = shares(blocks, used)

        rng = np.random.default_rng(11)
        weight = weight / weight.sum()
        state = [rng.normal(0, 1, (len(used), DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.array([0, self.bias])]
        slow, square = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
        for step in range(1, STEPS + 1):
            vectors, softmax, bias = state
            side = softmax[:, 1] - softmax[:, 0]  # of two classes, only the difference matters
            margin = np.bincount(text, share * (vectors @ side)[column], len(toxic)) + bias[1] - bias[0]
            error = weight * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
            back = np.bincount(column, share * error[text], len(used))
            turn, off = vectors.T @ back, error.sum()
            slopes = [np.outer(back, side) + _DECAY * vectors, np.stack([-turn, turn], axis=1), np.array([-off, off])]
            for p, s, a, b in zip(state, slopes, slow, square, strict=True):  # Adam
                a += 0.1 * (s - a)
                b += 0.01 * (s * s - b)
                p -= _RATE * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-12)
        self.margins[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
        self.bias = float(bias[1] - bias[0])

    def score(self, texts: Texts) -> np.ndarray:
        """The chance that each text is toxic."""
        grams = grams_of(texts)
        words = _means(self.margins[grams.bucket], grams.word, len(grams.text))
        margin = _means(words, grams.text, len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % _FOLDS == _HELD_OUT, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learns from about TEXTS_PER_CLASS labelled texts of each class, each standing for its share of all labelled ones."""
    known = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic is not null").filter(~held_out())
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    place = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 31)) / float(1 << 31)
    wanted = F.when(F.col("toxic"), TEXTS_PER_CLASS / sizes.get(True, 1)).otherwise(TEXTS_PER_CLASS / sizes.get(False, 1))
    chosen = F.broadcast(known.filter(place < wanted))  # twice TEXTS_PER_CLASS at most, give or take chance
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toArrow()
    toxic = rows.column("toxic").to_numpy().astype(bool)
    weight = np.where(toxic, sizes.get(True, 0) / max(toxic.sum(), 1), sizes.get(False, 0) / max((~toxic).sum(), 1))
    blocks = [texts for batch in rows.select(["text"]).to_batches() for _, texts in text_blocks(batch, block_bytes=1 << 20)]
    return ToxicityModel(blocks, toxic, weight)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted for each row of docs (doc_id, text; other columns are ignored).

    labels: doc_id, toxic (1 toxic, 0 clean); of a repeated doc_id the highest label counts. score is the chance that the
    whole text is toxic. Null and empty texts, and texts without letters, get the score of a text without words. Without
    labels of both classes all texts get the share of toxic labels, 0.05 if there are none. An empty table gives an
    empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(model.value.score(texts))], names=["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels table."""
    return toxicity_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
