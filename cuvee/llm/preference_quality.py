"""A quality score learned from preferences between texts (Bradley-Terry).

Every pair of a good and a bad labelled text is a preference. The chance that a text is preferred is the logistic
function of the difference of two scores; scores are linear in the features of a text, and the weights minimise the
logistic loss on feature differences. A text passes if its score lies above the quantile of the labelled texts'
scores that equals the share of bad ones among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.storage import saved
from cuvee.llm.text_features import COUNTS, counts_of, with_counts
from cuvee.llm.words import text_blocks

#: The weights are fitted on at most so many labelled texts, chosen by the hash of their id.
MAX_LABELLED = 20_000
#: Preferences drawn for each bad text.
PAIRS_PER_TEXT = 40
#: Texts with this score or more count as good.
PASS_SCORE = 0.7
_FOLDS, _HELD_OUT = 4, 2
_RIDGE = 1e-3


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % _FOLDS == _HELD_OUT, F.lit(False))


def features(counts: pd.DataFrame | dict[str, np.ndarray]) -> np.ndarray:
    """One row of bounded features for each text."""
    c = {k: np.asarray(counts[k], np.float64) for k in COUNTS}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    base = np.stack([
        np.log1p(c["n_words"]) / 10, np.minimum(c["word_chars"] / words, 40) / 10, np.minimum(c["n_lines"] / words, 1),
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_echo_words"] / words, c["n_distinct_words"] / words,
        c["n_symbols"] / chars, c["n_digits"] / chars, c["n_points"] / chars,
    ], axis=1)
    return np.concatenate([base, base**2, np.sqrt(base)], axis=1)


class PreferenceModel:
    """Weights of the score, and the quantile at which a text passes."""

    def __init__(self, x: np.ndarray, good: np.ndarray):
        self.mean, self.scale = np.zeros(x.shape[1]), np.ones(x.shape[1])
        self.weights, self.threshold, self.slope = np.zeros(x.shape[1]), 0.0, 1.0
        if not good.any() or good.all():
            return  # nothing is preferred to anything: all texts score PASS_SCORE
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-9
        z = (x - self.mean) / self.scale
        rng = np.random.default_rng(7)
        bad = np.repeat(np.flatnonzero(~good), PAIRS_PER_TEXT)
        d = z[rng.choice(np.flatnonzero(good), len(bad))] - z[bad]
        for _ in range(30):  # Newton steps
            p = 1 / (1 + np.exp(np.clip(d @ self.weights, -30, 30)))
            slope = _RIDGE * self.weights - d.T @ p / len(d)
            curve = (d * (p * (1 - p))[:, None]).T @ d / len(d) + _RIDGE * np.eye(d.shape[1])
            step = np.linalg.solve(curve, slope)
            self.weights -= step
            if np.abs(step).max() < 1e-6:
                break
        s = np.sort(z @ self.weights)
        k = int((~good).sum())
        self.threshold = float((s[k - 1] + s[min(k, len(s) - 1)]) / 2)

    def score(self, x: np.ndarray) -> np.ndarray:
        raw = ((x - self.mean) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + np.log(PASS_SCORE / (1 - PASS_SCORE)), -30, 30)))


def fit(counts: DataFrame, labels: DataFrame) -> PreferenceModel:
    """Learns from the labelled texts that aren't held out; counts has doc_id and COUNTS."""
    known = labels.select("doc_id", "quality").filter("doc_id is not null and quality is not null").filter(~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = counts.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", *COUNTS).limit(MAX_LABELLED).toPandas()
    return PreferenceModel(features(rows), rows["quality"].to_numpy(np.int64) > 0)


def _scored(model: PreferenceModel) -> Column:
    """The score of a row with COUNTS."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score(features(part)))

    return score(F.struct(*COUNTS))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted for each row of docs (doc_id, text; other columns are ignored).

    labels: doc_id, quality (1 good, 0 bad); of a repeated doc_id the lowest label counts. Null and empty texts are
    scored as texts without words. Without both good and bad labels, all texts score 0.7 and pass. An empty table
    gives an empty result.
    """
    counts = saved(with_counts(docs, ["doc_id"]), "preference-counts")
    score = _scored(fit(counts, labels))
    return counts.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of docs that score PASS_SCORE or more, with all their columns; cases as in quality_scores."""
    model = fit(saved(with_counts(docs.select("doc_id", "text"), ["doc_id"]), "preference-counts"), labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                yield rows.filter(pa.array(model.score(features(counts_of(texts))) >= PASS_SCORE))

    return docs.mapInArrow(run, docs.schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels table."""
    return quality_scores(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
