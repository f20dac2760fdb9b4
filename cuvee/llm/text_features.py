"""Counts that tell prose from junk, for whole texts: size, symbols, repeated lines and repeated words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuvee.llm.words import CHAR_START, SPACE, Texts, mix, repeated, repeats_earlier, span_hashes, text_blocks, words_of

SYMBOLS = "#*$%&|<>"
#: Words are repeated if they lie in a run of so many words that the text has twice or more.
WINDOW_WORDS = 8

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_DIGIT = np.isin(np.arange(256), range(ord("0"), ord("9") + 1))
_POINT = np.isin(np.arange(256), [ord(c) for c in ".,;:!?"])

#: n_lines: lines with a word. n_echo_words: words equal to the one before. n_distinct_words: different words.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_echo_words", "n_distinct_words", "n_digits", "n_points"]


def counts_of(texts: Texts) -> dict[str, np.ndarray]:
    """The COUNTS of each text."""
    words = words_of(texts)
    text_of = words.text_of()
    n = len(texts)
    own = mix(text_of.astype(np.uint64))  # keeps equal words of different texts apart

    at, runs = words.ngrams(WINDOW_WORDS)
    at = at[repeated(runs ^ own[at])]
    edges = np.zeros(len(text_of) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW_WORDS, -1)
    covered = np.cumsum(edges[:-1]) > 0

    keys = words.hashes ^ own
    echo = np.zeros(len(keys), bool)
    echo[1:] = keys[1:] == keys[:-1]

    starts, ends = texts.spans(texts.data == 0x0A)
    with_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_of = np.searchsorted(texts.offsets, starts, "right") - 1
    lines = span_hashes(texts.data, starts, ends) ^ mix(line_of.astype(np.uint64))

    def per(which: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.bincount(of[which], minlength=n)

    return {
        "n_words": words.counts(),
        "word_chars": texts.per_text(CHAR_START[texts.data] & ~SPACE[texts.data]),
        "n_symbols": texts.per_text(_SYMBOL[texts.data]),
        "n_dup_lines": per(repeats_earlier(lines), line_of),
        "n_repeat_words": per(covered, text_of),
        "n_lines": np.bincount(line_of, minlength=n),
        "n_echo_words": per(echo, text_of),
        "n_distinct_words": per(~repeats_earlier(keys), text_of),
        "n_digits": texts.per_text(_DIGIT[texts.data]),
        "n_points": texts.per_text(_POINT[texts.data]),
    }


def with_counts(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns named in keep and the COUNTS of each row's text. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                counts = counts_of(texts)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(c) for c in keep] + [pa.array(counts[c].astype(np.int64)) for c in COUNTS], names=keep + COUNTS
                )

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in keep] + [f"{c} bigint" for c in COUNTS])
    return docs.select(*keep, "text").mapInArrow(run, schema)
