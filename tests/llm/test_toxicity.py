"""The toxicity score on small texts made up for the tests; the insult is an invented word."""

from __future__ import annotations

import random
import zlib

from cuvee.llm import toxicity

SCHEMA = "doc_id long, text string, lang string, score double, toxic string"


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_misspelt_insults_are_found_in_texts_kept_from_training(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for k in range(600):
        text = prose(rng, rng.randint(10, 120))
        if k % 4 == 0:  # spellings of held-out texts never occur in training
            text[rng.randrange(len(text))] = "zorkmuffin" + ("x" if not held_out(k) else rng.choice(["zz", "olo", "ity"]))
        rows.append((k, " ".join(text), "en", 0.5, "column of that name"))
        labels.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in toxicity.toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    assert len(got) == 600 and all(r["held_out"] == held_out(k) for k, r in got.items())
    new = [k for k in got if held_out(k)]
    assert sum(got[k]["predicted"] == int(k % 4 == 0) for k in new) >= 0.95 * len(new)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in got.values())


def test_odd_rows_and_tables(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "?!"), (5, "é" * 3), (6, "🙂 a"), (7, "long " * 50000), (7, "long " * 50000), (None, "no id"), (9, "Áccent")]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)
    labels = spark.createDataFrame([(1, 1), (3, 0), (7, 1), (7, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0), labels.filter("toxic = 0")):
        got = toxicity.toxicity_scores(docs, given).collect()
        assert len(got) == len(rows)
        assert len({r["score"] for r in got if r["doc_id"] in (1, 2, 3, 4)}) == 1
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_grams_stay_within_words():
    import pyarrow as pa

    from cuvee.llm.words import text_blocks

    def buckets(text):
        grams = toxicity.grams_of(next(text_blocks(pa.record_batch({"text": [text]})))[1])
        return sorted(zip(grams.word.tolist(), grams.bucket.tolist(), strict=True))

    one, two = buckets("Abcde"), buckets("...xy abcde!")
    assert len(one) == sum(max(0, 7 - n + 1) for n in toxicity.GRAMS)
    assert [b for _, b in one] == [b for w, b in two if w == 1]
