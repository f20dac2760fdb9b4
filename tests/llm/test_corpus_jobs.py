"""The corpus jobs against plain versions, on small texts made up for the tests."""

from __future__ import annotations

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cuvee.llm import contamination, katz, main_text, near_duplicates, piece_encoding, preference_quality, quality_rules, repeated_lines, repeated_passages, url_rules
from cuvee.llm.components import components
from cuvee.llm.storage import saved, shared_folder
from cuvee.llm.words import text_blocks

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, row string, key long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t ", "one", "One", "a b c d", "é" * 3, "x\n\nx\n", "long " * 30000]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(words(k, 90)) for k in range(12)]
    near = texts[0].split()
    near[40] = "changed"
    texts += [texts[0], " ".join(near), texts[1] + " and some more words", *ODD, ODD[-1]]
    rows = [(k, t, None if k % 5 == 0 else "en", "s", 1, 0.5, "r", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None, None)], DOCS).repartition(3).cache()


def test_every_job_takes_odd_rows_and_empty_tables(spark, docs):
    labels = spark.createDataFrame([(1, 1), (5, 0), (17, 0), (None, 1), (2, None)], "doc_id long, quality int")
    items = spark.createDataFrame([(1, " ".join(words(2, 90)[10:40])), (2, None), (3, ""), (4, "two words")], "item_id long, text string")
    jobs = {
        "rules": quality_rules.quality_verdicts,
        "preferences": lambda d: preference_quality.quality_scores(d, labels),
        "near": near_duplicates.near_duplicates,
        "lines": repeated_lines.without_repeated_lines,
        "katz": katz.score_texts,
        "pieces": lambda d: piece_encoding.digests(piece_encoding.encode_texts(d, piece_encoding.model_path(), ["doc_id"])),
    }
    for name, job in jobs.items():
        assert job(docs).count() == docs.count(), name
        assert job(docs.limit(0)).count() == 0, name
    assert [r["doc_id"] for r in contamination.leaks(docs, items).collect()] == [2]
    assert contamination.without_leaks(docs, items).count() == docs.count() - 1
    assert contamination.leaks(docs, items.limit(0)).count() == 0
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_items_are_found_when_their_rarest_words_are_replaced(spark):
    common = words(90, 40)
    item = [f"rare{k}" if k % 4 == 0 else common[k] for k in range(40)]
    copy = [f"other{k}" if k % 4 == 0 else common[k] for k in range(40)]
    docs = spark.createDataFrame([(1, " ".join(copy)), (2, " ".join(common[::-1] * 20))], "doc_id long, text string")
    found = contamination.leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 7)]


def test_near_duplicates_equal_brute_force(docs):
    def shingles(text):
        w = WORD.findall((text or "").lower())
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.near_duplicates(docs).collect() if r["doc_id"] is not None}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_bands_are_compared_in_parts(spark, monkeypatch):
    """Copies of one text that are too different from each other to be linked, and pairs of them that are not."""
    base, rows = words(70, 80), []
    for k in range(24):
        copy = list(base)
        for at in range(k % 12, 80, 14):
            copy[at] = f"new{k % 12}"
        rows.append((k, " ".join([*copy, f"end{k}"])))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "PART_ROWS", 3)
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(df).collect()}
    assert got == {k: k % 12 for k in range(24)}


def test_pairs_in_groups_meet_once():
    group, own = np.array([1, 1, 1, 2, 2, 3, 3]), np.array([1, 1, 2, 3, 4, 5, 6])
    part, size = np.array([0, 1, 1, 0, 0, 0, 1]), np.full(7, 200)
    regs = np.zeros((7, near_duplicates.REGISTERS), np.uint16)
    regs[6] = 1  # unlike all others
    bands = near_duplicates.band_keys(regs)
    a, b = near_duplicates.pairs_in_groups(group, bands[:, 0], part, own, size, regs)
    assert sorted(zip(a.tolist(), b.tolist(), strict=True)) == [(0, 2), (3, 4)]
    assert not len(near_duplicates.pairs_in_groups(group, bands[:, 1], part, own, size, regs)[0])


def test_repeated_passages_find_changed_copies(spark):
    a, b = words(50, 200), words(51, 120)
    copy = a[60:140]
    copy[20], copy[50] = "x", "y"
    df = spark.createDataFrame([(1, " ".join(a)), (2, " ".join(b[:60] + copy + b[60:])), (3, " ".join(words(52, 200)))], "doc_id long, text string")
    found = repeated_passages.repeated_passages(df).collect()
    assert [{r["doc_id"], r["source_id"]} for r in found] == [{1, 2}]
    assert abs(found[0]["n_words"] - 80) <= 2 and found[0]["equal_share"] > 0.95


def edited(text: list[str], n: int, seed: int) -> list[str]:
    """The text with so many of its words replaced."""
    out = list(text)
    for at in random.Random(seed).sample(range(len(text)), n):
        out[at] = f"new{seed}x{at}"
    return out


def test_repeated_passages_survive_many_edits(spark):
    rows = []
    for k in range(120):
        passage = words(1000 + k, (60, 70, 80)[k % 3])
        for side, part in enumerate((passage, edited(passage, len(passage) // 10, k))):
            rows.append((2 * k + side, " ".join(words(5000 + 2 * k + side, 40) + part + words(9000 + 2 * k + side, 40))))
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len({r["doc_id"] // 2 for r in found if r["doc_id"] // 2 == r["source_id"] // 2}) >= 118  # edits near an end can leave under 50 words


def test_every_edited_copy_of_a_group_is_found(spark):
    passage = words(77, 80)
    rows = [(k, " ".join(words(2000 + k, 30) + edited(passage, 6, k) + words(3000 + k, 30))) for k in range(40)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {i for r in found for i in (r["doc_id"], r["source_id"])} == set(range(40))


def test_a_text_with_part_of_a_passage_does_not_hide_it(spark):
    rows = []
    for k in range(12):
        passage = words(4000 + k, 70)
        rows += [(3 * k + j, " ".join(words(6000 + 3 * k + j, 30) + part + words(7000 + 3 * k + j, 30))) for j, part in enumerate((passage[:40], passage, passage))]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(sorted((r["doc_id"], r["source_id"])) for r in found) == [[3 * k + 1, 3 * k + 2] for k in range(12)]
    assert all(r["n_words"] == 70 for r in found)


def test_saved_tables_leave_nothing_shuffled_on_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return {f for f in map(str, disk.getAllFiles().mkString("\n").split("\n")) if f.endswith(".data")}

    before = shuffled()
    assert saved(spark.range(1000).repartition(3, "id"), "numbers").count() == 1000
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    # counting shuffles one small file for each task that reads
    assert not [f for f in shuffled() - before if os.path.getsize(f) > 500]


def test_unbroken_copies_are_compared_at_once():
    x = np.arange(0, 60, 6)
    assert [c.tolist() for c in repeated_passages.chains(x, x + 9)] == [list(range(10))]
    a = np.arange(80)
    b = np.concatenate([np.full(9, 100), a[:33], [200], a[34:]])
    assert repeated_passages.align(a, b, np.array([0, 6, 40, 60]), np.array([9, 15, 49, 69])) == (0, 80, 9, 89, 79)


def test_chains_follow_the_order_of_both_texts():
    x, y = np.array([0, 5, 10, 12, 15]), np.array([0, 5, 90, 12, 15])
    assert [c.tolist() for c in repeated_passages.chains(x, y)] == [[0, 1, 3, 4]]


def test_repeated_lines_keep_the_first_copy(spark):
    long, short = "a line that is long enough to be removed when it comes again", ["one", "two", "three", "four"]
    texts = ["\n".join([long, *short, "end"]), "\n".join(["new", *short, "", long, "two"]), long]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(df).collect()}
    assert got == {0: texts[0], 1: "new\n\ntwo", 2: ""}


def test_one_more_text_does_not_change_the_limits_of_a_group(spark):
    def text(k: int, length: int) -> str:
        return " ".join("".join(random.Random(f"{k} {j}").choices("abcdefgh", k=length)) for j in range(40))

    rows = [(k, text(k, 3), "en", "short words") for k in range(400)] + [(k, text(k, 9), "en", "long words") for k in range(400, 600)]
    for n in (599, 600):
        docs = spark.createDataFrame(rows[:n], "doc_id long, text string, lang string, source string")
        assert quality_rules.quality_verdicts(docs).filter("kept").count() == n


def test_short_lines_go_in_repeated_runs_and_when_very_many_texts_share_them(spark):
    pair, trio = ["a line of thirty characters...", "and one of twenty-six more"], ["twenty characters...", "other twenty chars..", "third of twenty ch.."]
    texts = ["\n".join([f"first {k}", *run, f"last {k}"]) for k, run in enumerate((pair, pair, trio, trio, ["yes", "no"], ["yes", "no"], ["by chance"], ["by chance"]))]
    texts += [f"text {k}\nAll rights reserved.\n}}" for k in range(8, 20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in repeated_lines.without_repeated_lines(df).collect()}
    changed = {1: "first 1\nlast 1", 3: "first 3\nlast 3"} | {k: f"text {k}\n}}" for k in range(9, 20)}
    assert got == dict(enumerate(texts)) | changed


def test_back_off_probabilities_sum_to_one(spark):
    df = spark.createDataFrame([(k, " ".join(random.Random(k).choices("the a cat dog sat ran on mat".split(), k=12))) for k in range(40)], "doc_id long, text string")
    pairs = katz.pair_counts(df).cache()
    words = katz.word_counts(pairs)
    model = katz.WordModel(*katz.counts_of_counts(words, "count"))
    single = {r["word"]: r["p"] for r in words.select("word", model.probability("count").alias("p")).collect()}
    unseen = 1 - sum(single.values())
    assert unseen > 0
    # every word after every history, also those that never follow it, and one that training texts lack
    new = df.sparkSession.createDataFrame([(1, 0)], "word long, count long")
    words = words.union(new)
    every = pairs.select("history").distinct().crossJoin(words.select("word")).join(pairs, ["history", "word"], "left").fillna(0)
    after = collections.defaultdict(dict)
    for r in katz.pair_chances(every, words, model).collect():
        after[r["history"]][r["word"]] = r["chance"]
    assert len(after) == 9  # eight words and the start
    for chances in after.values():
        weight = chances.pop(1) / model.unknown
        assert len(chances) == 9
        assert abs(sum(chances.values()) + weight * unseen - 1) < 1e-9


def test_rare_words_are_histories_of_their_own(spark, monkeypatch):
    held_out = [k for k in range(100) if zlib.crc32(str(k).encode()) % 7 == 2]
    train = [k for k in range(100) if k not in held_out]
    texts = ["rare1 left"] * 3 + ["rare2 right"] * 3 + ["and " * 700_000]
    df = spark.createDataFrame([*zip(train, texts, strict=False), (held_out[0], "rare1 right"), (held_out[1], "rare1 left")], "doc_id long, text string")
    results = []
    for frequent in (katz.FREQUENT_PAIRS, 1):  # some pairs are scored with the texts, then all are joined
        monkeypatch.setattr(katz, "FREQUENT_PAIRS", frequent)
        results.append({r["doc_id"]: r["score"] for r in katz.score_texts(df).collect()})
    assert results[0] == pytest.approx(results[1])
    assert results[0][held_out[1]] == pytest.approx(results[0][train[0]])
    assert results[0][held_out[1]] > results[0][held_out[0]] + 1


def test_scores_are_those_of_the_tables_and_take_little_disk(spark):
    vocabulary = words(3, 4000)
    texts = [" ".join(random.Random(k).choices(vocabulary, k=3000)) for k in range(60)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2).cache()
    folder = shared_folder(spark).removeprefix("file:")

    def stored() -> int:
        return sum(os.path.getsize(os.path.join(at, f)) for at, _, files in os.walk(folder) for f in files)

    before = stored()
    got = {r["doc_id"]: r["score"] for r in katz.score_texts(df).collect()}
    assert stored() - before < 8 * 3000 * len(texts)  # bytes; nearly all pairs are different ones

    pairs = katz.pair_counts(df).cache()
    singles = katz.word_counts(pairs)
    rows = katz.pair_chances(pairs, singles, katz.WordModel(*katz.counts_of_counts(singles, "count"))).select("history", "word", "chance").collect()
    chance = {(r["history"], r["word"]): r["chance"] for r in rows}
    (_, block), = text_blocks(pa.RecordBatch.from_pydict({"text": texts}))
    text, history, word, _ = katz.pairs_of(block)
    scores = np.bincount(text, np.log10([chance[p] for p in zip(history.view(np.int64).tolist(), word.view(np.int64).tolist(), strict=True)]))
    assert [got[k] for k in range(len(texts))] == pytest.approx(scores, rel=1e-6)


def test_spans_lead_back_through_a_character_map():
    sentencepiece = pytest.importorskip("sentencepiece")
    maker = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = piece_encoding.sentencepiece_model_pb2.ModelProto.FromString(maker.serialized_model_proto()).normalizer_spec
    normalise = piece_encoding.Normaliser(spec)
    for text in ("ﬁne ① ｶﾞ x", "  a   b ", "é é ™", "", "㍿ab\tc"):
        new, source = normalise.replaced(text.encode())
        assert " ".join(bytes(new).decode().split()) == maker.normalize(text).replace("▁", " ").strip()
        assert (np.diff(source) >= 0).all() and len(normalise.source_ends(text.encode())) in (1, len(maker.normalize(text).encode()) + 1)


def test_address_rules_reach_aliases_and_allow_wins(spark):
    rows = [
        (1, "https://a.net/x", '<link rel="canonical" href="https://b.com/de/1">'),
        (2, "http://A.net/x/?q=1", None),
        (3, "https://c.net/y", '<meta http-equiv="refresh" content="0; url=https://b.com/de/2">'),
        (4, "https://c.net/y", '<link rel="canonical" href="https://d.org/">'),
        (5, None, ""), (6, "no host", ""), (7, "https://www.b.com/de/9", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_rules.url_verdicts(pages, url_rules.page_links(pages), url_rules.RULES).collect()}
    assert got == {
        1: ("a.net", None, "block"), 2: ("a.net", None, "block"), 3: ("c.net", None, "allow"), 4: ("c.net", None, "allow"),
        5: ("", None, "allow"), 6: ("", None, "allow"), 7: ("www.b.com", "com/de/", "block"),
    }


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {101: 100}


def test_main_text_leaves_out_what_surrounds_it():
    page = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=/>Home page</a></ul></nav>
    <div class="cookie-notice">We use cookies on this site</div><main><h1>Head &amp; line</h1><p>First <b>bold</b>
    text of the article.<div class="ad">Buy this now</div><p>More text<br>here.</main><section id="comments"><p>Nice one</section><footer>(c)</footer>"""
    assert main_text.main_text(page, {}) == "Head & line\n\nFirst bold text of the article.\n\nMore text here."
    assert main_text.main_text("", {}) == ""
