"""Token alignment against a plain version, on small texts made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os

import numpy as np
import pytest

from cuvee.llm import token_links

TEXTS = [
    "The quick brown fox.", "Les élèves été déjà vu, naïve.", "  two  spaces \n\n and\ttabs ", "", None, " ", "a", "🙂🙂 emoji and \u0000 zero", "mark ▁ inside",
    "<|endoftext|> </s> <s> <0x41> are text", "1234567 89", "don't we'll I'm", "x" * 3000, " " * 3000, "é combining 　 wide", "\r\nlines\r\n", "the the the the the",
    "the " * 40000, "The quick brown fox.",
]


def plain(texts):
    """Every document's figures, token by token."""
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    # the byte-level alphabet: printable bytes stand for themselves, the others for what follows U+0100
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    rows, count = [], collections.Counter()
    for text in texts:
        tokens = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(" " + (text or ""), add_special_tokens=False).ids]
        pieces = []
        for i in two.encode(text or ""):
            piece = two.id_to_piece(i)
            pieces.append((i, bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()))
        source = (" " + (text or "")).encode()
        if not text or b"".join(t for _, t in tokens) != source or b"".join(t for _, t in pieces) != source:
            tokens = pieces = []
        links, groups, group, at, x, y = [], [], ([], []), [0, 0], 0, 0
        while x < len(tokens):
            links.append((tokens[x][0], pieces[y][0]))
            ends = at[0] + len(tokens[x][1]), at[1] + len(pieces[y][1])
            if ends[0] <= ends[1]:
                group[0].append(tokens[x][0])
                at[0], x = ends[0], x + 1
            if ends[1] <= ends[0]:
                group[1].append(pieces[y][0])
                at[1], y = ends[1], y + 1
            if ends[0] == ends[1]:
                groups.append("|".join(",".join(map(str, g)) for g in group))
                group = ([], [])
        count.update(links)
        rows.append((len(tokens), len(pieces), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {}
    for (_, b), n in count.items():
        best[b] = max(best.get(b, 0), n)
    return [(a, b, g, len(k), sum(count[p] == best[p[1]] for p in k), sum(count[p] for p in k), d) for a, b, g, k, d in rows], count


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "x", 1, None) for k, t in enumerate(TEXTS)], "doc_id long, text string, texts string, chunk long, at int")


def aligned(docs):
    folder = os.environ["TOKENIZER_DIR"]
    return token_links.token_alignment(docs, os.path.join(folder, token_links.RANKS_FILE), os.path.join(folder, token_links.MODEL_FILE))


@pytest.mark.parametrize(("texts", "size"), [(1 << 16, 4_000_000), (64, 50)])
def test_figures_equal_plain_ones(docs, monkeypatch, texts, size):
    """Also with chunks so small that most sets are bits and most pairs lie in several chunks."""
    monkeypatch.setattr(token_links, "CHUNK_SIZE", size)
    got = {r["doc_id"]: r for r in aligned(docs.repartition(3)).collect()}
    expected, _ = plain(TEXTS)
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert {k: tuple(r[c] for c in names) for k, r in got.items()} == dict(enumerate(expected))


def test_long_texts_are_cut_alike(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_links.RANKS_FILE), "rb") as f:
        model = token_links.BytePairs(f.read())
    texts = [t for t in TEXTS if t]
    usual = model.encode(texts)
    monkeypatch.setattr(token_links, "LONG_TEXT", 0)
    assert model.encode(texts) == usual
    assert len(model.encode([" " * 2_000_000 + "x"])[0]) > 2


def test_pair_counts(docs):
    folder = os.environ["TOKENIZER_DIR"]
    rows = token_links.linked(docs, os.path.join(folder, token_links.RANKS_FILE), os.path.join(folder, token_links.MODEL_FILE))
    assert {(r["a_id"], r["b_id"]): r["n_links"] for r in token_links.pair_counts(rows).collect()} == dict(plain(TEXTS)[1])


def test_long_sets_are_kept_as_bits():
    key = np.repeat([3, 5, 9], [10, 9000, 1])
    place = np.concatenate([np.arange(10) * 7, np.arange(9000) * 5, [65535]])
    keys, sets = token_links.bitmaps(key, place)
    of, got = token_links.members(sets)
    assert sorted(zip(keys[of].tolist(), got.tolist(), strict=True)) == sorted(zip(key.tolist(), place.tolist(), strict=True))
    assert dict(zip(keys.tolist(), token_links.set_sizes(sets).tolist(), strict=True)) == {3: 10, 5: 9000, 9: 1}


def test_empty_table(docs):
    assert aligned(docs.limit(0)).count() == 0
