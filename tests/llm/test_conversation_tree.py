"""The tree of conversations against a plain version; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from cuvee.llm import conversation_tree as tree

SCHEMA = "conv_id long, turn int, role string, text string, key string, path string"


def plain(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        ends = sorted(c for c in ids if len(talks[c]) == len(node))
        out.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(m) == len(node) + 1 for m in below),
            sum(not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in below) for m in below),
            sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m), hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def talks_of(seed: int, n: int, long: int = 5) -> dict[int, list[tuple[str, str]]]:
    """Conversations of few different turns, so that many share a beginning, with one that a third of them repeat."""
    rng = random.Random(seed)
    turns = [("user", "hi"), ("bot", "héllo"), ("user", ""), ("", "user"), ("us", "erhi")]
    hot = rng.choices(turns, k=3)
    return {k * 7 % 1009: hot if k % 3 == 0 else rng.choices(turns, k=rng.randint(1, long)) for k in range(n)}


def rows_of(talks):
    return [(c, d, role, text, "k", None) for c, turns in talks.items() for d, (role, text) in enumerate(turns)]


@pytest.mark.parametrize(("paths", "part"), [(2000, 1 << 20), (2, 8), (5, 1)])
def test_nodes_equal_plain_ones(spark, monkeypatch, paths, part):
    """Also with runs so short that several levels are needed."""
    talks = talks_of(paths, 160)
    monkeypatch.setattr(tree, "RUN_PATHS", paths)
    monkeypatch.setattr(tree, "PART_BYTES", part)
    ids = tree.turn_ids(spark.createDataFrame(rows_of(talks), SCHEMA).repartition(5))
    got = [tuple(r) for r in tree.prefix_tree(ids).collect()]
    assert sorted(got, key=str) == plain(talks)


def test_odd_rows(spark):
    turn = "t" * 70000
    rows = [(1, None, None, None), (1, 1, "user", turn), (2, 5, "", ""), (2, 6, "user", turn), (None, 1, "user", "x"), (3, 1, "user", "é"), (3, 1, "user", "é")]
    ids = tree.turn_ids(spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA))
    ids = ids.union(spark.createDataFrame([(4, []), (5, None)], "conv_id long, turns array<string>"))
    talks = {1: [("", ""), ("user", turn)], 2: [("", ""), ("user", turn)], 3: [("user", "é")] * 2, 4: [], 5: []}
    assert sorted((tuple(r) for r in tree.prefix_tree(ids).collect()), key=str) == plain(talks)
    assert tree.prefix_tree(ids.limit(0)).count() == 0


def test_branches_change_their_layout():
    rng = random.Random(1)
    paths = sorted({bytes(rng.choices(range(256), k=2)) + bytes(14) for _ in range(900)} | {bytes([7, k]) + bytes(14) for k in range(256)})
    root = None
    for path in rng.sample(paths, len(paths)):
        root = tree.insert(root, path)
    found, stack, rooms = [], [(root, b"")], set()
    while stack:
        branch, before = stack.pop()
        rooms.add(branch.room)
        if branch.ends:
            found.append(before + branch.prefix)
        stack += [(c, before + branch.prefix + bytes([b])) for b, c in reversed(list(branch.items()))]
    assert found == paths
    assert rooms >= {4, 16, 256}
