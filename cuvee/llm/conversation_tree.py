"""The tree of all conversations by their shared beginnings, which shows what a cache of prefixes would save.

A turn becomes an id of fixed width, and a conversation the string of its turns' ids. Sorted strings are cut into runs, and
each run grows an adaptive radix tree. Only depths at which a turn ends are nodes of the result. A node that no other run
can share is finished there. The others lie on the way to a run's first or last string: those two strings go on, with the
figures gathered for each of their nodes, and are grown into trees in turn until one run is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.llm.storage import saved

#: A turn's id: bytes of a digest of its role and text, then the size of the text in bytes.
DIGEST_BYTES, SIZE_BYTES = 12, 4
TURN_BYTES = DIGEST_BYTES + SIZE_BYTES
#: A tree is grown from about so many different strings.
RUN_PATHS = 2000
#: Lists of conversations that end at one node are digested in parts of about so many bytes.
PART_BYTES = 1 << 20
_NONE = np.iinfo(np.int64).max


class Branch:
    """A node of the radix tree: the bytes that lead to it without a fork, and its children by their next byte.

    Up to 4 and up to 16 children are found in a short list of their bytes, up to 48 by an index of all bytes, and more
    have a place for each byte.
    """

    __slots__ = ("prefix", "ends", "room", "index", "children")

    def __init__(self, prefix: bytes, ends: bool):
        self.prefix, self.ends, self.room = prefix, ends, 4
        self.index: bytearray | None = bytearray()
        self.children: list[Branch | None] = []

    def child(self, byte: int) -> Branch | None:
        if self.room == 256:
            return self.children[byte]
        if self.room == 48:
            return self.children[self.index[byte] - 1] if self.index[byte] else None
        at = self.index.find(byte)
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, child: Branch) -> None:
        """Adds a child or takes the place of the one with that byte."""
        if self.room == 256:
            self.children[byte] = child
            return
        at = self.index[byte] - 1 if self.room == 48 else self.index.find(byte)
        if at >= 0:
            self.children[at] = child
            return
        if len(self.children) == self.room:
            self._grow()
            self.put(byte, child)
            return
        self.children.append(child)
        if self.room == 48:
            self.index[byte] = len(self.children)
        else:
            self.index.append(byte)

    def _grow(self) -> None:
        items = list(self.items())
        self.room = {4: 16, 16: 48, 48: 256}[self.room]
        if self.room == 16:
            return
        self.index, self.children = (bytearray(256), []) if self.room == 48 else (None, [None] * 256)
        for byte, child in items:
            self.put(byte, child)

    def items(self) -> Iterator[tuple[int, Branch]]:
        """Children in the order of their bytes."""
        if self.room == 256:
            return ((b, c) for b, c in enumerate(self.children) if c)
        if self.room == 48:
            return ((b, self.children[k - 1]) for b, k in enumerate(self.index) if k)
        return iter(sorted(zip(self.index, self.children, strict=True), key=lambda x: x[0]))


def insert(root: Branch | None, path: bytes) -> Branch:
    """Adds a string and returns the root; a branch splits where the string leaves it or ends."""
    if root is None:
        return Branch(path, True)
    above, node, at = None, root, 0
    while True:
        if not path.startswith(node.prefix, at):
            rest = path[at : at + len(node.prefix)]
            n = min(len(rest), len(node.prefix))
            differ = int.from_bytes(rest[:n]) ^ int.from_bytes(node.prefix[:n])
            n -= (differ.bit_length() + 7) // 8
            upper = Branch(node.prefix[:n], False)
            upper.put(node.prefix[n], node)
            node.prefix = node.prefix[n + 1 :]
            if above is None:
                root = upper
            else:
                above.put(path[at - 1], upper)
            node = upper
        at += len(node.prefix)
        if at == len(path):
            node.ends = True
            return root
        child = node.child(path[at])
        if child is None:
            node.put(path[at], Branch(path[at + 1 :], True))
            return root
        above, node, at = node, child, at + 1


class Nodes:
    """The nodes of a tree at which a turn ends, each before those below it and in the order of their strings."""

    def __init__(self, root: Branch):
        self.depth, self.parent, self.size = [], [], []
        self.stops = []  # of each string, in order
        trail, stack = bytearray(), [(root, 0, b"", -1)]
        while stack:
            branch, begin, byte, up = stack.pop()
            del trail[begin:]
            trail += byte + branch.prefix
            for depth in range(begin // TURN_BYTES + 1 if up >= 0 else 0, len(trail) // TURN_BYTES + 1):
                self.depth.append(depth)
                self.parent.append(up)
                self.size.append(int.from_bytes(trail[depth * TURN_BYTES - SIZE_BYTES : depth * TURN_BYTES]) if depth else 0)
                up = len(self.depth) - 1
            if branch.ends:
                self.stops.append(up)
            stack += [(child, len(trail), bytes([b]), up) for b, child in reversed(list(branch.items()))]

    def way(self, stop: int) -> list[int]:
        """The nodes from the root to a string's end."""
        out = []
        while stop >= 0:
            out.append(stop)
            stop = self.parent[stop]
        return out[::-1]


def _key(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


def _keys(path: bytes) -> list[bytes]:
    """The keys of all nodes on the way to a string's end."""
    h, out = hashlib.blake2b(digest_size=16), []
    out.append(h.digest())
    for at in range(0, len(path), TURN_BYTES):
        h.update(path[at : at + TURN_BYTES])
        out.append(h.copy().digest())
    return out


_COLUMNS = {
    # finished nodes; key: to look up what other runs know of it, parent_key: instead of a parent that isn't finished
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "key": pa.binary(), "parent_key": pa.binary(),
    # strings that go on, with five figures for each of their nodes
    "path": pa.binary(), "figures": pa.binary(),
    # the conversations that end at the node of a key, in parts
    "part_key": pa.binary(), "first_id": pa.int64(), "part": pa.string(), "digest": pa.string(),
}
_SCHEMA = ", ".join(f"{c} {({pa.int64(): 'bigint', pa.string(): 'string', pa.binary(): 'binary'})[t]}" for c, t in _COLUMNS.items())
_NODE = list(_COLUMNS)[:8]


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], t) for c, t in _COLUMNS.items()], names=list(_COLUMNS))


class Run:
    """Strings in order, what is known of their nodes, and the digests of the conversations that end with them."""

    def __init__(self):
        self.root, self.paths, self.figures, self.ends = None, [], [], []

    def add(self, path: bytes, figures: np.ndarray, ends: str | None = None) -> None:
        """figures: conversations, smallest id, children, leaves and savings of the last nodes on the way to the string's end."""
        if not self.paths or self.paths[-1] != path:
            self.root = insert(self.root, path)
            self.paths.append(path)
            self.ends.append(ends)
        self.figures.append((len(self.paths) - 1, figures))

    def rows(self, first_level: bool, alone: bool) -> Iterator[dict]:
        """Finished nodes, and the strings that go on; alone: no other run has strings."""
        nodes = Nodes(self.root)
        size = len(nodes.depth)
        n, low, children, leaves, saving = [0] * size, [_NONE] * size, [0] * size, [0] * size, [0] * size
        for path, known in self.figures:
            way = nodes.way(nodes.stops[path]) if known.shape[1] > 1 else [nodes.stops[path]]
            for k, (a, b, c, d, e) in zip(way, known.T.tolist(), strict=True):
                n[k], low[k], children[k], leaves[k], saving[k] = n[k] + a, min(low[k], b), children[k] + c, leaves[k] + d, saving[k] + e
        ways = [] if alone else [nodes.way(nodes.stops[0]), nodes.way(nodes.stops[-1])]
        shared = {k: key for way, path in zip(ways, (self.paths[0], self.paths[-1]), strict=False) for k, key in zip(way, _keys(path), strict=True)}

        for k in range(size - 1, -1, -1):
            if k in shared:
                continue
            leaves[k] += not children[k]
            saving[k] += (n[k] - 1) * nodes.size[k]
            up = nodes.parent[k]
            if up >= 0:
                n[up], low[up], children[up], leaves[up], saving[up] = n[up] + n[k], min(low[up], low[k]), children[up] + 1, leaves[up] + leaves[k], saving[up] + saving[k]

        stops = dict(zip(nodes.stops, range(size), strict=False))
        keys = {} if first_level else self._all_keys(nodes)
        for k in range(size):
            ends = self.ends[stops[k]] if k in stops else None
            if k in shared:
                if ends:
                    yield {"part_key": shared[k], "digest": ends}
                continue
            up = nodes.parent[k]
            open_ends = first_level and k in stops and not ends
            yield {
                "conv_id": low[k], "depth": nodes.depth[k], "n_convs": n[k], "n_children": children[k], "n_leaves": leaves[k], "saved_tokens": saving[k],
                "parent_conv_id": low[up] if up >= 0 and up not in shared else None, "parent_key": shared.get(up), "ends_sha256": ends,
                "key": _key(self.paths[stops[k]]) if open_ends else keys.get(k),
            }
        done = set()
        for way, path in zip(ways, (self.paths[0], self.paths[-1]), strict=False):
            known = np.array([[0, _NONE, 0, 0, 0] if k in done else [n[k], low[k], children[k], leaves[k], saving[k]] for k in way], np.int64)
            yield {"path": path, "figures": known.T.tobytes()}
            done.update(way)

    def _all_keys(self, nodes: Nodes) -> dict[int, bytes]:
        return {k: key for stop, path in zip(nodes.stops, self.paths, strict=True) for k, key in zip(nodes.way(stop), _keys(path), strict=True)}


def _first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trees from rows (path, conv_id) in order."""
    run, out = Run(), []
    path, n, low, text, first_id, partial = None, 0, 0, "", 0, True  # the first string may begin before these rows

    def ended(more: bool) -> None:
        """Takes up the string that is complete; without more, it may go on after these rows."""
        nonlocal partial
        if partial or not more:
            out.append({"part_key": _key(path), "first_id": first_id, "part": text})
        digest = None if partial or not more else hashlib.sha256(text.encode()).hexdigest()
        run.add(path, np.array([[n], [low], [0], [0], [0]], np.int64), digest)
        partial = False

    for batch in batches:
        if not len(batch):
            continue
        paths, ids = batch.column("path"), batch.column("conv_id").to_numpy()
        edges = np.append(0, np.flatnonzero(pc.not_equal(paths[1:], paths[:-1]).to_numpy(zero_copy_only=False)) + 1)
        for x, y in zip(edges, [*edges[1:], len(ids)], strict=True):
            new = paths[int(x)].as_py()
            if new != path:
                if path is not None:
                    ended(more=True)
                    if len(run.paths) >= RUN_PATHS:
                        yield _batch([*out, *run.rows(first_level=True, alone=False)])
                        run, out = Run(), []
                path, n, low, text, first_id = new, 0, int(ids[x]), "", int(ids[x])
            elif len(text) > PART_BYTES:
                yield _batch([{"part_key": _key(path), "first_id": first_id, "part": text}])
                text, first_id, partial = "", int(ids[x]), True
            text += ("," if text else "") + ",".join(map(str, ids[x:y].tolist()))
            n += int(y - x)
    if path is not None:
        ended(more=False)
        yield _batch([*out, *run.rows(first_level=True, alone=False)])


def _next_level(alone: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Trees from rows (path, figures) in order."""

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = Run()
        for batch in batches:
            for path, figures in zip(batch.column("path").to_pylist(), batch.column("figures").to_pylist(), strict=True):
                if not alone and len(run.paths) >= RUN_PATHS and path != run.paths[-1]:
                    yield _batch(list(run.rows(first_level=False, alone=False)))
                    run = Run()
                run.add(path, np.frombuffer(figures, np.int64).reshape(5, -1))
        if run.paths:
            yield _batch(list(run.rows(first_level=False, alone=alone)))

    return grown


def _digests(parts: DataFrame) -> DataFrame:
    """key, ends: the digest of each key's list of conversations, whose parts follow each other by their first id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None

        def ended() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state if isinstance(state, str) else state.hexdigest()])], names=["key", "ends"])

        for batch in batches:
            for new, part, digest in zip(*(batch.column(c).to_pylist() for c in ("part_key", "part", "digest")), strict=True):
                if new == key:
                    state.update(b"," + part.encode())
                    continue
                if key is not None:
                    yield ended()
                key, state = new, digest or hashlib.sha256(part.encode())
        if key is not None:
            yield ended()

    rows = parts.filter("part_key is not null").select("part_key", "first_id", "part", "digest")
    return rows.repartition("part_key").sortWithinPartitions("part_key", "first_id").mapInArrow(run, "key binary, ends string")


def turn_ids(conversations: DataFrame) -> DataFrame:
    """conv_id and turns, the ids of its turns in order, from rows conv_id, turn, role, text; other columns are ignored.

    Turns are in the order of turn, nulls first; of equal numbers, in the order of their ids. A null role or text is empty.
    Rows without conv_id belong to no conversation. An id has 32 hexadecimal digits.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    size = F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * SIZE_BYTES, "0")
    rows = conversations.filter("conv_id is not null").select("conv_id", F.struct("turn", F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), size).alias("id")).alias("turn"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn"))["id"].alias("turns"))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each different beginning of conversations, from rows conv_id (an integer) and turns, as turn_ids() gives them.

    conv_id: the smallest one that begins so. depth: turns of the beginning; 0 is the root, with which all begin, also those
    without turns. parent_conv_id: that of the beginning one turn shorter, null for the root. n_convs: conversations that
    begin so. n_children: different next turns. n_leaves: beginnings in this part of the tree, itself included, that nothing
    follows. saved_tokens: for all beginnings in this part of the tree, the bytes of the last text times the conversations
    that need not read it again. ends_sha256: digest of the ids, in order and joined by commas, of the conversations that end
    here. Each conv_id should have one row. Null turns count as none. No conversations give no rows.
    """
    path = F.unhex(F.array_join(F.coalesce("turns", F.array().cast("array<string>")), ""))
    paths = saved(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), path.alias("path")).filter("conv_id is not null"), "conversation-paths")
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("path", "conv_id")
    level = first = saved(ordered.mapInArrow(_first_level, _SCHEMA), "tree-level")
    nodes = first.select(*_NODE, "key", "parent_key").filter("depth is not null")
    ends = first
    while going_on := level.filter("path is not null").count():
        rows, alone = level.filter("path is not null").select("path", "figures"), going_on <= RUN_PATHS
        rows = rows.coalesce(1) if alone else rows.repartitionByRange(-(-going_on // RUN_PATHS), "path")
        level = saved(rows.sortWithinPartitions("path").mapInArrow(_next_level(alone), _SCHEMA), "tree-level")
        nodes = nodes.union(level.select(*_NODE, "key", "parent_key").filter("depth is not null"))

    # what a first-level run couldn't know: lists of ends that go on elsewhere, and the smallest id of a shared parent
    keyed = nodes.filter("key is not null").drop("ends_sha256").join(_digests(ends), "key", "left").withColumnRenamed("ends", "ends_sha256")
    nodes = nodes.filter("key is null").unionByName(keyed)
    parents = keyed.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    below = nodes.filter("parent_key is not null").join(parents, "parent_key").withColumn("parent_conv_id", F.col("shared_parent"))
    nodes = nodes.filter("parent_key is null").select(_NODE).union(below.select(_NODE))
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
