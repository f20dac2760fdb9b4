"""How the tokens of two tokenizers line up over a corpus, by inverted bitmaps of token pairs.

Both tokenizers cut the same bytes. Two tokens are linked wherever they share bytes, and where both cut at the same place
a group of tokens ends. For every pair of linked ids, the texts that link them are kept as compressed bitmaps over chunks
of texts: one bitmap of the texts themselves and one for each binary digit of their further links, so that counts of texts
and links are sums of set bits. The counts then go back along the same bitmaps to score the texts.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.piece_encoding import MODEL_FILE
from cuvee.llm.storage import saved
from cuvee.llm.words import Texts, text_blocks

#: The byte-level tokenizer's merge ranks.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Texts of so many characters are cut into words before they are given to the byte-level tokenizer.
LONG_TEXT = 500_000
#: A chunk of bitmaps spans so many texts at most, as a place has 16 bits, and ends after about so many places.
CHUNK_TEXTS, CHUNK_SIZE = 1 << 16, 4_000_000

#: How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass
class Vocabulary:
    """The bytes of each id's token, one after the other."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @staticmethod
    def of(tokens: list[bytes]) -> Vocabulary:
        size = np.array([len(t) for t in tokens], np.int64)
        return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(size) - size, size)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a sequence of tokens."""
        size = self.size[ids]
        place = np.repeat(self.start[ids] - np.cumsum(size) + size, size)
        return self.data[place + np.arange(len(place))]


class BytePairs:
    """A byte-level tokenizer from a file of merge ranks; it reads a text with a space before it."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.model, self.merges = (tiktoken.Encoding("ranks", pat_str=p, mergeable_ranks=table, special_tokens={}) for p in (SPLIT_PATTERN, r"(?s).+"))
        self.vocabulary = Vocabulary.of([token for token, _ in sorted(table.items(), key=lambda x: x[1])])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.model.encode_ordinary(" " + t) if len(t) < LONG_TEXT else self._encode_cut(" " + t) for t in texts]

    def _encode_cut(self, text: str) -> list[int]:
        """The same for a text whose runs of white space may be too long for the tokenizer's own pattern matching."""
        return list(chain.from_iterable(self.merges.encode_ordinary(part.group()) for part in regex.finditer(SPLIT_PATTERN, text)))


class Pieces:
    """A SentencePiece model, which puts a space before a text itself."""

    def __init__(self, proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        ids = range(self.model.get_piece_size())
        self.vocabulary = Vocabulary.of([
            b"" if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)
            else bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def flat(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and how many each row has."""
    counts = np.array([len(r) for r in rows], np.int64)
    return np.fromiter(chain.from_iterable(rows), np.int32, counts.sum()), counts


def spelt_out(texts: Texts, vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Which texts are spelt by their tokens, with a space before them."""
    text_of = np.repeat(np.arange(len(texts)), counts)
    ok = np.bincount(text_of, vocabulary.size[ids], len(texts)) == np.diff(texts.offsets) + 1
    ok[text_of[vocabulary.size[ids] == 0]] = False
    source = np.insert(texts.data, texts.offsets[:-1], 0x20)[np.repeat(ok, np.diff(texts.offsets) + 1)]
    if ok.any():
        first = np.append(0, np.cumsum((np.diff(texts.offsets) + 1)[ok])[:-1])
        ok[ok] = np.logical_and.reduceat(vocabulary.spell(ids[ok[text_of]]) == source, first)
    return ok


@dataclass
class Aligned:
    """The links of a block of texts, and for each text its counts and the digest of its groups."""

    text: np.ndarray
    a: np.ndarray
    b: np.ndarray
    counts: dict[str, np.ndarray]
    digests: list[str]


def _written(groups: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> list[bytes]:
    """Each text's groups as decimal ids: a1,a2|b1;a3|b2,b3. ends: where each text's tokens end, of both kinds together."""
    per_a, per_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
    # a group's tokens of the first kind stand before those of the second
    ids, mark = np.empty(len(a) + len(b), np.int32), np.full(len(a) + len(b), ord(","), np.uint8)
    ids[np.arange(len(a)) + (np.cumsum(per_b) - per_b)[group_a]] = a
    ids[np.arange(len(b)) + np.cumsum(per_a)[group_b]] = b
    mark[np.cumsum(per_a + per_b) - per_b - 1] = ord("|")
    mark[np.cumsum(per_a + per_b) - 1] = ord(";")
    table, size = _decimals(int(ids.max(initial=0)) + 1)
    letters, size = table[ids], size[ids]
    letters[np.arange(len(ids)), size] = mark
    data = letters[np.arange(letters.shape[1], dtype=np.int8) <= size[:, None]].tobytes()
    stops = np.append(0, np.cumsum(size + 1, dtype=np.int64))[ends]
    return [data[x : max(x, y - 1)] for x, y in zip(np.append(0, stops[:-1]), stops, strict=True)]


@lru_cache(maxsize=4)
def _decimal_table(digits: int) -> tuple[np.ndarray, np.ndarray]:
    text = np.arange(10**digits).astype(f"S{digits + 1}")
    return text.view(np.uint8).reshape(len(text), digits + 1), np.char.str_len(text).astype(np.int8)


def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of at least n numbers, with room for a mark after them, and how many digits each has."""
    return _decimal_table(len(str(n)))


def align(texts: Texts, first: BytePairs, second: Pieces) -> Aligned:
    """Groups and links of each text; a text that its tokens don't spell byte for byte has none, nor has an empty one."""
    data, at = texts.data.tobytes(), texts.offsets
    raw = [data[x:y].decode() for x, y in zip(at[:-1], at[1:], strict=True)]
    (a, n_a), (b, n_b) = flat(first.encode(raw)), flat(second.encode(raw))
    ok = (np.diff(at) > 0) & spelt_out(texts, first.vocabulary, a, n_a) & spelt_out(texts, second.vocabulary, b, n_b)
    a, b, n_a, n_b = a[np.repeat(ok, n_a)], b[np.repeat(ok, n_b)], np.where(ok, n_a, 0), np.where(ok, n_b, 0)

    end_a, end_b = (np.cumsum(v.vocabulary.size[ids]) - 1 for v, ids in ((first, a), (second, b)))
    cut_a, cut_b = np.zeros((2, int(end_a[-1]) + 1 if len(a) else 0), bool)
    cut_a[end_a] = cut_b[end_b] = True
    both = np.cumsum(cut_a & cut_b) - (cut_a & cut_b)  # the group of each byte
    at = np.flatnonzero(cut_a | cut_b)  # each stretch between two cuts belongs to one link
    in_a, in_b = (np.cumsum(c)[at] - c[at] for c in (cut_a, cut_b))
    text = np.repeat(np.arange(len(texts)), n_a)[in_a]
    n_links = np.bincount(text, minlength=len(texts))
    groups = _written(int((cut_a & cut_b).sum()), np.cumsum(n_a + n_b), a, b, both[end_a], both[end_b])
    digests = [hashlib.sha256(g).hexdigest() if g else "" for g in groups]
    # every cut ends a token of the first kind, of the second or of both
    return Aligned(text, a[in_a], b[in_b], {"n_a": n_a, "n_b": n_b, "n_groups": n_a + n_b - n_links, "n_links": n_links}, digests)


def bitmaps(key: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The different keys and the set of places of each, from rows in order; a set is a list of 16-bit numbers or, if that is longer, bits."""
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(key)))
    full = size >= CHUNK_TEXTS // 16
    dense = []
    for x, n in zip(first[full], size[full], strict=True):
        bits = np.zeros(CHUNK_TEXTS, bool)
        bits[place[x : x + n]] = True
        dense.append(np.packbits(bits, bitorder="little").tobytes())
    offsets = np.append(0, np.cumsum(2 * size[~full])).astype(np.int32)
    lists = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(place[np.repeat(~full, size)].astype("<u2"))])
    return np.append(key[first[~full]], key[first[full]]), pa.concat_arrays([lists, pa.array(dense, pa.binary())])


def members(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(set, place) of all members of the sets that bitmaps() made."""
    size = pc.binary_length(sets).to_numpy().astype(np.int64)
    full = size == CHUNK_TEXTS // 8
    lists = np.frombuffer(b"".join(sets.filter(pa.array(~full)).to_pylist()), "<u2")
    of, place = [np.repeat(np.flatnonzero(~full), size[~full] // 2)], [lists]
    for i in np.flatnonzero(full):
        place.append(np.flatnonzero(np.unpackbits(np.frombuffer(sets[int(i)].as_buffer(), np.uint8), bitorder="little")))
        of.append(np.full(len(place[-1]), i))
    return np.concatenate(of), np.concatenate(place).astype(np.int64)


def set_sizes(sets: pa.Array) -> np.ndarray:
    """How many members each set has."""
    size = pc.binary_length(sets).to_numpy().astype(np.int64)
    out = size // 2
    for i in np.flatnonzero(size == CHUNK_TEXTS // 8):
        out[i] = np.bitwise_count(np.frombuffer(sets[int(i)].as_buffer(), np.uint8)).sum()
    return out


class Chunk:
    """The bitmaps of a run of texts as they grow, each text at its place."""

    def __init__(self):
        self.texts, self.keys, self.links = 0, [], []

    def add(self, text: np.ndarray, pair: np.ndarray, n_texts: int) -> None:
        keys, links = np.unique(pair.astype(np.uint64) << np.uint64(16) | (text + self.texts).astype(np.uint64), return_counts=True)
        self.keys.append(keys)
        self.links.append(links.astype(np.int32))
        self.texts += n_texts

    def __len__(self) -> int:
        return sum(map(len, self.keys))

    def rows(self) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
        """(plane, pairs, sets): plane 0 has the texts of a pair, plane k those whose further links have the binary digit 2 ** (k - 1)."""
        if not len(self):
            return
        keys, further = np.concatenate(self.keys), np.concatenate(self.links) - 1
        order = np.argsort(keys)
        keys, further = keys[order], further[order]
        pair, place = (keys >> np.uint64(16)).astype(np.int64), (keys & np.uint64(0xFFFF)).astype(np.int64)
        yield 0, *bitmaps(pair, place)
        for k in range(int(further.max()).bit_length()):
            on = (further >> k & 1) > 0
            yield k + 1, *bitmaps(pair[on], place[on])


_DOC = ["n_a", "n_b", "n_groups", "n_links"]


def linked(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """Two kinds of rows, with nulls in the columns of the other kind.

    Of each row of docs: chunk, at (its place in the chunk), doc_id, the counts and groups_sha256. Of each chunk and pair of
    linked ids: chunk, a_id, b_id, plane and texts, the set of places. Both files are read here and sent along with the tasks.
    """
    with open(ranks_path, "rb") as f, open(model_path, "rb") as g:
        files = f.read(), g.read()
    kinds = {"chunk": "bigint", "at": "int", "doc_id": dict(docs.dtypes)["doc_id"], **dict.fromkeys(_DOC, "bigint"), "groups_sha256": "string"}
    kinds |= {"a_id": "int", "b_id": "int", "plane": "int", "texts": "binary"}
    arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}

    def made(n: int, doc_id: pa.DataType, columns: dict[str, pa.Array]) -> pa.RecordBatch:
        types = {c: arrow.get(k) for c, k in kinds.items()} | {"doc_id": doc_id}
        return pa.RecordBatch.from_arrays([columns[c].cast(t) if c in columns else pa.nulls(n, t) for c, t in types.items()], names=list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = _tokenizers(*files)
        wide = len(second.vocabulary.size)
        number, chunk = TaskContext.get().partitionId() << 32, Chunk()

        def ended() -> Iterator[pa.RecordBatch]:
            for plane, pair, sets in chunk.rows():
                n = len(pair)
                ids = {"a_id": pa.array(pair // wide), "b_id": pa.array(pair % wide)}
                yield made(n, id_type, {"chunk": pa.array(np.full(n, number)), "plane": pa.array(np.full(n, plane)), "texts": sets, **ids})

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for start in range(0, len(batch), CHUNK_TEXTS):
                for rows, texts in text_blocks(batch.slice(start, CHUNK_TEXTS)):
                    if chunk.texts + len(texts) > CHUNK_TEXTS or len(chunk) > CHUNK_SIZE:
                        yield from ended()
                        number, chunk = number + 1, Chunk()
                    found = align(texts, first, second)
                    place = np.arange(len(texts)) + chunk.texts
                    columns = {c: pa.array(found.counts[c]) for c in _DOC} | {"doc_id": rows.column("doc_id"), "groups_sha256": pa.array(found.digests, pa.string())}
                    yield made(len(texts), id_type, {"chunk": pa.array(np.full(len(texts), number)), "at": pa.array(place), **columns})
                    chunk.add(found.text, found.a.astype(np.int64) * wide + found.b, len(texts))
        yield from ended()

    return docs.select("doc_id", "text").mapInArrow(run, ", ".join(f"{c} {k}" for c, k in kinds.items()))


@lru_cache(maxsize=1)
def _tokenizers(ranks: bytes, proto: bytes) -> tuple[BytePairs, Pieces]:
    return BytePairs(ranks), Pieces(proto)


def pair_counts(rows: DataFrame) -> DataFrame:
    """a_id, b_id, n_texts, n_links of each pair of linked ids, from the rows of linked()."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, plane = set_sizes(batch.column("texts")), batch.column("plane").to_numpy()
            sums = [pa.array(np.where(plane == 0, size, 0)), pa.array(size << np.maximum(plane - 1, 0).astype(np.int64))]
            yield pa.RecordBatch.from_arrays([batch.column("a_id"), batch.column("b_id"), *sums], names=["a_id", "b_id", "n_texts", "n_links"])

    sizes = rows.filter("texts is not null").select("a_id", "b_id", "plane", "texts").mapInArrow(run, "a_id int, b_id int, n_texts bigint, n_links bigint")
    return sizes.groupBy("a_id", "b_id").agg(F.sum("n_texts").alias("n_texts"), F.sum("n_links").alias("n_links"))


def _returned(postings: DataFrame, counts: DataFrame) -> DataFrame:
    """chunk, at, n_best, count_sum of each text with links.

    postings: chunk, a_id, b_id, plane, texts. counts: a_id, b_id, n_links, best. The counts of a chunk's pairs travel to the
    chunk as rows of their own, each just before the sets of its pair, so that the sets are moved only once.
    """
    known = postings.filter("plane = 0").select("chunk", "a_id", "b_id").join(counts, ["a_id", "b_id"])
    rows = postings.unionByName(known.withColumn("plane", F.lit(-1)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, sums, last = None, np.zeros((2, CHUNK_TEXTS), np.int64), np.zeros((2, 1), np.int64)

        def ended() -> pa.RecordBatch:
            at = np.flatnonzero(sums[1])
            columns = [np.full(len(at), number, np.int64), at.astype(np.int32), sums[0][at], sums[1][at]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["chunk", "at", "n_best", "count_sum"])

        for batch in batches:
            if not len(batch):
                continue
            chunks, plane = batch.column("chunk").to_numpy(), batch.column("plane").to_numpy()
            given = np.stack([pc.fill_null(batch.column(c).cast(pa.int64()), 0).to_numpy() for c in ("best", "n_links")])
            given = np.concatenate([last, given], axis=1)
            source = np.maximum.accumulate(np.where(plane < 0, np.arange(1, len(plane) + 1), 0))
            worth = given[:, source]  # of a link of each row's pair
            last, links = worth[:, -1:], 1 << np.maximum(plane - 1, 0).astype(np.int64)
            edges = np.flatnonzero(np.append(True, chunks[1:] != chunks[:-1]))
            for x, y in zip(edges, [*edges[1:], len(chunks)], strict=True):
                if number is not None and number != chunks[x]:
                    yield ended()
                    sums[:] = 0
                number = int(chunks[x])
                sets = x + np.flatnonzero(plane[x:y] >= 0)
                of, place = members(batch.column("texts").take(pa.array(sets)))
                for total, value in zip(sums, worth * links, strict=True):
                    np.add.at(total, place, value[sets][of])
        if number is not None:
            yield ended()

    # the texts of a chunk are a bounded number, and so are its pairs
    rows = rows.repartition("chunk").sortWithinPartitions("chunk", "a_id", "b_id", "plane")
    return rows.mapInArrow(run, "chunk bigint, at int, n_best bigint, count_sum bigint")


def token_alignment(docs: DataFrame, ranks_path: str, model_path: str) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum for each row of docs (doc_id, text; other columns are ignored).

    n_a, n_b: tokens of the byte-level tokenizer and of the piece model. n_groups: the shortest runs of tokens that both cut
    alike; groups_sha256 is the digest of their ids. n_links: pairs of tokens that share bytes. n_best: links whose pair of
    ids has the most links in the corpus among the pairs of its piece. count_sum: the links in the corpus of each link's
    pair, summed. A null or empty text, and one that either tokenizer changes, has zeros and an empty digest. Repeated rows
    count each time. An empty table gives an empty result.
    """
    rows = saved(linked(docs, ranks_path, model_path), "token-links")
    counts = saved(pair_counts(rows), "pair-counts")
    # one row for each id of the vocabulary at most
    highest = F.broadcast(counts.groupBy("b_id").agg(F.max("n_links").alias("highest")))
    counts = counts.join(highest, "b_id").select("a_id", "b_id", "n_links", (F.col("n_links") == F.col("highest")).alias("best"))
    scores = _returned(rows.filter("texts is not null").select("chunk", "a_id", "b_id", "plane", "texts"), counts)
    texts = rows.filter("texts is null").select("chunk", "at", "doc_id", *_DOC, "groups_sha256")
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return texts.join(scores, ["chunk", "at"], "left").select("doc_id", *_DOC, *filled, "groups_sha256")


def align_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token alignment of all documents; tokenizers is the folder of both files, by default the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment(spark.read.parquet(f"{sf_dir}/documents.parquet"), os.path.join(folder, RANKS_FILE), os.path.join(folder, MODEL_FILE))
