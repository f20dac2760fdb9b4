"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A text is normalised by the model's compiled character map: at each position the longest prefix that the map knows
is replaced, and every byte that comes out remembers where its source begins. Pieces follow each other in the
normalised text, so their lengths lead back to the source.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cuvee.llm.words import text_blocks

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁".encode()  # how pieces write a space
_SPACE_BYTE = 0x20
#: Characters by their first byte: how many bytes they take.
_CHAR_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])


class CharacterMap:
    """Replacements of character sequences, as the model stores them: a double-array trie and the new strings.

    The blob begins with the trie's size in bytes. A trie unit holds a label, the offset of its children and whether
    a value follows; the value is where the replacement begins, which ends with a zero byte.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.strings = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[int, bytes] | None:
        """(length, replacement) of the longest known sequence that begins at a position."""
        found, unit = None, self.units[0]
        node = (unit >> 10) << ((unit & 0x200) >> 6)
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= (unit >> 10) << ((unit & 0x200) >> 6)
            if unit >> 8 & 1:
                found = (i + 1 - at, self.units[node] & 0x7FFFFFFF)
        return found and (found[0], self.strings[found[1] : self.strings.index(b"\0", found[1])])


class Normaliser:
    """Applies a model's character map and its treatment of spaces, with the source of every byte."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.trim = spec.add_dummy_prefix, spec.remove_extra_whitespaces

    def replaced(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Bytes after the map, and where the source of each begins."""
        if not self.map.units:
            return np.frombuffer(data, np.uint8), np.arange(len(data))
        out, source, at = bytearray(), [], 0
        while at < len(data):
            length, new = self.map.longest(data, at) or (int(_CHAR_BYTES[data[at]]), None)
            new = data[at : at + length] if new is None else new
            out += new
            source += [at] * len(new)
            at += length
        return np.frombuffer(bytes(out), np.uint8), np.array(source, np.int64)

    def source_ends(self, data: bytes) -> np.ndarray:
        """For each length of a prefix of the normalised text: where its source ends in the original text."""
        new, source = self.replaced(data)
        if self.trim and len(new):
            space = new == _SPACE_BYTE
            keep = ~space | np.append(False, ~space[:-1])  # the first of a run of spaces
            full = np.flatnonzero(~space)
            keep[: full[0] if len(full) else len(keep)] = False
            keep[full[-1] + 1 if len(full) else 0 :] = False
            new, source = new[keep], source[keep]
        if not len(new):
            return np.zeros(1, np.int64)
        # a prefix ends where the next byte's source begins
        after = np.append(source[1:], len(data))
        sizes = np.where(new == _SPACE_BYTE, len(_SPACE), 1)
        return np.concatenate([np.zeros(1 + len(_SPACE) * self.prefix, np.int64), np.repeat(after, sizes)])


class PieceEncoder:
    """A model file's encoder, decoder and spans."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.normalise = Normaliser(proto.normalizer_spec)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        no_text = (kinds.CONTROL, kinds.UNUSED)
        self.lengths = np.array([1 if p.type == kinds.BYTE else 0 if p.type in no_text else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = self.pieces.unk_id()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids with an end id, no sampling."""
        return self.pieces.encode(texts, num_threads=1, add_eos=True)

    def ends(self, text: bytes, ids: np.ndarray) -> np.ndarray:
        """Where each piece's source ends, in bytes of the text; it begins where the piece before ends."""
        source = self.normalise.source_ends(text)
        lengths = self.lengths[ids]
        if (ids == self.unknown).any():  # a model without byte pieces: the surface tells the length
            surfaces = self.pieces.encode(text.decode(), out_type="immutable_proto").pieces
            lengths[: len(surfaces)] = [len(p.piece.encode()) for p in surfaces]
        return source[np.minimum(np.cumsum(lengths), len(source) - 1)]


@lru_cache(maxsize=4)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).astype(np.int32))


def encode_texts(docs: DataFrame, model_path: str, keep: list[str]) -> DataFrame:
    """The columns named in keep, ids, ends and decoded for each row's whole text.

    ids: the piece ids and one end id. ends: for each id, where its source ends in the text's UTF-8 bytes; it begins
    where the one before ends. decoded: the ids as text again. A null or empty text has the end id only. docs needs
    the column text; a table without rows gives none. The model file is read here and sent along with the tasks.
    """
    with open(model_path, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in batches:
            for rows, texts in text_blocks(batch):
                data, at = texts.data.tobytes(), texts.offsets
                raw = [data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
                ids = encoder.encode([r.decode() for r in raw])
                decoded = pa.array(encoder.pieces.decode(ids), pa.string())
                ids = [np.array(x, np.int32) for x in ids]
                ends = [encoder.ends(r, x) for r, x in zip(raw, ids, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in keep), _lists(ids), _lists(ends), decoded], names=[*keep, "ids", "ends", "decoded"]
                )

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in keep] + ["ids array<int>", "ends array<int>", "decoded string"])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


def digests(encoded: DataFrame) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces), decoded_sha256 and source_bytes.

    source_bytes is where the last piece's source ends: the size of the whole text, as no byte is left over.
    """
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.element_at("ends", -1).alias("source_bytes"),
    )


def model_path(folder: str | None = None) -> str:
    """The vocabulary file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return digests(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_path(), ["doc_id"]))
