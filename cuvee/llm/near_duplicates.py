"""Near-duplicate texts by HyperMinHash registers, banding and a check on the full shingle sets.

A text's set holds its different runs of five words. Equal sets form a class, and only classes are compared. Each
class has 512 registers: of the smallest hash in a bucket, the number of leading zeros and the next ten bits. Classes
that agree on a band of eight registers are candidates, which one in a thousand pairs at the limit of similarity misses
and which keeps apart short texts that share no more than a common line. The share of equal registers, corrected for those that agree by
chance, estimates the similarity; what may reach the limit is confirmed on the full sets.

Candidates in a band are first compared with one pivot only, the class that shares bands with most others: the text that
copies were made from is closer to each of them than they are to each other. This joins most of a group of copies with as
many comparisons as it has members. What no link has joined yet is then compared within each band, on the registers and
in groups of bounded size, so that only pairs that may be links leave the comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.components import components
from cuvee.llm.storage import saved
from cuvee.llm.words import Texts, mix, repeats_earlier, text_blocks, words_of

SHINGLE_WORDS = 5
#: Texts are linked if their sets share at least so many hundredths of their union.
MIN_PERCENT = 75
REGISTERS, BAND_REGISTERS, MANTISSA_BITS = 512, 8, 10
#: An estimate may fall short of the true similarity by so much (four standard errors).
ESTIMATE_SLACK = 0.08
#: In smaller sets, a few shingles that meet in one bucket can change the estimate by more, so that it isn't used.
LEAST_ESTIMATED = 32
#: A larger band is compared in parts of about so many classes, each with each.
PART_ROWS = 1000
#: The register of a bucket without a shingle.
EMPTY = np.uint16(0xFFFF)
#: Chance that registers of different values agree, for two sets of equal size and no mantissa, times four.
_COLLISION = 0.6797


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every text's different shingles, in the order of the texts; a shorter text is one shingle."""
    words = words_of(texts, lower=True)
    at, hashes = words.ngrams(SHINGLE_WORDS)
    text = words.text_of()[at]
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < SHINGLE_WORDS))
    if len(short):
        placed = mix(words.hashes + np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.first[:-1], words.counts()).astype(np.uint64))
        whole = mix(np.array([placed[a:b].sum() for a, b in zip(words.first[short], words.first[short + 1], strict=True)], np.uint64))
        text, hashes = np.append(text, short), np.append(hashes, whole)
        order = np.argsort(text, kind="stable")
        text, hashes = text[order], hashes[order]
    new = ~repeats_earlier(hashes ^ mix(text.astype(np.uint64)))
    return text[new], hashes[new]


def registers(text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """REGISTERS compressed minima for each of n texts."""
    low = np.full(n * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(low, text * REGISTERS + (hashes & np.uint64(REGISTERS - 1)).astype(np.int64), hashes >> np.uint64(11))
    full = low != np.iinfo(np.uint64).max
    # a float's exponent is the place of the first bit that is set, and its fraction has the bits that follow
    bits = np.maximum(np.where(full, low, 1), 1).astype(np.float64).view(np.uint64)
    zeros = np.uint64(52 + 1023) - (bits >> np.uint64(52))
    out = (zeros << np.uint64(MANTISSA_BITS)) | ((bits >> np.uint64(52 - MANTISSA_BITS)) & np.uint64((1 << MANTISSA_BITS) - 1))
    return np.where(full, out.astype(np.uint16), EMPTY).reshape(n, REGISTERS)


def _filled(regs: np.ndarray) -> np.ndarray:
    """The registers with those of empty buckets borrowed from others, by the same rule for all texts."""
    out, full = regs.copy(), regs != EMPTY
    row, bucket = np.nonzero(~full & full.any(axis=1)[:, None])
    k = 0
    while len(row):
        k += 1
        donor = (mix((bucket + REGISTERS * k).astype(np.uint64)) % np.uint64(REGISTERS)).astype(np.int64) if k <= 64 else (bucket + k) % REGISTERS
        ok = full[row, donor]
        out[row[ok], bucket[ok]] = regs[row[ok], donor[ok]]
        row, bucket = row[~ok], bucket[~ok]
    return out


def _stacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), REGISTERS)


def _set_ids(text: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(size, id) of each text's set."""
    sizes = np.bincount(text, minlength=n)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes), out=sums[1:])
    ends = np.cumsum(sizes)
    return sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in rows], pa.binary())


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id and registers of each row of docs; set_id is null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch):
                text, hashes = shingles(texts)
                sizes, ids = _set_ids(text, hashes, len(texts))
                made = [pa.array(sizes.astype(np.int64)), pa.array(ids, mask=sizes == 0), _binary(registers(text, hashes, len(texts)))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *made], names=["doc_id", "n_shingles", "set_id", "registers"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles bigint, set_id bigint, registers binary")


def _full_sets(docs: DataFrame) -> DataFrame:
    """set_id and hashes, the sorted set, of each row of docs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch):
                text, hashes = shingles(texts)
                sizes, ids = _set_ids(text, hashes, len(texts))
                hashes = hashes[np.lexsort((hashes, text))]
                sets = _binary(np.split(hashes, np.cumsum(sizes)[:-1]))
                yield pa.RecordBatch.from_arrays([pa.array(ids), sets], names=["set_id", "hashes"]).filter(pa.array(sizes > 0))

    return docs.select("text").mapInArrow(run, "set_id bigint, hashes binary")


def band_keys(regs: np.ndarray) -> np.ndarray:
    """A hash of each band of registers, in a row for each set."""
    bands = _filled(regs).view(np.uint64).reshape(len(regs), REGISTERS // BAND_REGISTERS, -1)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(bands.shape[2]):
        keys = mix(keys + bands[:, :, k])
    return keys.view(np.int64)


def _bands(classes: DataFrame) -> DataFrame:
    """key, set_id: one row for each band of a class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(_stacked(batch.column("registers")))
            ids = np.repeat(batch.column("set_id").to_numpy(), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(ids)], names=["key", "set_id"])

    return classes.select("set_id", "registers").mapInArrow(run, "key bigint, set_id bigint")


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Similarity of sets from rows of registers, without what agrees by chance."""
    chance = _COLLISION / 2**MANTISSA_BITS * size_a * size_b / (size_a + size_b) ** 2
    used = ((a & b) != EMPTY).sum(axis=1)
    equal = ((a == b) & (a != EMPTY)).sum(axis=1)
    return (equal / np.maximum(used, 1) - chance) / (1 - chance)


def may_link(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Which pairs of sets may be similar enough, by their registers."""
    return (estimate(a, b, size_a, size_b) >= MIN_PERCENT / 100 - ESTIMATE_SLACK) | (np.minimum(size_a, size_b) < LEAST_ESTIMATED)


def _promising(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose sizes and registers allow a link."""
    for end in ("a", "b"):
        side = classes.select(F.col("set_id").alias(end), F.col("n_shingles").alias(f"size_{end}"), F.col("registers").alias(f"registers_{end}"))
        pairs = pairs.join(side, end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            regs = [_stacked(batch.column(f"registers_{end}")) for end in "ab"]
            sizes = [batch.column(f"size_{end}").to_numpy().astype(np.float64) for end in "ab"]
            yield batch.select(["a", "b"]).filter(pa.array(may_link(*regs, *sizes)))

    small, large = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return pairs.filter(100 * small >= MIN_PERCENT * large).mapInArrow(run, "a bigint, b bigint")


def pairs_in_groups(group: np.ndarray, key: np.ndarray, part: np.ndarray, own: np.ndarray, size: np.ndarray, regs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs that may be links, of rows in the same group that belong to different components.

    Equal groups stand together. In a group of two parts, only rows of different parts are compared. key is that of the
    group's band; a pair that shares several bands is found in the first one only.
    """
    n = len(group)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if n else np.zeros(0, np.int64)
    length = np.diff(np.append(first, n))
    end = np.repeat(first + length, length)
    both = np.repeat(np.minimum.reduceat(part, first) != np.maximum.reduceat(part, first), length) if n else np.zeros(0, bool)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    rows, step, bands = np.arange(n), 1, band_keys(regs)
    while len(rows := rows[rows + step < end[rows]]):
        other = rows + step
        wanted = (own[rows] != own[other]) & ((part[rows] != part[other]) | ~both[rows])
        wanted &= 100 * np.minimum(size[rows], size[other]) >= MIN_PERCENT * np.maximum(size[rows], size[other])
        a, b = rows[wanted], other[wanted]
        ok = may_link(regs[a], regs[b], size[a], size[b])
        a, b = a[ok], b[ok]
        new = bands[a, (bands[a] == bands[b]).argmax(axis=1)] == key[a]
        found.append((a[new], b[new]))
        step += 1
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _apart(rows: DataFrame) -> DataFrame:
    """a, b: pairs of a band that may be links and that no link has joined so far; rows: key, rows, set_id, own, n_shingles, registers."""
    parts = F.ceil(F.col("rows") / PART_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("set_id"), parts))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))  # each part meets each other one
    rows = rows.withColumn("group", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")))
    rows = rows.select("group", "key", "part", "set_id", "own", "n_shingles", "registers").repartition("group").sortWithinPartitions("group")

    def compared(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        group, key, part, ids, own, size = (table.column(c).to_numpy() for c in ("group", "key", "part", "set_id", "own", "n_shingles"))
        a, b = pairs_in_groups(group, key, part, own, size, _stacked(table.column("registers")))
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[a], ids[b])), pa.array(np.maximum(ids[a], ids[b]))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last group may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            group = batch.column("group").to_numpy()
            start = int(np.searchsorted(group, group[-1]))
            if held and not start and held[-1].column("group")[-1].as_py() == group[0]:
                held.append(batch)
                continue
            yield compared([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        if held:
            yield compared(held)

    return rows.mapInArrow(run, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(end), F.col("hashes").alias(f"hashes_{end}")), end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("hashes_a"), batch.column("hashes_b"), strict=True):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= MIN_PERCENT * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.mapInArrow(run, "a bigint, b bigint")


def class_links(classes: DataFrame, docs: DataFrame) -> DataFrame:
    """a, b: links that join all classes of a component; classes: set_id, doc_id (any text of the class), n_shingles, registers."""
    bands = _bands(classes)
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select(F.coalesce("key", F.lit(0)).alias("key"), "rows")
    bands = saved(bands.join(shared, "key"), "bands")
    central = bands.groupBy("set_id").agg(F.sum("rows").alias("others"))
    texts = classes.join(central, "set_id").select("doc_id").distinct()
    # of texts with the same id, those of other classes find no pair
    sets = saved(_full_sets(docs.join(texts, "doc_id", "left_semi")).dropDuplicates(["set_id"]), "full-sets")

    pivots = bands.join(central, "set_id").groupBy("key").agg(F.max(F.struct("others", "set_id"))["set_id"].alias("pivot"))
    pairs = bands.join(pivots.select(F.coalesce("key", F.lit(0)).alias("key"), "pivot"), "key").filter("set_id != pivot")
    pairs = pairs.select(F.least("set_id", "pivot").alias("a"), F.greatest("set_id", "pivot").alias("b")).distinct()
    links = saved(_confirmed(_promising(pairs, classes), sets), "links")

    own = components(links).withColumnRenamed("node", "set_id")
    rows = saved(bands.join(own, "set_id", "left").withColumn("own", F.coalesce("component", "set_id")).drop("component"), "joined")
    still = rows.groupBy("key").agg(F.min("own").alias("low"), F.max("own").alias("high")).filter("low != high")
    rows = rows.join(still.select(F.coalesce("key", F.lit(0)).alias("key")), "key")
    rest = _apart(rows.join(classes.select("set_id", "n_shingles", "registers"), "set_id"))
    return links.union(saved(_confirmed(rest, sets), "links"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for each row of docs (doc_id, text; other columns are ignored).

    component_id is the smallest doc_id that links reach; the row with it is kept. Words are compared with A to Z in
    lower case. A text of fewer than five words is one shingle; a null or empty one has none, is linked with nothing
    and kept. Rows of the same doc_id count as linked. A row without doc_id has no component and is kept. An empty
    table gives an empty result.
    """
    rows = saved(sketches(docs), "sketches")
    classes = rows.filter("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")
    )
    classes = saved(classes, "classes")
    links = class_links(classes, docs)
    # texts of one id are linked by it
    members = rows.filter("doc_id is not null and set_id is not null").select("doc_id", "set_id")
    same_id = members.groupBy("doc_id").agg(F.min("set_id").alias("a"), F.max("set_id").alias("top")).filter("a != top")
    same_id = members.join(same_id, "doc_id").select("a", F.col("set_id").alias("b"))
    joined = components(links.union(same_id)).withColumnRenamed("node", "set_id")

    found = classes.select("set_id", "doc_id").join(joined, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    lowest = found.groupBy("component").agg(F.min("doc_id").alias("component_id")).select(F.coalesce("component", F.lit(0)).alias("component"), "component_id")
    found = found.join(lowest, "component").select("set_id", "component_id")
    return rows.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of docs that near_duplicates keeps, with all their columns; of rows with the same doc_id all or none."""
    gone = near_duplicates(docs).filter(~F.col("kept")).select(F.col("doc_id").alias("_gone"))
    rows = docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")
    return rows.select(*[docs[c] for c in docs.columns])


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
