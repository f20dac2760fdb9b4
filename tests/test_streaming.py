"""Streaming jobs: split the input into several files, process them one file per micro-batch, stop
part-way as a failure would, restart from the checkpoint and compare the end state with the batch job."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from cuvee.operators import carry
from cuvee.session import shared_dir
from cuvee.sources.tables import read_listings
from cuvee.streaming import first_seen, snapshots
from cuvee.streaming.common import stream_table


def rows_of(df, cols):
    def norm(v):
        return tuple(v) if isinstance(v, list) else v

    return sorted((tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def split_table(spark, src: str, name: str, parts: int, order: str, shuffle: bool = False) -> str:
    """Write table `name` as `parts` files, in `order` (or a fixed random order), one folder per run."""
    work = os.path.join(shared_dir(spark), f"split-{uuid.uuid4().hex[:8]}")
    df = spark.read.parquet(f"{src}/{name}.parquet")
    key = F.rand(7) if shuffle else F.col(order)
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            f"{work}/{name}.parquet/part-{i:03d}"
        )
    return work


def _files_dir(spark, work: str, name: str) -> str:
    """A flat folder of the split files, oldest first, as a file stream expects."""
    flat = os.path.join(work, "flat", f"{name}.parquet")
    os.makedirs(flat)
    src = os.path.join(work, f"{name}.parquet")
    for i, part in enumerate(sorted(os.listdir(src))):
        for f in sorted(os.listdir(os.path.join(src, part))):
            if f.endswith(".parquet"):
                target = os.path.join(flat, f"{i:03d}-{f}")
                os.link(os.path.join(src, part, f), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return os.path.join(work, "flat")


@pytest.fixture(scope="module")
def events_split(spark, small):
    # arrival order is scrambled on purpose: late and early events land in different batches
    work = split_table(spark, small, "note_events", 5, "event_id", shuffle=True)
    return _files_dir(spark, work, "note_events")


@pytest.fixture(scope="module")
def listings_split(spark, small):
    work = split_table(spark, small, "shop_listings", 4, "row_id")
    return _files_dir(spark, work, "shop_listings")


def _work(spark):
    return os.path.join(shared_dir(spark), f"run-{uuid.uuid4().hex[:8]}")


def test_first_seen_url_once_after_restart(spark, small, listings_split):
    work = _work(spark)
    s = stream_table(spark, listings_split, "shop_listings", files_per_batch=1)
    first_seen.first_seen_stream(s, f"{work}/out", f"{work}/ck", stop_after_batches=2)
    s = stream_table(spark, listings_split, "shop_listings", files_per_batch=1)
    first_seen.first_seen_stream(s, f"{work}/out", f"{work}/ck")
    got = first_seen.read_first_seen(spark, f"{work}/out")
    assert got.count() == got.select("url").distinct().count()
    listings = spark.read.parquet(f"{small}/shop_listings.parquet")
    want = first_seen.first_links(listings)
    assert rows_of(got, ["url", "row_id", "name"]) == rows_of(want, ["url", "row_id", "name"])


def test_snapshot_stream_ends_with_export(spark, small, listings_split):
    work = _work(spark)
    s = stream_table(spark, listings_split, "shop_listings", files_per_batch=1)
    snapshots.snapshot_stream(s, f"{work}/out", f"{work}/ck", stop_after_batches=1)
    s = stream_table(spark, listings_split, "shop_listings", files_per_batch=1)
    snapshots.snapshot_stream(s, f"{work}/out", f"{work}/ck")
    got = snapshots.read_snapshot(spark, f"{work}/out")
    kept, _ = carry.export_with_carried_scores(read_listings(spark, small))
    cols = ["row_id", "source", "name", "score"]
    assert rows_of(got, cols) == rows_of(kept, cols)


def test_first_seen_reads_only_the_buckets_of_a_batch(spark, tmp_path):
    """Made-up links: the second batch repeats one link, brings a new one, and the third brings nothing new."""
    schema = "row_id long, url string, name string"
    source = tmp_path / "links"
    for k, rows in enumerate([[(k, f"/{k}", "n") for k in range(40)], [(50, "/3", "again"), (51, "/new", "n")], [(60, "/3", "again")]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source))
        stream = spark.readStream.schema(schema).parquet(str(source))
        first_seen.first_seen_stream(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        got = {r["url"]: r["row_id"] for r in first_seen.read_first_seen(spark, str(tmp_path / "out")).collect()}
        assert got == {f"/{k}": k for k in range(40)} | ({"/new": 51} if k else {})
    assert [d for d in os.listdir(tmp_path / "out" / "v=1") if d.startswith("bucket=")] != []
    assert len([d for d in os.listdir(tmp_path / "out" / "v=1") if d.startswith("bucket=")]) == 1
