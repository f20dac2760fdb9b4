"""Catalogue snapshots refreshed from the listing stream.

Every micro-batch is appended to a history folder partitioned by (source, harvest_no), one sub-folder
per batch, so a replayed batch only rewrites its own files. A small table says which harvests each batch holds. When the batch holds rows of a source's
newest or previous harvest (or a newer harvest), the export with carried scores is recomputed from the
history partitions of those two harvests only, and published as a new snapshot version: readers see
the previous snapshot until the new one is complete. A late row of an older harvest lands in history
and only matters once it belongs to a source's previous harvest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import carry
from cuvee.session import computed, fresh_subdir
from cuvee.sources.tables import LISTING_SCHEMA
from cuvee.streaming.common import VersionedOutput, run_to_end, stream_table

SNAPSHOT_COLUMNS = ["row_id", "source", "name", "score"]


def snapshot_stream(listings_stream: DataFrame, out_dir: str, checkpoint: str, stop_after_batches=None):
    spark = listings_stream.sparkSession
    history = VersionedOutput(spark, f"{out_dir}/history")
    harvests = VersionedOutput(spark, f"{out_dir}/harvests")
    snapshot = VersionedOutput(spark, f"{out_dir}/snapshot")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if snapshot.is_committed(batch_id):
            return
        rows = batch.select([F.col(f.name).cast(f.dataType) for f in LISTING_SCHEMA.fields])
        history.write(rows, batch_id, partition_by=["source", "harvest_no"])
        # one row for each source and harvest in a batch, so this table stays small whatever the row count
        harvests.write(rows.select("source", "harvest_no").distinct().coalesce(1), batch_id)
        pairs = computed(harvests.read_all(below=batch_id + 1, schema="source string, harvest_no int, v int"))
        top = carry.latest_two_harvests(pairs).collect()
        wanted = [(r["source"], r["latest"]) for r in top] + [(r["source"], r["previous"]) for r in top if r["previous"] is not None]
        touched = {(r["source"], r["harvest_no"]) for r in pairs.filter(F.col("v") == batch_id).collect()}
        if not wanted or (snapshot.latest() is not None and not touched.intersection(wanted)):
            return
        keep = F.lit(False)
        for s, h in wanted:
            keep = keep | ((F.col("source") == s) & (F.col("harvest_no") == h))
        holding = sorted(r["v"] for r in pairs.filter(keep).select("v").distinct().collect())
        recent = history.read_versions(holding).filter(keep)
        listing = recent.select([F.col(f.name).cast(f.dataType) for f in LISTING_SCHEMA.fields])
        kept, _ = carry.export_with_carried_scores(listing)
        snapshot.write(kept.select(*SNAPSHOT_COLUMNS), batch_id)

    return run_to_end(listings_stream, on_batch, checkpoint, stop_after_batches)


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    got = VersionedOutput(spark, f"{out_dir}/snapshot").read_latest()
    if got is None:
        return spark.createDataFrame([], "row_id bigint, source string, name string, score string")
    return got.select(*SNAPSHOT_COLUMNS)


def refresh_catalogue_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Run the snapshot stream over the whole listings table and return the last published snapshot."""
    work = fresh_subdir(spark, "catalogue-snapshot")
    snapshot_stream(stream_table(spark, base, "shop_listings"), f"{work}/out", f"{work}/checkpoint")
    return read_snapshot(spark, f"{work}/out")

