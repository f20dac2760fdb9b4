"""Incremental first-seen product links over the listing stream.

Each micro-batch keeps, per link, its smallest row_id in the batch (a grouped minimum, combined map-side),
drops links already emitted by earlier batches (an anti join against the published output) and
publishes the rest as the batch's own version. The output lies in buckets of links, and a batch reads only the
buckets of its own links. The output is the union of all published versions: every
link exactly once, at its first row. A replayed batch finds its version published and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.session import computed, fresh_subdir
from cuvee.streaming.common import VersionedOutput, run_to_end, stream_table


#: The links seen so far are kept in so many buckets.
BUCKETS = 64
SEEN_SCHEMA = "url string, row_id bigint, name string, bucket int, v int"


def first_links(batch: DataFrame) -> DataFrame:
    """Per link (not null, '' or '#'): url, its smallest row_id and that row's name."""
    ok = batch.filter(F.col("url").isNotNull() & ~F.col("url").isin("", "#"))
    first = ok.groupBy("url").agg(F.min(F.struct("row_id", "name")).alias("f"))
    return first.select("url", F.col("f.row_id").alias("row_id"), F.col("f.name").alias("name"))


def first_seen_stream(listings_stream: DataFrame, out_dir: str, checkpoint: str, stop_after_batches=None):
    spark = listings_stream.sparkSession
    out = VersionedOutput(spark, out_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if out.is_committed(batch_id):
            return
        new = computed(first_links(batch).withColumn("bucket", F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int")))
        touched = [r["bucket"] for r in new.select("bucket").distinct().collect()]
        seen = out.read_all(below=batch_id, schema=SEEN_SCHEMA)
        if seen is not None:
            new = new.join(seen.filter(F.col("bucket").isin(*touched)).select("url"), "url", "left_anti")
        out.write(new.hint("rebalance", "bucket"), batch_id, partition_by=["bucket"])

    return run_to_end(listings_stream, on_batch, checkpoint, stop_after_batches)


def read_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    got = VersionedOutput(spark, out_dir).read_all(schema=SEEN_SCHEMA)
    if got is None:
        return spark.createDataFrame([], "url string, row_id bigint, name string")
    return got.select("url", "row_id", "name")


def stream_first_seen_url(spark: SparkSession, base: str) -> DataFrame:
    """Run the first-seen link stream over the whole listings table and return its output."""
    work = fresh_subdir(spark, "first-seen-url")
    first_seen_stream(stream_table(spark, base, "shop_listings"), f"{work}/out", f"{work}/checkpoint")
    return read_first_seen(spark, f"{work}/out")
