"""Table access and parameter defaults shared by the job entry functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.sources.tables import read_listings, read_shops, read_table


class Tables:
    """The catalogue tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def listings(self) -> DataFrame:
        return read_listings(self.spark, self.base)

    def shops(self) -> DataFrame:
        return read_shops(self.spark, self.base)

    def returns(self) -> DataFrame:
        return read_table(self.spark, self.base, "worklist_returns")

    def note_events(self) -> DataFrame:
        return read_table(self.spark, self.base, "note_events")

    def snapshots(self) -> DataFrame:
        return read_table(self.spark, self.base, "pairing_snapshots")

    def searches(self) -> DataFrame:
        return read_table(self.spark, self.base, "search_results")

    def rated_wines(self) -> DataFrame:
        return read_table(self.spark, self.base, "rated_wines")

    def pages(self) -> DataFrame:
        return read_table(self.spark, self.base, "listing_pages")


def newest_harvest(t: Tables) -> int:
    """The greatest harvest_no (answered from Parquet statistics where possible)."""
    v = t.listings().agg(F.max("harvest_no")).first()[0]
    return int(v) if v is not None else 0


def default_device(t: Tables) -> int:
    """The smallest device id that has events."""
    v = t.note_events().agg(F.min("device_id")).first()[0]
    return int(v) if v is not None else 0


def default_store(t: Tables) -> str:
    """The store name of the first-loaded source that has one."""
    row = t.shops().filter(F.col("store_name").isNotNull()).orderBy("source_rank").select("store_name").first()
    return row[0] if row else "all"


def default_name(t: Tables) -> str:
    """The name of the first listing line that has a name."""
    row = t.listings().filter(F.col("name").isNotNull()).orderBy("row_id").select("name").first()
    return row[0] if row else ""
