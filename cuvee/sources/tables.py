"""Readers of the catalogue tables stored as Parquet, one file or folder per table under a base folder.

Listing text columns are read with an explicit all-text schema: every value stays exactly as the shop
wrote it, and typed columns are derived later with explicit parsing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LISTING_TEXT_COLUMNS = ["store", "name", "price", "url", "image_url", "type", "size", "score"]
LISTING_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("harvest_no", T.IntegerType()),
        T.StructField("harvested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LISTING_TEXT_COLUMNS]
)
# Columns that define "the same row" for whole-row duplicate checks: all but the line identity.
LISTING_CONTENT_COLUMNS = [f.name for f in LISTING_SCHEMA.fields if f.name != "row_id"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_listings(spark: SparkSession, base: str) -> DataFrame:
    """shop_listings with the explicit schema: identity, harvest, source, then text columns."""
    raw = read_table(spark, base, "shop_listings")
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])


def read_shops(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shops")
