"""Row-level listing jobs: ingest with missing-value rules, store fill from the shops table, typed
columns, link absolutising and per-row classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import (
    is_missing,
    nfc,
    parse_price_server,
    parse_score_comma,
    present_or_null,
    squeeze_ws,
    utrim,
)


def shop_columns(shops: DataFrame, *cols: str) -> DataFrame:
    """The shops dimension (one row per source) reduced to `source` and `cols`, marked for broadcast.

    Its size is bounded by the number of sources, not by the data, so broadcasting it is safe.
    """
    return F.broadcast(shops.select("source", *cols))


def with_store_filled(listings: DataFrame, shops: DataFrame, name: str = "store") -> DataFrame:
    """store = the row's store when not null, else the store name of its source."""
    joined = listings.join(shop_columns(shops, "store_name"), "source", "left")
    return joined.withColumn(name, F.coalesce(F.col("store"), F.col("store_name"))).drop("store_name")


def ingest(listings: DataFrame, shops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw listing rows into typed valid rows and quarantined rows without a usable name.

    A text value is missing when it is null or, trimmed, is empty or a missing-value token
    (N/A, NA, n/a, null, None in any case). Prices drop euro signs and read decimal commas; scores read
    decimal commas; 0 stays 0.
    """
    named = F.length(utrim("name")) > 0
    base = listings.join(shop_columns(shops, "store_name"), "source", "left")
    valid = base.filter(named.isNotNull() & named).select(
        "row_id",
        "harvest_no",
        "source",
        F.coalesce(present_or_null("store"), F.col("store_name")).alias("store"),
        nfc(squeeze_ws("name")).alias("name_clean"),
        F.when(~is_missing("price"), parse_price_server("price")).alias("price_num"),
        F.when(~is_missing("score"), parse_score_comma("score")).alias("score_num"),
        present_or_null("type").alias("type_raw"),
        present_or_null("size").alias("size_raw"),
        present_or_null("url").alias("url"),
        present_or_null("image_url").alias("image_url"),
    )
    quarantine = base.filter(named.isNull() | ~named).select(
        *[c for c in listings.columns], F.lit("no_name").alias("reason")
    )
    return valid, quarantine


def ingest_counts(valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Valid and quarantined row counts per source."""
    v = valid.groupBy("source").agg(F.count(F.lit(1)).alias("valid"))
    q = quarantine.groupBy("source").agg(F.count(F.lit(1)).alias("quarantined"))
    return v.join(q, "source", "full").select(
        "source", F.coalesce("valid", F.lit(0)).alias("valid"), F.coalesce("quarantined", F.lit(0)).alias("quarantined")
    )


def usable_score(score: str = "score"):
    """A score is usable when it is not missing; '0' and '0.0' are usable."""
    return ~is_missing(score)


def absolutise_links(listings: DataFrame, shops: DataFrame) -> DataFrame:
    """abs_url = the source's host + url for relative links ('/...'); other urls unchanged."""
    j = listings.join(shop_columns(shops, "base_url"), "source", "left")
    rel = F.col("url").startswith("/") & F.col("base_url").isNotNull()
    return j.select("row_id", F.when(rel, F.concat("base_url", "url")).otherwise(F.col("url")).alias("abs_url"))


def latest_harvest_rows(listings: DataFrame) -> DataFrame:
    """Rows of the table's greatest harvest_no, looked up first so that the scan skips the other harvests."""
    return listings.filter(F.col("harvest_no") == F.lit(listings.agg(F.max("harvest_no")).first()[0]))


def non_fallback(listings: DataFrame, shops: DataFrame) -> DataFrame:
    """Rows of sources that are not fallback stand-ins."""
    keep = shops.filter(~F.col("is_fallback")).select("source", F.col("source_rank").alias("src_rank"))
    return listings.join(F.broadcast(keep), "source")
