"""Publishing: union of sources, fallback sources, the published catalogue with its null fill, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import is_missing, parse_price_server, parse_score_comma
from cuvee.operators.listings import latest_harvest_rows, non_fallback, with_store_filled

PUBLISHED_COLUMNS = ["row_id", "name", "price_num", "url", "image_url", "type", "size", "score_num", "store"]


def union_sources(listings: DataFrame, shops: DataFrame, harvest_no: int) -> DataFrame:
    """Bag union of the non-fallback sources' rows of one harvest, store filled from the source."""
    rows = non_fallback(listings.filter(F.col("harvest_no") == harvest_no), shops)
    return with_store_filled(rows, shops).select("row_id", "source", "store", "src_rank", "name")


def current_catalogue(listings: DataFrame, shops: DataFrame) -> DataFrame:
    """The newest harvest's rows of the non-fallback sources, store filled, before the publishing fill.

    Adds price_num and score_num (see `with_numbers`).
    """
    return with_numbers(with_store_filled(non_fallback(latest_harvest_rows(listings), shops), shops))


def with_numbers(rows: DataFrame) -> DataFrame:
    """Adds price_num and score_num, the published numeric readings (null when unreadable)."""
    return rows.withColumn("price_num", F.when(~is_missing("price"), parse_price_server("price"))).withColumn(
        "score_num", F.when(~is_missing("score"), parse_score_comma("score"))
    )


def publish_fill(catalogue: DataFrame) -> DataFrame:
    """Publishing null fill: unknown price and score become 0, every null text becomes ''."""
    filled = {
        "price_num": F.coalesce("price_num", F.lit(0.0)),
        "score_num": F.coalesce("score_num", F.lit(0.0)),
    }
    return catalogue.select(
        [
            (filled[c] if c in filled else F.col(c) if c == "row_id" else F.coalesce(F.col(c), F.lit(""))).alias(c)
            for c in PUBLISHED_COLUMNS
        ]
    )


def store_counts(catalogue: DataFrame) -> DataFrame:
    """Row count per store plus a total row with store null (one rollup)."""
    return catalogue.rollup("store").agg(F.count(F.lit(1)).alias("rows"))


def source_fallback(listings: DataFrame, shops: DataFrame) -> DataFrame:
    """Use a fallback source's rows of a harvest only when its primary source has no rows in it.

    The primary of a fallback is the non-fallback source with the same store name or, for a primary
    without a store name, the one with the same host. Decisions are made on per-(harvest, source)
    counts, so the listing rows are only filtered by a small join.
    """
    fb = shops.filter(F.col("is_fallback")).select(
        F.col("source").alias("fb_source"), F.col("store_name").alias("fb_store"), F.col("base_url").alias("fb_url")
    )
    prim = shops.filter(~F.col("is_fallback")).select(
        F.col("source").alias("p_source"), F.col("store_name").alias("p_store"), F.col("base_url").alias("p_url")
    )
    pairs = fb.join(
        prim,
        (F.col("p_store") == F.col("fb_store")) | (F.col("p_store").isNull() & (F.col("p_url") == F.col("fb_url"))),
        "left",
    )
    counts = listings.groupBy("harvest_no", "source").agg(F.count(F.lit(1)).alias("n"))
    # (harvest, fallback) pairs whose primary has rows in that harvest; `pairs` comes from the shops
    # dimension, so it is a handful of rows
    primary_present = (
        counts.join(F.broadcast(pairs), F.col("source") == F.col("p_source"))
        .select("harvest_no", F.col("fb_source").alias("source"))
        .distinct()
    )
    fallback_harvests = counts.join(F.broadcast(fb.select(F.col("fb_source").alias("source"))), "source")
    used = fallback_harvests.join(primary_present, ["harvest_no", "source"], "left_anti").select(
        "harvest_no", "source", F.lit(True).alias("_use")
    )
    fallback_sources = F.broadcast(shops.select("source", "is_fallback"))
    # at most one row per harvest and fallback source
    tagged = listings.join(fallback_sources, "source", "left").join(F.broadcast(used), ["harvest_no", "source"], "left")
    keep = ~F.coalesce(F.col("is_fallback"), F.lit(False)) | F.coalesce(F.col("_use"), F.lit(False))
    return tagged.filter(keep).select("row_id", "harvest_no", "source", "name")
