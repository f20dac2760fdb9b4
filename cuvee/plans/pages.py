"""Jobs over raw listing pages: product rows ready for the listings table, per-page block counts with a
running total of distinct links, and the first item of every tile's embedded event JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuvee.functions.names import bottle_size, wine_type
from cuvee.operators import harvest
from cuvee.operators.listings import shop_columns
from cuvee.plans.common import Tables
from cuvee.session import fresh_subdir
from cuvee.sources.pages import clean_price_text, extract_blocks, tile_items

# Order in which a source's pages were harvested: fetch time, then page identity, then block position.
PAGE_ORDER = ("fetched_at", "page_id")


def _absolute(link: F.Column, base_url: F.Column) -> F.Column:
    return F.when(link.startswith("/") & base_url.isNotNull(), F.concat(base_url, link)).otherwise(link)


def page_products(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Product rows of every page with absolute links, classified type and size, and 'N/A' score.

    Article blocks follow the article harvest: a missing link ('#') drops the product, and a link already
    seen earlier in the source's harvest order drops the later copy. Tile blocks keep every product.
    The dedupe is a grouped minimum over (source, link), so a link repeated on thousands of pages is
    combined map-side before the shuffle instead of landing whole in one task.
    """
    meta = pages.select("page_id", "source", "fetched_at")
    blocks = extract_blocks(pages).join(meta, "page_id")
    rows = blocks.join(shop_columns(shops, "store_name", "base_url"), "source", "left").select(
        "source",
        "page_id",
        "block_no",
        "layout",
        F.col("fetched_at").alias("harvested_at"),
        "store_name",
        "name",
        F.coalesce(clean_price_text(F.col("price")), F.lit("N/A")).alias("price"),
        _absolute(F.coalesce(F.col("link"), F.lit("#")), F.col("base_url")).alias("url"),
        "image_url",
    )
    tiles = rows.filter(F.col("layout") == "tile")
    articles = rows.filter((F.col("layout") == "article") & (F.col("url") != "#"))
    order = F.struct("harvested_at", "page_id", "block_no")
    payload = [c for c in rows.columns if c not in ("source", "url", "harvested_at", "page_id", "block_no")]
    first = articles.groupBy("source", "url").agg(F.min(F.struct(order.alias("o"), *payload)).alias("f"))
    firsts = first.select(
        "source",
        "url",
        F.col("f.o.harvested_at").alias("harvested_at"),
        F.col("f.o.page_id").alias("page_id"),
        F.col("f.o.block_no").alias("block_no"),
        *[F.col(f"f.{c}").alias(c) for c in payload],
    )
    both = tiles.unionByName(firsts)
    return both.select(
        "source",
        "page_id",
        "block_no",
        "harvested_at",
        F.col("store_name").alias("store"),
        "name",
        "price",
        "url",
        "image_url",
        wine_type(F.col("name")).alias("type"),
        bottle_size(F.col("name")).alias("size"),
        F.lit("N/A").alias("score"),
    )


def harvest_listing_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return page_products(t.pages(), t.shops())


def page_counts(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """Per page: blocks found (readable or not), links first seen on it, and the running total of
    distinct links over the source's harvest order.

    Each (source, link) is assigned to the page where it is first seen (a grouped minimum), pages count
    their first-seen links, and a running sum over the source's pages adds them up, so no set of links
    is ever collected.
    """
    meta = pages.select("page_id", "source", "category", "page_no", "fetched_at")
    # One pass over the parsed blocks: per page its block count and its set of links (a page holds a
    # few dozen blocks, so the set is small).
    link = F.when(F.col("link").isNotNull() & (F.col("link") != "#"), F.col("link"))
    found = extract_blocks(pages, keep_unreadable=True).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("blocks"), F.collect_set(link).alias("links")
    )
    per_page_links = found.join(meta, "page_id").join(shop_columns(shops, "base_url"), "source", "left")
    links = per_page_links.select("source", "page_id", "fetched_at", "base_url", F.explode("links").alias("link"))
    links = links.select("source", "page_id", "fetched_at", _absolute(F.col("link"), F.col("base_url")).alias("url"))
    first = links.groupBy("source", "url").agg(F.min(F.struct(*PAGE_ORDER)).alias("f"))
    new = first.groupBy(F.col("f.page_id").alias("page_id")).agg(F.count(F.lit(1)).alias("new_links"))
    per_page = (
        meta.join(found.select("page_id", "blocks"), "page_id", "left")
        .join(new, "page_id", "left")
        .select(
            "source",
            "page_id",
            "category",
            "page_no",
            "fetched_at",
            F.coalesce("blocks", F.lit(0)).alias("blocks"),
            F.coalesce("new_links", F.lit(0)).alias("new_links"),
        )
    )
    # Running total as a two-level prefix sum, so no task holds all pages of a source: within each
    # (source, fetch day) a window sums the day's pages, and an offset adds all earlier days (the offsets
    # table has one row per source and day).
    per_page = per_page.withColumn("_day", F.date_trunc("day", "fetched_at"))
    days = per_page.groupBy("source", "_day").agg(F.sum("new_links").alias("_t"))
    earlier = Window.partitionBy("source").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("source", "_day", F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("source", "_day").orderBy(*PAGE_ORDER)
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_page.join(offsets, ["source", "_day"]).withColumn(
        "distinct_links", F.col("_off") + F.sum("new_links").over(within)
    )
    return running.drop("_day", "_off")


def harvest_page_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return page_counts(t.pages(), t.shops())


def json_item_from_tile(spark: SparkSession, base: str) -> DataFrame:
    return tile_items(Tables(spark, base).pages())


def append_page_harvest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Adds the products on all listing pages as a new harvest to the listings and returns its rows.

    Added harvests lie in <out>, a table with all columns of the listings and a folder for each harvest; run again with the
    same pages and out, the job adds nothing. Without out, a new folder under the shared folder is used.
    """
    t = Tables(spark, base)
    rows = harvest.append_harvest(t.pages(), t.shops(), t.listings(), out or fresh_subdir(spark, "added-harvests"))
    return rows.select("row_id", "harvest_no", "source", "name", "price", "url", "type", "size", "score")
