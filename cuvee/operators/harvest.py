"""A harvest of listing pages added to the listings: known scores carried forward, ids above all others, committed as a whole.

Added harvests lie in a table of their own, a folder for each harvest_no. A harvest is written beside them and then moved to
its place in one step, so that a run that breaks leaves nothing behind that readers see. The harvest keeps the digest of its
pages: the same pages are added only once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions.names import bottle_size, wine_type
from cuvee.operators.carry import last_usable_scores
from cuvee.operators.listings import shop_columns
from cuvee.operators.ordering import with_position
from cuvee.sources.files import move_new
from cuvee.sources.products import NO_LINK, TILE_SOURCE, UNKNOWN, page_products
from cuvee.sources.tables import LISTING_SCHEMA
from cuvee.streaming.common import path_exists


def harvest_products(pages: DataFrame, shops: DataFrame) -> DataFrame:
    """The products of all pages with absolute links, each once: page_id, place, source, store, name, price, url, image_url.

    In tiles, products with the same name, price and link are one. In articles those with the same link are, and those
    without a link are left out. The first by page_id and place stays.
    """
    rows = page_products(pages).join(shop_columns(shops, "store_name", "base_url"), "source", "left")
    relative = F.col("link").startswith("/") & F.col("base_url").isNotNull()
    rows = rows.withColumn("url", F.when(relative, F.concat("base_url", "link")).otherwise(F.col("link")))
    tile = F.col("source") == TILE_SOURCE
    rows = rows.filter(tile | (F.col("url") != NO_LINK))
    alike = [F.when(tile, F.col(c)).alias(f"same_{c}") for c in ("name", "price")]
    first = F.min(F.struct("page_id", "place", F.col("store_name").alias("store"), "name", "price", "image_url"))
    return rows.groupBy("source", "url", *alike).agg(first.alias("first")).select("source", "url", "first.*")


def pages_digest(pages: DataFrame) -> str:
    """The same text for the same pages in any order."""
    total = pages.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(pages.columns)).cast("decimal(38,0)"))).first()
    return f"{total[0]}-{total[1] or 0}"


def new_harvest(pages: DataFrame, shops: DataFrame, listings: DataFrame, harvest_no: int, last_id: int) -> DataFrame:
    """The pages' products as rows of the listings table, with row ids above last_id and the scores that listings has."""
    scores = last_usable_scores(listings, ("source", "name")).withColumn("name", F.coalesce("name", F.lit("")))
    rows = harvest_products(pages, shops).join(scores, ["source", "name"], "left")
    rows = rows.join(pages.select("page_id", F.col("fetched_at").alias("harvested_at")), "page_id")
    made: dict[str, Column] = {
        "row_id": F.col("pos") + last_id,
        "harvest_no": F.lit(harvest_no),
        "type": wine_type(F.col("name")),
        "size": bottle_size(F.col("name")),
        "score": F.coalesce("carried", F.lit(UNKNOWN)),
    }
    rows = with_position(rows, [F.col(c) for c in ("page_id", "place", "source", "url")])
    return rows.select([made.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in LISTING_SCHEMA.fields])


def added_harvests(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of all harvests added to a folder, with the digest of their pages."""
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields] + ["pages string"])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*LISTING_SCHEMA.names, "pages")


def append_harvest(pages: DataFrame, shops: DataFrame, listings: DataFrame, folder: str) -> DataFrame:
    """Adds the pages as one harvest to the folder and returns its rows; pages that were added before are not added again.

    listings: the rows that the added harvests continue. If another run takes the same harvest_no meanwhile, the harvest is
    numbered anew. Pages without a product add nothing.
    """
    spark, digest = pages.sparkSession, pages_digest(pages)
    while True:
        added = added_harvests(spark, folder)
        mine = added.filter(F.col("pages") == digest).drop("pages")
        if not mine.isEmpty():
            return mine
        known = listings.unionByName(added.drop("pages"))
        top = known.agg(F.max("harvest_no"), F.max("row_id")).first()
        number = (top[0] or 0) + 1
        staged = f"{folder.rstrip('/')}/_staged-{uuid.uuid4().hex}"  # readers skip names that begin so
        rows = new_harvest(pages, shops, known, number, top[1] or 0)
        rows.drop("harvest_no").withColumn("pages", F.lit(digest)).write.parquet(staged)
        if spark.read.parquet(staged).isEmpty():
            return mine
        move_new(spark, staged, f"{folder.rstrip('/')}/harvest_no={number}")
