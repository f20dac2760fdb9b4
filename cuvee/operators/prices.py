"""Price history of each product over its harvests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.text import parse_price_server
from cuvee.operators.listings import shop_columns


def price_periods(listings: DataFrame, shops: DataFrame) -> DataFrame:
    """source, url, from_harvest, to_harvest, price, previous_price: one row per period of unchanged price.

    A product is a source and a full link; rows without a link or a readable price are left out. Of several rows in a
    harvest, the last one (by row_id) gives the price. Harvests without the product don't end a period.
    """
    relative = F.col("url").startswith("/") & F.col("base_url").isNotNull()
    rows = listings.filter("url not in ('', '#')").join(shop_columns(shops, "base_url"), "source", "left").select(
        "source", F.when(relative, F.concat("base_url", "url")).otherwise(F.col("url")).alias("url"),
        "harvest_no", "row_id", parse_price_server("price").alias("price"),
    )
    # reduces a product that holds many rows before the shuffle; at most one row per harvest remains
    prices = rows.filter("price is not null").groupBy("source", "url", "harvest_no").agg(F.max_by("price", "row_id").alias("price"))
    in_order = Window.partitionBy("source", "url").orderBy("harvest_no")
    prices = prices.withColumn("before", F.lag("price").over(in_order))
    prices = prices.withColumn("starts", F.col("before").isNull() | (F.col("before") != F.col("price")))
    prices = prices.withColumn("period", F.sum(F.col("starts").cast("int")).over(in_order))
    return prices.groupBy("source", "url", "period").agg(
        F.min("harvest_no").alias("from_harvest"),
        F.max("harvest_no").alias("to_harvest"),
        F.min("price").alias("price"),
        F.max(F.when(F.col("starts"), F.col("before"))).alias("previous_price"),
    ).drop("period")
