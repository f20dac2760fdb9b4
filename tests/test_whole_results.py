"""Cases in which rows or values were once lost: each test uses small rows made up for it."""

from __future__ import annotations

from pyspark.sql import functions as F

from cuvee.functions.display import pairing_flags
from cuvee.operators.ordering import with_position
from cuvee.operators.serving import type_filter
from cuvee.sources.pages import _block_parser, tile_items


def test_positions_are_whole_with_other_columns_and_small_partitions(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "20k")
        df = spark.range(20000).select("id", F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), 50).alias("rest"))
        got = with_position(df, [F.col("key")]).agg(F.count("*"), F.countDistinct("pos"), F.min("pos"), F.max("pos")).first()
        assert tuple(got) == (20000, 20000, 1, 20000)
    finally:
        spark.conf.set(size, before)


def test_only_all_keeps_every_type(spark):
    df = spark.createDataFrame([("Red",), ("",)], "type string")
    assert type_filter(df, "all").count() == 2 and type_filter(df, "").count() == 1


def test_flags_are_false_beside_a_missing_tag(spark):
    df = spark.createDataFrame([(["Cheese", None],)], "pairings array<string>")
    assert set(df.select(pairing_flags("pairings").alias("f")).first()["f"]) == {False}


def test_text_prices_stay_as_written(spark):
    tile = '<div data-select-item-event-object="{&quot;ecommerce&quot;:{&quot;items&quot;:[{&quot;item_name&quot;:&quot;A&quot;,&quot;price&quot;:%s}]}}">'
    pages = spark.createDataFrame([(1, tile % "&quot;6.90&quot;"), (2, tile % "6.90")], "page_id long, html string")
    assert {r["page_id"]: r["price"] for r in tile_items(pages).collect()} == {1: "6.90", 2: "6.9"}


def test_blocks_with_void_and_open_elements_are_all_found():
    parser = _block_parser()()
    parser.feed("<article><picture><source srcset=x><img src=a></picture><h3>One</h3></article><article><p>open<h3>Two</h3></article><article><h3>Three</h3></article>")
    assert [b["t_h3"] for b in parser.blocks] == ["One", "Two", "Three"]
