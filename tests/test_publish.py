"""Publishing rules on small hand-made listings."""

from __future__ import annotations

from cuvee.operators.publish import source_fallback

SHOPS = "source string, store_name string, base_url string, source_rank int, is_fallback boolean"
LISTINGS = "row_id long, harvest_no int, source string, name string"


def test_fallback_used_only_when_primary_is_empty(spark):
    # made-up shops: 'shop' has no store name, its stand-in 'stand_in' shares its host
    shops = spark.createDataFrame(
        [
            ("shop", None, "https://shop.example", 1, False),
            ("other", "Other", "https://other.example", 2, False),
            ("stand_in", "Shop", "https://shop.example", 3, True),
        ],
        SHOPS,
    )
    listings = spark.createDataFrame(
        [
            (1, 1, "shop", "A"),
            (2, 1, "stand_in", "B"),  # harvest 1: primary has rows, so the stand-in is dropped
            (3, 2, "other", "C"),
            (4, 2, "stand_in", "D"),  # harvest 2: primary has none, so the stand-in is used
            (5, 2, "stand_in", "E"),
        ],
        LISTINGS,
    )
    got = sorted(r.row_id for r in source_fallback(listings, shops).collect())
    assert got == [1, 3, 4, 5]
