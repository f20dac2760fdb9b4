"""Duplicate handling on small hand-made listings."""

from __future__ import annotations

from cuvee.operators.dedupe import first_seen_by_url

SHOPS = "source string, store_name string, base_url string, source_rank int, is_fallback boolean"
LISTINGS = "row_id long, source string, name string, url string"


def test_first_seen_by_url_load_order_and_missing_links(spark):
    # made-up listings for the test: the second-loaded source has the smaller row_id for /x
    shops = spark.createDataFrame([("a", "A", None, 1, False), ("b", "B", None, 2, False)], SHOPS)
    rows = [
        (1, "b", "X from b", "/x"),
        (2, "a", "X from a", "/x"),
        (3, "a", "no link", "#"),
        (4, "b", "null 1", None),
        (5, "a", "null 2", None),
        (6, "a", "case", "/X"),
    ]
    # one link repeated many times, as a hot product would be
    rows += [(100 + i, "b", "hot", "/hot") for i in range(500)]
    listings = spark.createDataFrame(rows, LISTINGS)
    got = {r.url: (r.row_id, r.source) for r in first_seen_by_url(listings, shops).collect()}
    assert got == {"/x": (2, "a"), None: (5, "a"), "/X": (6, "a"), "/hot": (100, "b")}
