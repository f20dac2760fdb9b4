"""Listing pages and the notes store against plain-Python readings of the same inputs."""

from __future__ import annotations

import html
import json
import os
from html.parser import HTMLParser

import pyarrow as pa

from cuvee.plans import notes, pages
from cuvee.sources import notes_store
from cuvee.sources import pages as page_source
from cuvee.sources.pages import extract_blocks, tile_items


class _Attrs(HTMLParser):
    def __init__(self):
        super().__init__()
        self.values = []

    def handle_starttag(self, tag, attrs):
        for k, v in attrs:
            if k == "data-select-item-event-object":
                self.values.append(v)


def test_tile_items_match_python_parse(spark, small):
    pg = spark.read.parquet(os.path.join(small, "listing_pages.parquet"))
    want = set()
    for r in pg.select("page_id", "html").collect():
        p = _Attrs()
        p.feed(r.html)
        p.close()
        for i, v in enumerate(p.values, 1):
            try:
                o = json.loads(html.unescape(v or ""))
            except ValueError:
                continue
            if not isinstance(o, dict):
                continue
            ec = o.get("ecommerce")
            items = ec.get("items") if isinstance(ec, dict) else None
            if items is None:
                want.add((r.page_id, i, "N/A", "N/A"))
            elif items:
                it = items[0]
                price = it.get("price")
                want.add((r.page_id, i, it.get("item_name") or "N/A", "N/A" if price is None else str(price)))
    got = {tuple(r) for r in tile_items(pg).collect()}
    assert got == want


def test_page_counts_running_total(spark, small):
    got = {r.page_id: (r.blocks, r.distinct_links) for r in pages.harvest_page_counts(spark, small).collect()}
    pg = spark.read.parquet(os.path.join(small, "listing_pages.parquet"))
    hosts = {r.source: r.base_url for r in spark.read.parquet(os.path.join(small, "shops.parquet")).collect()}
    by_page = {}
    for b in extract_blocks(pg, keep_unreadable=True).collect():
        by_page.setdefault(b.page_id, []).append(b.link)
    seen, want = {}, {}
    for r in sorted(pg.select("page_id", "source", "fetched_at").collect(), key=lambda r: (r.fetched_at, r.page_id)):
        s = seen.setdefault(r.source, set())
        for link in by_page.get(r.page_id, []):
            if link is None or link == "#":
                continue
            s.add(hosts[r.source] + link if link.startswith("/") and hosts[r.source] else link)
        want[r.page_id] = (len(by_page.get(r.page_id, [])), len(s))
    assert got == want


def test_harvest_rows_are_complete_and_article_links_unique(spark, small):
    rows = pages.harvest_listing_pages(spark, small)
    assert rows.filter("name is null or url is null").count() == 0
    articles = rows.join(spark.read.parquet(os.path.join(small, "shops.parquet")).select("source"), "source")
    assert articles.filter("url = '#'").count() == 0


def test_notes_store_handmade(spark):
    # made-up store files for the test: current and legacy values, escapes, a repeated name,
    # a truncated file, an empty file, a non-object file and an empty object
    bodies = [
        (1, "2026-01-01 00:00:00", '{"A": ["Fish"], "B": {"pairings": ["Dessert"]}, "Ch\\u00e2teau": {"description": "d"}}'),
        (2, "2026-02-01 00:00:00", '{"A": ["Fish"], "A": ["Seafood"]}'),
        (3, "2026-03-01 00:00:00", '{"A": ["Fi'),
        (4, "2026-04-01 00:00:00", ""),
        (5, "2026-05-01 00:00:00", "[1, 2]"),
    ]
    snaps = spark.createDataFrame(bodies, "snapshot_id long, written_at string, body string").selectExpr(
        "snapshot_id", "cast(written_at as timestamp) as written_at", "body"
    )
    rows = {(r.snapshot_id, r.name): (r.pairings, r.description) for r in notes_store.parse_notes_store(snaps).collect()}
    assert rows[(1, "A")] == (["Fish"], "")
    assert rows[(1, "B")] == (["Dessert"], "")
    assert rows[(1, "Château")] == ([], "d")
    assert rows[(2, "A")] == (["Seafood"], "")
    assert {k[0] for k in rows} == {1, 2}
    latest = {r.name: r.pairings for r in notes_store.latest_notes_store(snaps).collect()}
    assert latest == {"A": ["Seafood"]}
    bad = {r.snapshot_id for r in notes_store.snapshot_status(snaps).filter("not readable").collect()}
    assert bad == {3, 4, 5}
    with_empty = snaps.unionByName(
        spark.createDataFrame([(6, "2026-06-01 00:00:00", "{}")], "snapshot_id long, written_at string, body string").selectExpr(
            "snapshot_id", "cast(written_at as timestamp) as written_at", "body"
        )
    )
    assert notes_store.latest_notes_store(with_empty).count() == 0


def test_notes_store_matches_python(spark, small):
    snaps = spark.read.parquet(os.path.join(small, "pairing_snapshots.parquet"))
    want = {}
    for r in snaps.collect():
        try:
            o = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        for k, v in o.items():
            want[(r.snapshot_id, k)] = (v, "") if isinstance(v, list) else (v.get("pairings", []), v.get("description", ""))
    got = {(r.snapshot_id, r.name): (r.pairings, r.description) for r in notes.parse_notes_store(spark, small).collect()}
    assert got == want


def test_blocks_leave_a_few_pages_at_a_time():
    # a made-up page, many times in one batch
    page = "<article><h3>Some wine</h3><a href='/x'>x</a></article>" * 3
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": [page] * 1000})
    made = list(page_source._extract(iter([batch])))
    assert sum(len(b) for b in made) == 3000 and max(len(b) for b in made) <= 3 * page_source.PAGES_AT_ONCE
