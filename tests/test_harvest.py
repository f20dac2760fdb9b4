"""Harvests added from listing pages; the pages are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from html import escape

import pytest

from cuvee.operators import harvest
from cuvee.plans import pages as page_jobs
from cuvee.sources.products import products_of
from cuvee.sources.tables import LISTING_SCHEMA

DAY = dt.datetime(2025, 3, 1)


def tile(items, inner="", attribute=None):
    event = escape(json.dumps({"ecommerce": {"items": items}})) if attribute is None else attribute
    return f'<div class="product js-product"><div class="product-tile" data-select-item-event-object="{event}">{inner}</div></div>'


def test_tiles():
    page = "".join([
        tile([{"item_name": "Rosso", "price": 6.5}], '<a href="/wish">x</a><p class="pdp-link"><a href="/rosso">Rosso</a></p>'),
        tile([{"price": 7}], '<div class="image-container"><img src="" data-src="/i.png"><a href="/b"></a></div>'),
        tile([], '<h3>No item</h3><span class="price">1</span>'),
        tile(None, '<a href="/wish">only another link</a>'),
        tile(None, attribute="{&quot;cut"),
        tile(None, '<a>no target</a><h3> Shown &amp; read </h3><b class="price">€ 3</b>', attribute=""),
        tile(None, "<h3>Without a price</h3>", attribute=""),
        '<div class="product">not a product</div><article><h3>nor this</h3></article>',
    ])
    got = [p[:4] for p in products_of("vinoport", page)]
    assert got == [(1, "Rosso", "6.5", "/rosso"), (2, "N/A", "7", "/b"), (4, "N/A", "N/A", "#"), (6, "Shown & read", "€ 3", "#")]
    assert [p[4] for p in products_of("vinoport", page)][1] == "/i.png"


def test_articles():
    page = """
      <article><a href="/p1"><h3>Other</h3></a><p data-testid="product-title"> Blanc <b>sec</b></p><i class="price-amount">€ 4,50 </i></article>
      <article><div class="title">Plain<br></div><a href="/p2"></article>
      <article><a href="/p3">no name</a></article><h3>outside</h3>"""
    assert [p[:4] for p in products_of("kelderhuis", page)] == [(1, "Blanc sec", "4,50", "/p1"), (2, "Plain", "N/A", "/p2")]
    assert not list(products_of("kelderhuis", None)) and not list(products_of("vinoport", "<article><h3>x</h3></article>"))


@pytest.fixture(scope="module")
def tables(spark):
    def article(name, link):
        return f'<article><h3>{name}</h3><a href="{link}"></a></article>'

    rosso = tile([{"item_name": "Rosso 2019 75cl", "price": 5}], '<p class="pdp-link"><a href="/r"></a></p>')
    pages = [
        (2, "kelderhuis", DAY, article("Later", "/same") + article("Rosso 2019 75cl", "/new")),
        (1, "kelderhuis", DAY, article("First", "/same") + article("No link", "#")),
        (3, "vinoport", DAY, rosso + rosso + tile([{"item_name": "Rosso 2019 75cl", "price": 6}])),
        (4, "vinoport", DAY, ""),
    ]
    shops = [("kelderhuis", "Kelderhuis", "https://k.example", 2, False), ("vinoport", None, "https://v.example", 1, False)]
    old = [(k, 4, DAY, s, None, "Rosso 2019 75cl", "5", "/r", None, "Red", "75cl", score) for k, s, score in [(10, "vinoport", "3.9"), (12, "vinoport", "4.1"), (15, "vinoport", "N/A"), (11, "kelderhuis", None)]]
    return (
        spark.createDataFrame(pages, "page_id long, source string, fetched_at timestamp, html string").repartition(3),
        spark.createDataFrame(shops, "source string, store_name string, base_url string, source_rank int, is_fallback boolean"),
        spark.createDataFrame(old, LISTING_SCHEMA),
    )


def test_harvest_is_added_once(spark, tables, tmp_path):
    pages, shops, listings = tables
    out = str(tmp_path / "added")
    os.makedirs(f"{out}/_staged-of-a-broken-run")
    first = sorted(tuple(r) for r in harvest.append_harvest(pages, shops, listings, out).collect())
    assert [(r[0], r[1], r[3], r[5], r[6], r[7], r[11]) for r in first] == [
        (16, 5, "kelderhuis", "First", "N/A", "https://k.example/same", "N/A"),
        (17, 5, "kelderhuis", "Rosso 2019 75cl", "N/A", "https://k.example/new", "N/A"),
        (18, 5, "vinoport", "Rosso 2019 75cl", "5", "https://v.example/r", "4.1"),
        (19, 5, "vinoport", "Rosso 2019 75cl", "6", "#", "4.1"),
    ]
    again = harvest.append_harvest(pages.repartition(2), shops, listings, out)
    assert sorted(tuple(r) for r in again.collect()) == first
    more = harvest.append_harvest(pages.filter("page_id = 1"), shops, listings, out).collect()
    assert [(r["row_id"], r["harvest_no"]) for r in more] == [(20, 6)]
    assert harvest.append_harvest(pages.filter("page_id = 4"), shops, listings, out).count() == 0
    assert harvest.added_harvests(spark, out).count() == 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_pages(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    rows = page_jobs.append_page_harvest(spark, base, str(tmp_path / "out")).collect()
    assert len({r["row_id"] for r in rows}) == len(rows) > 0 and len({r["harvest_no"] for r in rows}) == 1
    links = [(r["source"], r["url"]) for r in rows if r["source"] != "vinoport"]
    assert len(links) == len(set(links)) and not any(u == "#" for _, u in links)
