"""CSV exports and price periods on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from cuvee.operators.prices import price_periods
from cuvee.plans.exports import NO_IMAGE, serving_catalogue
from cuvee.sources.csv_exports import export_rows, load_report, parsed_files

OLD, NEW = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
FILES = "file_id long, source string, exported_at timestamp, body string"


def test_csv_files_load_or_say_why_not(spark):
    bodies = [
        '﻿name,price,url\r\n"A, ""b""\nc", 5 ,/p\r\n\r\nsay "hi",\r\n',
        None, "", "Name,price\nx,1\n", "name\nx,1\n", 'name\n"open\n', "price,name,name\n1,first,second\n",
    ]
    parsed = parsed_files(spark.createDataFrame([(k, "s", NEW, b) for k, b in enumerate(bodies)], FILES))
    got = [(r["file_id"], r["record_no"], r["name"], r["price"], r["url"]) for r in export_rows(parsed).orderBy("file_id", "record_no").collect()]
    assert got == [(0, 1, 'A, "b"\nc', " 5 ", "/p"), (0, 2, 'say "hi"', None, None), (6, 1, "first", "1", None)]
    report = {r["file_id"]: (r["rows"], r["problem"] is None) for r in load_report(parsed).collect()}
    assert report == {0: (2, True), 6: (1, True)} | {k: (0, False) for k in range(1, 6)}


def test_served_catalogue_takes_the_newest_exports(spark):
    rows = [
        (1, "vinoport", OLD, "name,url\nold,/old\n"),
        (2, "vinoport", NEW, "name,url,price,store\nred,/a,n/a,Else\nno link,#,1,\n,,2,\n"),
        (3, "kelderhuis", NEW, "name,url,price\nlater,/a,3\nwhite,/b, 4\n"),
        (4, "kelderhuis", NEW, "name,price\nwithout links,3\n"),
        (5, "other", NEW, "name,url\nx,/x\n"),
    ]
    got = {r["url"]: r.asDict() for r in serving_catalogue(spark.createDataFrame(rows, FILES)).collect()}
    assert {u: (r["name"], r["price"], r["store"]) for u, r in got.items()} == {
        "/a": ("red", "N/A", "Vinoport"), None: (None, "2", "Vinoport"), "/b": ("white", " 4", "Kelderhuis"),
    }
    assert (got["/a"]["type"], got["/a"]["image_url"]) == ("Other", NO_IMAGE)


def test_price_periods(spark):
    shops = spark.createDataFrame([("s", "https://s.example")], "source string, base_url string")
    rows = [(1, 1, "5"), (2, 1, "€ 6,00"), (3, 3, "6.0"), (9, 4, "n/a"), (5, 5, "7"), (4, 7, "6")]
    listings = spark.createDataFrame([(i, h, "s", "/p", p) for i, h, p in rows] + [(20, 1, "s", "#", "1"), (21, 1, "s", None, "1")], "row_id long, harvest_no int, source string, url string, price string")
    got = sorted(tuple(r) for r in price_periods(listings, shops).collect())
    link = "https://s.example/p"
    assert got == [("s", link, 1, 3, 6.0, None), ("s", link, 5, 5, 7.0, 6.0), ("s", link, 7, 7, 6.0, 7.0)]
