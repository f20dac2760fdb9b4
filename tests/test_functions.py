"""Column functions on small hand-written rows, including the awkward cases the catalogue data has."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cuvee.functions import display, names, text


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_type_classifier_priority(spark):
    got = one_col(spark, ["Cabernet Sauvignon", "Prosecco Rosé", "Blanc Sparkling", "AH Huiswijn wit", None], names.wine_type)
    assert got == ["Red", "Rosé", "White", "Other", "Other"]


def test_size_classifier(spark):
    got = one_col(spark, ["6x75cl", "750 ml", "Bag in Box 3L", "125cl", "Minervois 25 cl"], names.bottle_size)
    assert got == ["75cl", "Other", "Box", "25cl", "25cl"]


def test_clean_name_page(spark):
    got = one_col(spark, ["Portico Rosé 75cl", "Minervois 25 cl", "Glühwein 0% alc. 75cl"], names.clean_name_page)
    assert got == ["Portico Rosé", "Minervois 25 cl", "Glühwein ."]


def test_clean_name_api(spark):
    got = one_col(spark, ["Vin 3 L", "Amicone Rouge 1.5 L", "X 6x75cl"], names.clean_name_api)
    assert got == ["Vin", "Amicone Rouge 1.", "X 6x75cl"]


def test_vintage_year(spark):
    got = one_col(spark, ["Rioja 2015 75cl", "X12015", "Cuvée 1999 2001", "no year", None], names.vintage_year)
    assert got == ["2015", None, "1999", None, None]


def test_price_server(spark):
    got = one_col(spark, ["€ 6,99", "Free", "1.299,00", "€6.99 ", " n/a", None, "6.99"], text.parse_price_server)
    assert got == [6.99, None, None, 6.99, None, None, 6.99]


def test_price_client(spark):
    got = one_col(spark, ["6.99 €", "€6", "6,99", "  7.5x", ""], text.parse_price_client)
    assert got == [6.99, None, 6.0, 7.5, None]


def test_score_comma(spark):
    got = one_col(spark, ["3,8", "3.80", "4", "0", "N/A", "", None], text.parse_score_comma)
    assert got == [3.8, 3.8, 4.0, 0.0, None, None, None]


def test_missing_tokens(spark):
    got = one_col(spark, ["N/A", " n/a", "NA", "", "null", "None", "0", "x"], text.is_missing)
    assert got == [True, True, True, True, True, True, False, False]


def test_display_labels(spark):
    df = spark.createDataFrame([("6.99", 3), (None, 0), ("0", None)], "price string, personal int")
    rows = df.select(
        display.price_label("price").alias("p"), display.personal_label("personal").alias("l"), display.star_bar("personal").alias("s")
    ).collect()
    assert rows[0].s == "★★★☆☆"
    assert rows[1].s == "☆☆☆☆☆"
    assert rows[0].p == "€6.99"
    assert rows[0].l == "3/5" and rows[1].l == "Not rated"


def test_style_key(spark):
    got = one_col(spark, ["Cellar  Team", "Kelderhuis"], display.style_key)
    assert got == ["cellar-team", "kelderhuis"]


def test_pairing_symbols_unknown_tag_is_empty(spark):
    df = spark.createDataFrame([(["Fish", "Cheese"],)], "p array<string>")
    got = df.select(display.pairing_symbols("p")).first()[0]
    assert len(got) == 2 and got[1] == ""


def test_utrim_removes_unicode_space_only_at_the_ends(spark):
    values = ["  Vin  rouge　\t", " x y ", "", None, "  ", "​z"]
    got = one_col(spark, values, text.utrim)
    assert got == ["Vin  rouge", "x y", "", None, "", "​z"]
