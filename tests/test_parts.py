"""Tables in parts, and the jobs that write them; all rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from cuvee.plans import  listings, notes
from cuvee.sources import notes_store
from cuvee.sources.tables import LISTING_SCHEMA

SCHEMA = "source string, n int, tags array<string>"
LISTING_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LISTING_SCHEMA.fields)


def rows_of(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restored_store_is_saved_as_a_store(spark, data_root, tmp_path, folder):
    restored = notes.restore_notes_store(spark, os.path.join(data_root, folder), str(tmp_path / "store"))
    body = spark.read.text(str(tmp_path / "store"), wholetext=True).selectExpr("1L as snapshot_id", "value as body")
    columns = ["name", "pairings", "description"]
    read = notes_store.parse_notes_store(body).select(columns)
    expected = restored.filter("name is not null").selectExpr("name", "coalesce(pairings, array()) as pairings", "coalesce(description, '') as description")
    assert rows_of(read) == rows_of(expected)


def test_an_empty_store_is_saved(spark, tmp_path):
    rows = spark.createDataFrame([], "name string, pairings array<string>, description string")
    notes_store.save_notes_store(rows, str(tmp_path / "store"))
    assert spark.read.text(str(tmp_path / "store"), wholetext=True).first()[0].split() == ["{", "}"]
