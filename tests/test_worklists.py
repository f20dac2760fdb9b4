"""Worklist files written and read back; the rows are made up for the tests."""

from __future__ import annotations

import csv
import io
import os

import pytest

from cuvee.plans import quality
from cuvee.sources import csv_exports, worklists

ODD_TEXTS = ["plain", " spaced  ", 'a "quoted" word', '"', "one,two", "line\nbreak", "both\r\nends", "only\rreturn", "", None, "N/A", "é\u00a0🍷", "\t", "x" * 5000]


def test_text_survives_a_round_trip(spark, tmp_path):
    n = len(ODD_TEXTS)
    rows = [(n - k, t, ODD_TEXTS[k - 1], t, ODD_TEXTS[k - 2], t, "", t, t) for k, t in enumerate(ODD_TEXTS)]
    df = spark.createDataFrame(rows, "row_id long, name string, type string, store string, price string, current string, corrected string, score string, url string")
    for kind in worklists.COLUMNS:
        worklists.write_worklist(df.repartition(3), kind, str(tmp_path / kind))
        assert len([f for f in os.listdir(tmp_path / kind) if f.endswith(".txt")]) == 1
        assert worklists.correction_rows(worklists.parsed_worklists(worklists.read_back(spark, {kind: str(tmp_path / kind)}))).count() == n
    back = worklists.read_back(spark, {kind: str(tmp_path / kind) for kind in worklists.COLUMNS})
    assert {r["worklist"]: r["body"].split("\n")[0].split(",") for r in back.collect()} == {k: list(c) for k, c in worklists.COLUMNS.items()}
    got = worklists.correction_rows(worklists.parsed_worklists(back)).collect()
    for kind in worklists.COLUMNS:
        texts = [(r["name"], r["store"], r["price"], r["current_value"], r["url"]) for r in sorted(got, key=lambda r: r["record_no"]) if r["worklist"] == kind]
        assert texts == [tuple(t or "" for t in (r[1], r[3], r[4], r[5], r[8])) for r in sorted(rows)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_returned_files_equal_a_plain_reading(spark, data_root, tmp_path, folder):
    base = os.path.join(data_root, folder)
    rows = quality.export_worklist_files(spark, base, str(tmp_path / "out")).collect()
    lists = quality.export_problem_worklists(spark, base, str(tmp_path / "lists"))
    written = sorted((r["list"], r["row_id"], r["name"] or "", r["current"]) for r in lists.collect())
    own = sorted(((r["worklist"], r["record_no"], r["name"], r["current_value"]) for r in rows if r["file_id"] is None))
    assert [(k, n, c) for k, _, n, c in own] == [(k, n, c) for k, _, n, c in written]

    expected = []
    for f in spark.read.parquet(os.path.join(base, "worklist_files.parquet")).collect():
        try:
            lines = [x for x in csv.reader(io.StringIO((f["body"] or "").removeprefix("\ufeff"), newline=""), strict=True) if x]
        except csv.Error:
            continue
        if not lines or "Name" not in lines[0] or any(len(x) > len(lines[0]) for x in lines):
            continue
        expected += [(f["file_id"], k, dict(zip(lines[0], x, strict=False)).get("Name", ""), dict(zip(lines[0], x, strict=False)).get("URL", "")) for k, x in enumerate(lines[1:], 1)]
    assert sorted((r["file_id"], r["record_no"], r["name"], r["url"]) for r in rows if r["file_id"] is not None) == sorted(expected)
    report = spark.read.parquet(str(tmp_path / "out" / "report"))
    assert report.filter("problem is null").agg({"rows": "sum"}).first()[0] == len(rows)
    assert report.filter("problem is not null and rows > 0").count() == 0


def test_csv_records():
    def read(text):
        return list(csv_exports.csv_records(text))

    assert read('a,"b\n""c""",d\r\n\n\r\n"",\n') == [["a", 'b\n"c"', "d"], ["", ""]]
    assert read('"abc"x,y') == [["abcx", "y"]]
    assert read('in\rside,say "hi"\n""') == [["in\rside", 'say "hi"'], [""]]
    assert read("") == []
    for text in ('"open', 'a,"b""c\nd', '"'):
        with pytest.raises(ValueError, match="never closes"):
            read(text)
