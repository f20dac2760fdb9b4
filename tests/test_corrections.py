"""Correction picking on small hand-made worklist returns."""

from __future__ import annotations

from cuvee.operators.corrections import pick_score_corrections, pick_type_corrections

RETURNS = (
    "return_id long, worklist string, returned_at timestamp, name string, store string, price string, "
    "current_value string, corrected_value string, url string"
)


def _returns(spark, rows):
    full = [(i, w, None, n, "S", "1", cur, cor, "") for i, (w, n, cur, cor) in enumerate(rows, start=1)]
    df = spark.createDataFrame(full, RETURNS)
    return df.selectExpr("return_id", "worklist", "timestamp'2026-01-01' + make_interval(0,0,0,0,0,0,return_id) AS returned_at",
                         "name", "store", "price", "current_value", "corrected_value", "url")


def test_score_pick_rules(spark):
    # made-up edited worklist rows for the test
    rows = [
        ("no_rating", "A", "4.0", ""),  # nothing written: the exported value counts
        ("no_rating", "B", "4.0", "3.1"),  # a written value wins
        ("no_rating", "C", "0", "0"),  # zeros give nothing
        ("no_rating", "D", "3.5", " 3,7 "),  # kept as written, trimmed
        ("no_rating", "D", "0", None),  # a later row that gives nothing does not erase
        ("no_rating", "E", "3.0", "4.2"),
        ("no_rating", "E", "0", "4.4"),  # the last row that gives a value wins
        ("other_type", "A", "Red", "White"),  # other worklist: ignored here
    ]
    got = {r.name: r.score for r in pick_score_corrections(_returns(spark, rows)).collect()}
    assert got == {"A": "4.0", "B": "3.1", "D": "3,7", "E": "4.4"}


def test_type_pick_rules(spark):
    rows = [
        ("other_type", "A", "Other", ""),  # 'Other' exported and nothing written: no correction
        ("other_type", "B", "other", "Rose"),  # written values are kept as written
        ("other_type", "C", "Red", " "),  # blank written value: the exported type counts
        ("no_rating", "D", "0", "4.0"),
    ]
    got = {r.name: r.type for r in pick_type_corrections(_returns(spark, rows)).collect()}
    assert got == {"B": "Rose", "C": "Red"}
