"""Score carry-forward on small hand-made harvests."""

from __future__ import annotations

from cuvee.operators.carry import carry_forward, todo_worklist

LISTINGS = "row_id long, harvest_no int, name string, score string"


def test_last_usable_older_score_is_carried(spark):
    # made-up harvests for the test
    rows = [
        (1, 1, "A", "3.8"),
        (2, 2, "A", "N/A"),  # not usable: the older 3.8 stays the last usable one
        (3, 1, "B", "0"),  # '0' is a usable score
        (4, 1, "C", " "),  # blank: not usable
        (9, 1, "A", "4,1"),  # a late row of harvest 1: greatest row_id, so it is the last one
        (10, 3, "A", "N/A"),
        (11, 3, "B", "N/A"),
        (12, 3, "C", "N/A"),
        (13, 3, None, "N/A"),
        (14, 3, "D", "3.0"),  # new product: keeps its own score
        (15, 4, "A", "5.0"),  # a newer harvest never feeds an older one
    ]
    listings = spark.createDataFrame(rows, LISTINGS)
    got = {r.row_id: (r.score, r.carried) for r in carry_forward(listings, 3).collect()}
    assert got == {10: ("4,1", True), 11: ("0", True), 12: ("N/A", False), 13: ("N/A", False), 14: ("3.0", False)}
    todo = sorted(r.row_id for r in todo_worklist(listings, 3).collect())
    assert todo == [12, 13, 14]
