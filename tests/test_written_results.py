"""Jobs that write their results, and the rebuilt catalogue, on small rows made up for the tests."""

from __future__ import annotations

from cuvee.operators.rebuild import rebuild_report, rebuilt, values_by_name

SHOPS = "source string, store_name string, base_url string, source_rank int, is_fallback boolean"


def test_corrections_beat_carried_scores_and_matches_fill_gaps(spark):
    shops = spark.createDataFrame([("a", "Shop A", None, 1, False), ("b", "Shop B", None, 2, True)], SHOPS)
    listed = [(1, "a", "known", "4.1"), (2, "a", "searched", "N/A"), (3, "a", "both", "N/A"), (4, "a", "known too", "3.0"), (5, "a", None, "N/A"), (6, "b", "known", "4.1"), (7, "a", "", "N/A")]
    exported = spark.createDataFrame([(i, s, None, n, "5", "Red", t) for i, s, n, t in listed], "row_id long, source string, store string, name string, price string, type string, score string")
    found = spark.createDataFrame([("known", "1.0"), ("searched", "3,7"), ("both", "2.0")], "query_name string, found string")
    scores = spark.createDataFrame([("both", "4.4"), ("known too", "2.2"), (None, "9")], "name string, score string")
    types = spark.createDataFrame([("searched", "White")], "name string, type string")
    rows = rebuilt(exported, shops, values_by_name(found, scores, types))
    got = {r.row_id: (r.score, r.score_num, r.type, r.store) for r in rows.collect()}
    assert got == {
        1: ("4.1", 4.1, "Red", "Shop A"), 2: ("3,7", 3.7, "White", "Shop A"), 3: ("4.4", 4.4, "Red", "Shop A"),
        4: ("2.2", 2.2, "Red", "Shop A"), 5: ("N/A", None, "Red", "Shop A"), 7: ("N/A", None, "Red", "Shop A"),
    }
    assert tuple(rebuild_report(rows).first()) == (6, 2, 2, 3)
