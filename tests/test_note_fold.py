"""Note folds on small hand-made event sequences."""

from __future__ import annotations

from cuvee.operators import notes

EVENTS = "event_id long, ts timestamp, device_id long, action string, name string, body string, rating int"


def _events(spark, rows):
    df = spark.createDataFrame([(e, None, d, a, n, b, r) for e, _, d, a, n, b, r in rows], EVENTS)
    ts = {e: t for e, t, *_ in rows}
    expr = "CASE " + " ".join(f"WHEN event_id = {e} THEN timestamp'2026-01-01 00:00:00' + make_interval(0,0,0,0,{t},0,0)" for e, t in ts.items()) + " END"
    return df.selectExpr("event_id", f"{expr} AS ts", "device_id", "action", "name", "body", "rating")


def test_patch_changes_only_the_fields_it_carries(spark):
    # made-up note events for the test
    rows = [
        (1, 1, 9, "patch", "A", '{"pairings": ["Fish"], "description": "x"}', None),
        (2, 2, 9, "patch", "A", '{"description": "d"}', None),
        (3, 3, 9, "patch", "B", '{"pairings": ["Dessert"]}', None),
        (4, 4, 9, "patch", "", '{"description": "lost"}', None),  # no name: rejected
        (5, 5, 9, "patch", "C", '{"description": "tr', None),  # truncated body: rejected
    ]
    got = {r.name: (r.pairings, r.description) for r in notes.server_notes(_events(spark, rows)).collect()}
    assert got == {"A": (["Fish"], "d"), "B": (["Dessert"], "")}


def test_resets_late_events_and_copies(spark):
    rows = [
        (10, 1, 1, "rate", "A", None, 4),
        (11, 5, 1, "reset_ratings", None, None, None),
        (12, 3, 1, "rate", "B", None, 5),  # arrives late but is older than the reset: gone
        (13, 7, 1, "rate", "A", None, 2),  # after the reset: kept
        (13, 7, 1, "rate", "A", None, 2),  # a second delivery of the same event
        (14, 2, 1, "put_notes", "A", '{"pairings": ["Fish"], "description": "n"}', None),  # ratings reset keeps notes
        (15, 8, 2, "rate", "A", None, 6),  # out of range: rejected
        (16, 9, 2, "rate", "A", None, 3),
        (17, 10, 2, "reset_all", None, None, None),  # device 2 loses everything
    ]
    folded = notes.reset_aware_fold(_events(spark, rows))
    ratings = {(r.device_id, r.name): r.rating for r in notes.device_ratings(folded).collect()}
    device_notes = {(r.device_id, r.name): (r.pairings, r.description) for r in notes.device_notes(folded).collect()}
    assert ratings == {(1, "A"): 2}
    assert device_notes == {(1, "A"): (["Fish"], "n")}
