"""Restoring the notes store from a saved file and later patches, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from cuvee.plans.notes import restore_notes_store


def test_patches_since_the_last_readable_file_are_applied(spark, tmp_path):
    day = [dt.datetime(2024, 1, d) for d in range(1, 10)]
    saved = [(1, day[0], '{"x": ["old"]}'), (2, day[2], '{"a": {"pairings": ["Fish"], "description": "d"}, "b": ["Meat"]}'), (3, day[5], '{"a": {"pair')]
    spark.createDataFrame(saved, "snapshot_id long, written_at timestamp, body string").write.parquet(f"{tmp_path}/pairing_snapshots.parquet")
    bodies = [
        (1, day[1], "a", '{"description": "too early"}'),
        (2, day[4], "a", '{"description": null}'),
        (3, day[3], "a", '{"description": "earlier", "pairings": ["Cheese"]}'),
        (4, day[6], "new", '{"pairings": ["Meat"]}'),
        (4, day[6], "new", '{"pairings": ["Meat"]}'),
        (5, day[7], "b", '{"broken'),
    ]
    events = [(i, ts, 1, "patch", name, body, None) for i, ts, name, body in bodies]
    schema = "event_id long, ts timestamp, device_id long, action string, name string, body string, rating int"
    spark.createDataFrame(events, schema).write.parquet(f"{tmp_path}/note_events.parquet")
    got = {r["name"]: (r["pairings"], r["description"], r["patched"]) for r in restore_notes_store(spark, str(tmp_path)).collect()}
    assert got == {"a": (["Cheese"], None, True), "b": (["Meat"], "", False), "new": (["Meat"], "", True)}
