"""Saved notes-store files: one JSON object per file from product name to its notes.

A value is either the current form `{"pairings": [...], "description": "..."}` or the legacy form, a bare
list of pairings, which migrates to that list with an empty description. A file that is empty,
truncated or not a JSON object is unreadable and yields no rows; `snapshot_status` reports it.

Parsing is native (`from_json` into a map of raw JSON texts, then one `from_json` per value form), so a
file is read inside one task with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOTES_VALUE = "struct<pairings: array<string>, description: string>"


def _entries(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("_m", F.from_json("body", "map<string,string>"))


def parse_notes_store(snapshots: DataFrame) -> DataFrame:
    """One row per (snapshot_id, name): pairings (legacy lists migrated) and description.

    When a file repeats a name, its last occurrence wins, as a JSON reader that builds a dict keeps it.
    """
    rows = _entries(snapshots).select("snapshot_id", F.posexplode("_m").alias("_pos", "name", "_v"))
    legacy = F.ltrim(F.col("_v")).startswith("[")
    as_list = F.from_json("_v", "array<string>")
    as_obj = F.from_json("_v", NOTES_VALUE)
    parsed = rows.select(
        "snapshot_id",
        "name",
        "_pos",
        F.when(legacy, as_list).otherwise(F.coalesce(as_obj["pairings"], F.array().cast("array<string>"))).alias("p"),
        F.when(legacy, F.lit("")).otherwise(F.coalesce(as_obj["description"], F.lit(""))).alias("d"),
    )
    last = parsed.groupBy("snapshot_id", "name").agg(F.max_by(F.struct("p", "d"), "_pos").alias("v"))
    return last.select(
        "snapshot_id",
        "name",
        F.coalesce(F.col("v.p"), F.array().cast("array<string>")).alias("pairings"),
        F.col("v.d").alias("description"),
    )


def snapshot_status(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: whether it could be read, how many entries it holds, and whether it is exactly '{}'."""
    e = _entries(snapshots)
    return e.select(
        "snapshot_id",
        "written_at",
        F.col("_m").isNotNull().alias("readable"),
        F.coalesce(F.size("_m"), F.lit(0)).alias("entries"),
        (F.col("body") == "{}").alias("empty_object"),
    )


def newest_usable(snapshots: DataFrame) -> DataFrame:
    """snapshot_id, written_at of the newest snapshot that yields rows or is exactly '{}' (ties by greater id), nulls if none."""
    status = snapshot_status(snapshots)
    usable = status.filter((F.col("readable") & (F.col("entries") > 0)) | F.col("empty_object"))
    return usable.agg(F.max(F.struct("written_at", "snapshot_id")).alias("n")).select("n.snapshot_id", "n.written_at")


def latest_notes_store(snapshots: DataFrame) -> DataFrame:
    """The rows of the newest usable snapshot: a single global maximum, joined back by its id."""
    newest = newest_usable(snapshots).select("snapshot_id")
    rows = parse_notes_store(snapshots)
    return rows.join(F.broadcast(newest), "snapshot_id").select("name", "pairings", "description")


def save_notes_store(rows: DataFrame, path: str) -> None:
    """Writes rows (name, pairings, description) as one JSON object in one file of a new folder, a line for each name.

    Names must differ. The lines are made and sorted in many tasks; the one that writes the file only passes them on.
    """
    named = rows.filter("name is not null")
    first = named.agg(F.min("name")).first()[0]
    value = F.to_json(F.struct(F.coalesce("pairings", F.array().cast("array<string>")).alias("pairings"), F.coalesce("description", F.lit("")).alias("description")))
    # a name as JSON: the only element of an array, without the brackets
    key = F.to_json(F.array("name"))
    entry = F.concat(F.when(F.col("name") == first, "").otherwise(","), F.substr(key, F.lit(2), F.length(key) - 2), F.lit(": "), value)
    edges = rows.sparkSession.createDataFrame([(0, None, "{"), (2, None, "}")], "at int, name string, line string")
    lines = edges.union(named.select(F.lit(1), "name", entry))
    lines.orderBy("at", "name").coalesce(1).select("line").write.text(path)
