"""User notes and personal ratings: validate events, fold them into current state, attach state to listings.

Every fold is "last event wins" in (ts, event_id) order, expressed as max_by aggregates. Those merge
associatively, so the same code folds a whole table, one micro-batch, or two partial states, and
repeated deliveries of an event change nothing.

Device resets are handled without ordering all of a device's events: the state keeps the last event per
(device, product, kind) and, per device, the last reset of each kind (the cut). An entry survives when
its last event is after the cut; if it is not, no event of that key is after the cut either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOTE_BODY = T.StructType(
    [T.StructField("pairings", T.ArrayType(T.StringType())), T.StructField("description", T.StringType())]
)
def empty_tags():
    """An empty list of pairing tags."""
    return F.array().cast("array<string>")
NAMED_ACTIONS = ["patch", "put_notes", "rate"]
BODY_ACTIONS = ["patch", "put_notes"]
NOTES_RESETS = ["reset_notes", "reset_all"]
RATING_RESETS = ["reset_ratings", "reset_all"]


def event_order() -> Column:
    return F.struct("ts", "event_id")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical copies)."""
    return events.dropDuplicates(["event_id"])


def rejection_reason(events: DataFrame) -> Column:
    action, name = F.col("action"), F.col("name")
    no_name = name.isNull() | (name == "")
    bad_body = F.json_object_keys("body").isNull()
    bad_rating = F.col("rating").isNull() | ~F.col("rating").between(1, 5)
    return (
        F.when(action.isin(*NAMED_ACTIONS) & no_name, F.lit("no_name"))
        .when(action.isin(*BODY_ACTIONS) & bad_body, F.lit("bad_body"))
        .when((action == "rate") & bad_rating, F.lit("bad_rating"))
    )


def validate(events: DataFrame) -> DataFrame:
    """Distinct events with `reason` (null when valid) and `valid`."""
    ev = distinct_events(events).withColumn("reason", rejection_reason(events))
    return ev.withColumn("valid", F.col("reason").isNull())


def valid_events(events: DataFrame) -> DataFrame:
    """Valid events, repeated deliveries included.

    The folds need no dedupe (a full shuffle of the event table): a repeated delivery is an identical
    copy, and every fold keeps the latest value by (ts, event_id), so copies fold into the same value.
    Filtering first also lets the per-action filters reach the Parquet scan."""
    return events.filter(rejection_reason(events).isNull())


def _with_body(events: DataFrame) -> DataFrame:
    keys = F.json_object_keys("body")
    return events.withColumn("_b", F.from_json("body", NOTE_BODY)).withColumns(
        {
            "_has_p": F.coalesce(F.array_contains(keys, "pairings"), F.lit(False)),
            "_has_d": F.coalesce(F.array_contains(keys, "description"), F.lit(False)),
        }
    )


# ---- server notes (patches) -------------------------------------------------------------------------


def patch_partials(valid: DataFrame, by: tuple[str, ...] = ("name",)) -> DataFrame:
    """Per name: the last patch value of each field with its order (mergeable partial state)."""
    p = _with_body(valid.filter(F.col("action") == "patch"))
    o = event_order()
    return p.groupBy(*by).agg(
        F.max_by(F.struct(F.col("_b.pairings").alias("v")), F.when(F.col("_has_p"), o)).alias("p_val"),
        F.max(F.when(F.col("_has_p"), o)).alias("p_ord"),
        F.max_by(F.struct(F.col("_b.description").alias("v")), F.when(F.col("_has_d"), o)).alias("d_val"),
        F.max(F.when(F.col("_has_d"), o)).alias("d_ord"),
    )


def finish_patches(partials: DataFrame) -> DataFrame:
    """name, pairings, description from patch partial state; a field no patch carried gets its default."""
    return partials.select(
        "name",
        F.when(F.col("p_ord").isNull(), empty_tags()).otherwise(F.col("p_val.v")).alias("pairings"),
        F.when(F.col("d_ord").isNull(), F.lit("")).otherwise(F.col("d_val.v")).alias("description"),
    )


def server_notes(events: DataFrame) -> DataFrame:
    """Current server notes per product from patch events (only fields a patch carries change)."""
    return finish_patches(patch_partials(valid_events(events)))


def patched_store(stored: DataFrame, events: DataFrame) -> DataFrame:
    """name, pairings, description, patched: stored notes with the patches of events applied.

    A patch changes only the fields it carries. A name that isn't stored starts with no pairings and an empty description.
    """
    old = stored.select("name", F.col("pairings").alias("_p"), F.col("description").alias("_d"), F.lit(True).alias("_stored"))
    new = patch_partials(valid_events(events)).withColumn("_patched", F.lit(True))
    return old.join(new, "name", "full").select(
        "name",
        F.when(F.col("p_ord").isNotNull(), F.col("p_val.v")).when(F.col("_stored"), F.col("_p")).otherwise(empty_tags()).alias("pairings"),
        F.when(F.col("d_ord").isNotNull(), F.col("d_val.v")).when(F.col("_stored"), F.col("_d")).otherwise(F.lit("")).alias("description"),
        F.coalesce("_patched", F.lit(False)).alias("patched"),
    )


# ---- device notes and ratings ---------------------------------------------------------------------


def device_partials(valid: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(last events per (device_id, name, kind), reset cuts per device) as mergeable state."""
    o = event_order()
    notes = _with_body(valid.filter(F.col("action") == "put_notes")).withColumn(
        "_v",
        F.struct(
            F.when(F.col("_has_p"), F.col("_b.pairings")).otherwise(empty_tags()).alias("pairings"),
            F.when(F.col("_has_d"), F.col("_b.description")).otherwise(F.lit("")).alias("description"),
            F.lit(None).cast("int").alias("rating"),
        ),
    )
    rates = valid.filter(F.col("action") == "rate").withColumn(
        "_v",
        F.struct(
            F.lit(None).cast("array<string>").alias("pairings"),
            F.lit(None).cast("string").alias("description"),
            F.col("rating").cast("int").alias("rating"),
        ),
    )
    kinds = notes.select("device_id", "name", F.lit("notes").alias("kind"), "_v", "ts", "event_id").unionByName(
        rates.select("device_id", "name", F.lit("rating").alias("kind"), "_v", "ts", "event_id")
    )
    last = kinds.groupBy("device_id", "name", "kind").agg(F.max_by("_v", o).alias("v"), F.max(o).alias("ord"))
    resets = valid.filter(F.col("action").startswith("reset_"))
    cuts = resets.groupBy("device_id").agg(
        F.max(F.when(F.col("action").isin(*NOTES_RESETS), o)).alias("notes_cut"),
        F.max(F.when(F.col("action").isin(*RATING_RESETS), o)).alias("ratings_cut"),
    )
    return last, cuts


def finish_device(last: DataFrame, cuts: DataFrame) -> DataFrame:
    """device_id, name, kind, pairings, description, rating: entries whose last event is after the cut."""
    j = last.join(cuts, "device_id", "left")
    cut = F.when(F.col("kind") == "notes", F.col("notes_cut")).otherwise(F.col("ratings_cut"))
    alive = cut.isNull() | (F.col("ord") > cut)
    return j.filter(alive).select("device_id", "name", "kind", "v.pairings", "v.description", "v.rating")


def reset_aware_fold(events: DataFrame) -> DataFrame:
    last, cuts = device_partials(valid_events(events))
    return finish_device(last, cuts)


def device_notes(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("kind") == "notes").select("device_id", "name", "pairings", "description")


def device_ratings(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("kind") == "rating").select("device_id", "name", "rating")


def note_state(server: DataFrame, folded: DataFrame) -> DataFrame:
    """All state rows: scope 'server' per name, scope 'device' per (device_id, name) with notes and rating."""
    srv = server.select(
        F.lit("server").alias("scope"),
        F.lit(None).cast("long").alias("device_id"),
        "name",
        "pairings",
        "description",
        F.lit(None).cast("int").alias("rating"),
    )
    n = device_notes(folded)
    r = device_ratings(folded)
    dev = n.join(r, ["device_id", "name"], "full").select(
        F.lit("device").alias("scope"), "device_id", "name", "pairings", "description", "rating"
    )
    return srv.unionByName(dev)


# ---- attaching notes to listings --------------------------------------------------------------------


def attach_server_notes(listings: DataFrame, server: DataFrame) -> DataFrame:
    """Listing rows with pairings and description of their exact name ([] and '' when none)."""
    s = server.select("name", F.col("pairings").alias("_p"), F.col("description").alias("_d"), F.lit(True).alias("_m"))
    j = listings.join(s, "name", "left")
    return j.withColumns(
        {
            "pairings": F.when(F.col("_m"), F.col("_p")).otherwise(empty_tags()),
            "description": F.when(F.col("_m"), F.col("_d")).otherwise(F.lit("")),
        }
    ).drop("_p", "_d", "_m")


def override_with_device_notes(annotated: DataFrame, folded: DataFrame, device_id) -> DataFrame:
    """Where the device has notes for the exact name, its pairings (null as []) replace the server's."""
    d = device_notes(folded).filter(F.col("device_id") == device_id)
    d = d.select("name", F.coalesce("pairings", empty_tags()).alias("_dp"), F.lit(True).alias("_m"))
    j = annotated.join(d, "name", "left")
    return j.withColumn("pairings", F.when(F.col("_m"), F.col("_dp")).otherwise(F.col("pairings"))).drop("_dp", "_m")


def attach_personal(listings: DataFrame, folded: DataFrame, device_id) -> DataFrame:
    """Listing rows with `personal` = the device's latest rating of the exact name, else 0."""
    r = device_ratings(folded).filter(F.col("device_id") == device_id).select("name", F.col("rating").alias("_r"))
    j = listings.join(r, "name", "left")
    return j.withColumn("personal", F.coalesce("_r", F.lit(0))).drop("_r")
