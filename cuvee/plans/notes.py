"""Notes and personal-rating jobs: validation, folds into current state, and notes attached to listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import display
from cuvee.operators import notes
from cuvee.plans.common import Tables, default_device
from cuvee.session import computed, fresh_subdir
from cuvee.sources import notes_store as store
from cuvee.sources.parts import PartTable, part_of

# ---- reference SQL fragments -------------------------------------------------------------------------

_DEVICE = "(SELECT min(device_id) FROM note_events)"

_CHECKED = """
SELECT event_id, ts, device_id, action, name, body, rating,
  CASE
    WHEN action IN ('patch', 'put_notes', 'rate') AND (name IS NULL OR name = '') THEN 'no_name'
    WHEN action IN ('patch', 'put_notes')
      AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) THEN 'bad_body'
    WHEN action = 'rate' AND (rating IS NULL OR rating NOT BETWEEN 1 AND 5) THEN 'bad_rating'
  END AS reason
FROM (SELECT DISTINCT ON (event_id) * FROM note_events ORDER BY event_id)
"""

_VALID = f"""
SELECT *, row_number() OVER (ORDER BY ts, event_id) AS ordn,
  CASE WHEN action IN ('patch', 'put_notes') THEN json_keys(body) END AS keys,
  CASE WHEN action IN ('patch', 'put_notes') AND json_type(body, '$.pairings') = 'ARRAY'
       THEN from_json(json_extract(body, '$.pairings'), '["VARCHAR"]') END AS pj,
  CASE WHEN action IN ('patch', 'put_notes') THEN json_extract_string(body, '$.description') END AS dj
FROM ({_CHECKED}) WHERE reason IS NULL
"""

_SERVER = f"""
SELECT name,
  CASE WHEN count(*) FILTER (WHERE list_contains(keys, 'pairings')) = 0 THEN []::VARCHAR[]
       ELSE (last({{'v': pj}} ORDER BY ordn) FILTER (WHERE list_contains(keys, 'pairings'))).v END AS pairings,
  CASE WHEN count(*) FILTER (WHERE list_contains(keys, 'description')) = 0 THEN ''
       ELSE (last({{'v': dj}} ORDER BY ordn) FILTER (WHERE list_contains(keys, 'description'))).v END AS description
FROM ({_VALID}) WHERE action = 'patch' GROUP BY name
"""

_FOLD = f"""
WITH v AS ({_VALID}),
cuts AS (
  SELECT device_id, max(ordn) FILTER (WHERE action IN ('reset_notes', 'reset_all')) AS nc,
    max(ordn) FILTER (WHERE action IN ('reset_ratings', 'reset_all')) AS rc
  FROM v GROUP BY device_id),
kept AS (SELECT v.* FROM v LEFT JOIN cuts USING (device_id)
  WHERE (v.action = 'put_notes' AND (cuts.nc IS NULL OR v.ordn > cuts.nc))
     OR (v.action = 'rate' AND (cuts.rc IS NULL OR v.ordn > cuts.rc)))
SELECT device_id, name, 'notes' AS kind,
  (last({{'p': CASE WHEN list_contains(keys, 'pairings') THEN pj ELSE []::VARCHAR[] END,
          'd': CASE WHEN list_contains(keys, 'description') THEN dj ELSE '' END}} ORDER BY ordn)).p AS pairings,
  (last({{'p': CASE WHEN list_contains(keys, 'pairings') THEN pj ELSE []::VARCHAR[] END,
          'd': CASE WHEN list_contains(keys, 'description') THEN dj ELSE '' END}} ORDER BY ordn)).d AS description,
  NULL::INTEGER AS rating
FROM kept WHERE action = 'put_notes' GROUP BY device_id, name
UNION ALL
SELECT device_id, name, 'rating', NULL::VARCHAR[], NULL::VARCHAR, (last({{'r': rating}} ORDER BY ordn)).r::INTEGER
FROM kept WHERE action = 'rate' GROUP BY device_id, name
"""

# ---- validation and folds ----------------------------------------------------------------------------


def valid_patch_split(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every distinct event with its rejection reason; rejected events are written to <out>/quarantine.

    Without out, a new folder under the shared folder is used.
    """
    events = computed(notes.validate(Tables(spark, base).note_events()))
    PartTable(spark, f"{out or fresh_subdir(spark, 'events')}/quarantine").replace(events.filter("not valid").drop("valid"))
    return events.select("event_id", "action", "valid", "reason")


VALID_PATCH_SPLIT_SQL = f"SELECT event_id, action, reason IS NULL AS valid, reason FROM ({_CHECKED})"


def patch_upsert_notes(spark: SparkSession, base: str) -> DataFrame:
    return notes.server_notes(Tables(spark, base).note_events())


PATCH_UPSERT_NOTES_SQL = _SERVER


def reset_aware_fold(spark: SparkSession, base: str) -> DataFrame:
    return notes.reset_aware_fold(Tables(spark, base).note_events())


RESET_AWARE_FOLD_SQL = _FOLD


def latest_personal_rating(spark: SparkSession, base: str) -> DataFrame:
    return notes.device_ratings(notes.reset_aware_fold(Tables(spark, base).note_events()))


LATEST_PERSONAL_RATING_SQL = f"SELECT device_id, name, rating FROM ({_FOLD}) WHERE kind = 'rating'"


def device_notes_latest(spark: SparkSession, base: str) -> DataFrame:
    return notes.device_notes(notes.reset_aware_fold(Tables(spark, base).note_events()))


DEVICE_NOTES_LATEST_SQL = f"SELECT device_id, name, pairings, description FROM ({_FOLD}) WHERE kind = 'notes'"


def fold_note_events(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replaces the state tables in <out>/state by those of all events, and writes rejected events to <out>/quarantine.

    A row's scope (server, notes or rating) is its table. Without out, a new folder under the shared folder is used.
    """
    ev, out = Tables(spark, base).note_events(), out or fresh_subdir(spark, "note-tables")
    state = notes.note_state(notes.server_notes(ev), notes.reset_aware_fold(ev))
    state = PartTable(spark, f"{out}/state", part_of("scope")).put(state)
    PartTable(spark, f"{out}/quarantine").replace(notes.validate(ev).filter("not valid").drop("valid"))
    return state


FOLD_NOTE_EVENTS_SQL = f"""
WITH f AS ({_FOLD})
SELECT 'server' AS scope, NULL::BIGINT AS device_id, name, pairings, description, NULL::INTEGER AS rating
FROM ({_SERVER})
UNION ALL
SELECT 'device', coalesce(n.device_id, r.device_id), coalesce(n.name, r.name), n.pairings, n.description, r.rating
FROM (SELECT * FROM f WHERE kind = 'notes') n
FULL JOIN (SELECT * FROM f WHERE kind = 'rating') r ON n.device_id = r.device_id AND n.name = r.name
"""

# ---- notes attached to listings ----------------------------------------------------------------------


def _annotated(t: Tables) -> DataFrame:
    return notes.attach_server_notes(t.listings(), notes.server_notes(t.note_events()))


def annotate_server_notes(spark: SparkSession, base: str) -> DataFrame:
    return _annotated(Tables(spark, base)).select("row_id", "name", "pairings", "description")


ANNOTATE_SERVER_NOTES_SQL = f"""
SELECT l.row_id, l.name, CASE WHEN s.name IS NULL THEN []::VARCHAR[] ELSE s.pairings END AS pairings,
  CASE WHEN s.name IS NULL THEN '' ELSE s.description END AS description
FROM shop_listings l LEFT JOIN ({_SERVER}) s ON l.name = s.name
"""


def annotate_device_notes(spark: SparkSession, base: str, device_id: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    device = default_device(t) if device_id is None else device_id
    folded = notes.reset_aware_fold(t.note_events())
    return notes.override_with_device_notes(_annotated(t), folded, device).select("row_id", "pairings")


ANNOTATE_DEVICE_NOTES_SQL = f"""
SELECT a.row_id, CASE WHEN d.name IS NOT NULL THEN coalesce(d.pairings, []::VARCHAR[]) ELSE a.pairings END AS pairings
FROM ({ANNOTATE_SERVER_NOTES_SQL}) a
LEFT JOIN (SELECT * FROM ({_FOLD}) WHERE kind = 'notes' AND device_id = {_DEVICE}) d ON a.name = d.name
"""


def annotate_personal_scores(spark: SparkSession, base: str, device_id: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    device = default_device(t) if device_id is None else device_id
    folded = notes.reset_aware_fold(t.note_events())
    return notes.attach_personal(t.listings(), folded, device).select("row_id", "personal")


ANNOTATE_PERSONAL_SCORES_SQL = f"""
SELECT l.row_id, coalesce(r.rating, 0)::INTEGER AS personal
FROM shop_listings l
LEFT JOIN (SELECT * FROM ({_FOLD}) WHERE kind = 'rating' AND device_id = {_DEVICE}) r ON l.name = r.name
"""


def pairing_filter(spark: SparkSession, base: str, pairing: str | None = "Fish") -> DataFrame:
    rows = _annotated(Tables(spark, base))
    if pairing is not None:
        rows = rows.filter(F.coalesce(F.array_contains("pairings", F.lit(pairing)), F.lit(False)))
    return rows.select("row_id", "pairings")


PAIRING_FILTER_SQL = f"""
SELECT row_id, pairings FROM ({ANNOTATE_SERVER_NOTES_SQL}) WHERE coalesce(list_contains(pairings, 'Fish'), false)
"""


def pairing_symbols(spark: SparkSession, base: str) -> DataFrame:
    rows = _annotated(Tables(spark, base))
    return rows.select("row_id", display.pairing_symbols("pairings").alias("symbols"))


PAIRING_SYMBOLS_SQL = f"""
SELECT row_id, list_transform(pairings, lambda p: CASE p WHEN 'Red meat' THEN '🥩' WHEN 'White meat' THEN '🍗'
  WHEN 'Seafood' THEN '🦞' WHEN 'Fish' THEN '🐟' WHEN 'Dessert' THEN '🍰' ELSE '' END) AS symbols
FROM ({ANNOTATE_SERVER_NOTES_SQL})
"""


def pairing_flags(spark: SparkSession, base: str) -> DataFrame:
    rows = _annotated(Tables(spark, base))
    return rows.select(
        "row_id",
        display.pairing_flags("pairings").alias("flags"),
        display.pairings_written_back("pairings").alias("written_back"),
    )


PAIRING_FLAGS_SQL = f"""
SELECT row_id,
  list_transform(['Red meat', 'White meat', 'Seafood', 'Fish', 'Dessert'],
    lambda o: coalesce(list_contains(pairings, o), false)) AS flags,
  list_filter(['Red meat', 'White meat', 'Seafood', 'Fish', 'Dessert'],
    lambda o: coalesce(list_contains(pairings, o), false)) AS written_back
FROM ({ANNOTATE_SERVER_NOTES_SQL})
"""

def display_labels(spark: SparkSession, base: str, device_id: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    device = default_device(t) if device_id is None else device_id
    rows = notes.attach_personal(t.listings(), notes.reset_aware_fold(t.note_events()), device)
    return rows.select(
        "row_id",
        display.price_label("price").alias("price_label"),
        display.personal_label("personal").alias("personal_label"),
        display.star_bar("personal").alias("stars"),
    )


DISPLAY_LABELS_SQL = f"""
SELECT l.row_id, '€' || coalesce(l.price, '') AS price_label,
  CASE WHEN p.personal > 0 THEN p.personal::VARCHAR || '/5' ELSE 'Not rated' END AS personal_label,
  repeat('★', least(greatest(p.personal, 0), 5)) || repeat('☆', 5 - least(greatest(p.personal, 0), 5)) AS stars
FROM shop_listings l JOIN ({ANNOTATE_PERSONAL_SCORES_SQL}) p USING (row_id)
"""


def parse_notes_store(spark: SparkSession, base: str) -> DataFrame:
    return store.parse_notes_store(Tables(spark, base).snapshots())


def notes_store_report(spark: SparkSession, base: str) -> DataFrame:
    """Snapshots that could not be read (empty, truncated or not a JSON object)."""
    return store.snapshot_status(Tables(spark, base).snapshots()).filter(~F.col("readable"))


def latest_notes_store(spark: SparkSession, base: str) -> DataFrame:
    return store.latest_notes_store(Tables(spark, base).snapshots())


def restore_notes_store(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The newest readable notes store with every server patch made since it was written, also saved as a notes store file.

    The file lies in the folder <out>, which must be new. Without out, a new folder under the shared folder is used.
    """
    t = Tables(spark, base)
    since = store.newest_usable(t.snapshots()).select(F.unix_micros("written_at")).first()[0]
    events = t.note_events()
    if since is not None:  # as a value, so that the filter reaches the scan
        events = events.filter(F.col("ts") > F.timestamp_micros(F.lit(since)))
    restored = computed(notes.patched_store(store.latest_notes_store(t.snapshots()), events))
    store.save_notes_store(restored, out or f"{fresh_subdir(spark, 'notes-store')}/store")
    return restored
