"""Correction and carry-forward jobs: manual worklist returns applied to listings, and older scores
carried onto a new harvest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import carry, corrections, publish
from cuvee.plans.common import Tables, newest_harvest
from cuvee.plans.sql_parts import (
    APPLIED_CORRECTIONS,
    CURRENT_CATALOGUE,
    SCORE_CORRECTIONS,
    TYPE_CORRECTIONS,
    missing,
)
from cuvee.session import computed, fresh_subdir
from cuvee.sources import files
from cuvee.sources.parts import PartTable, part_of


def _corrections(t: Tables) -> tuple[DataFrame, DataFrame]:
    r = t.returns()
    return corrections.pick_score_corrections(r), corrections.pick_type_corrections(r)


def pick_score_corrections(spark: SparkSession, base: str) -> DataFrame:
    return corrections.pick_score_corrections(Tables(spark, base).returns())


PICK_SCORE_CORRECTIONS_SQL = SCORE_CORRECTIONS


def pick_type_corrections(spark: SparkSession, base: str) -> DataFrame:
    return corrections.pick_type_corrections(Tables(spark, base).returns())


PICK_TYPE_CORRECTIONS_SQL = TYPE_CORRECTIONS


def applied(spark: SparkSession, base: str) -> DataFrame:
    """Every listing row with its corrected type and score and the change flags."""
    t = Tables(spark, base)
    score, wine_type = _corrections(t)
    return corrections.apply_corrections(t.listings(), corrections.correction_table(score, wine_type))


def apply_manual_corrections(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the corrected listings, the change log and the counts to <out>/listings, /changes and /counts.

    Only sources in which a row changed are written, and only if that differs from what <out> has of them. Without out, a new
    folder under the shared folder is used.
    """
    out = out or fresh_subdir(spark, "corrected")
    rows = computed(applied(spark, base))
    PartTable(spark, f"{out}/listings", part_of("source")).replace(corrections.corrected_listings(rows), whole=False)
    PartTable(spark, f"{out}/changes").replace(corrections.change_log(rows))
    PartTable(spark, f"{out}/counts").replace(corrections.change_counts(rows))
    return rows.select("row_id", "name", "new_type", "new_score", "type_changed", "score_changed")


APPLY_MANUAL_CORRECTIONS_SQL = f"""
SELECT row_id, name, new_type, new_score, type_changed, score_changed FROM ({APPLIED_CORRECTIONS})
"""


def apply_type_corrections(spark: SparkSession, base: str) -> DataFrame:
    return applied(spark, base).select("row_id", "new_type", F.col("type_changed").alias("changed"))


APPLY_TYPE_CORRECTIONS_SQL = f"SELECT row_id, new_type, type_changed AS changed FROM ({APPLIED_CORRECTIONS})"


def apply_score_corrections(spark: SparkSession, base: str) -> DataFrame:
    return applied(spark, base).select("row_id", "new_score", F.col("score_changed").alias("changed"))


APPLY_SCORE_CORRECTIONS_SQL = f"SELECT row_id, new_score, score_changed AS changed FROM ({APPLIED_CORRECTIONS})"


def correction_change_log(spark: SparkSession, base: str) -> DataFrame:
    return corrections.change_log(applied(spark, base))


CORRECTION_CHANGE_LOG_SQL = f"""
WITH a AS ({APPLIED_CORRECTIONS})
SELECT row_id, source, name, 'type' AS field, type AS old_value, new_type AS new_value FROM a WHERE type_changed
UNION ALL
SELECT row_id, source, name, 'score', score, new_score FROM a WHERE score_changed
"""


def correction_counts(spark: SparkSession, base: str) -> DataFrame:
    return corrections.change_counts(applied(spark, base))


CORRECTION_COUNTS_SQL = f"""
SELECT source, count(*) FILTER (WHERE type_changed)::BIGINT AS type_changes,
  count(*) FILTER (WHERE score_changed)::BIGINT AS score_changes,
  (count(*) FILTER (WHERE type_changed) + count(*) FILTER (WHERE score_changed))::BIGINT AS changes
FROM ({APPLIED_CORRECTIONS}) GROUP BY ROLLUP (source)
"""


def affected_rows(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    score, wine_type = _corrections(t)
    return corrections.affected_rows(t.listings(), corrections.correction_table(score, wine_type)).select(
        "row_id", "name"
    )


AFFECTED_ROWS_SQL = f"""
SELECT row_id, name FROM shop_listings
WHERE name IN (SELECT name FROM ({SCORE_CORRECTIONS}) UNION SELECT name FROM ({TYPE_CORRECTIONS}))
"""


def correct_published_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the catalogue with its corrected scores to <out>, if any score changed. Without out, to a new shared folder."""
    t = Tables(spark, base)
    score, _ = _corrections(t)
    rows = computed(corrections.correct_published_scores(publish.current_catalogue(t.listings(), t.shops()), score))
    if not rows.filter("changed").isEmpty():
        catalogue = publish.with_numbers(rows.withColumn("score", F.col("new_score")))
        PartTable(spark, out or fresh_subdir(spark, "corrected-catalogue")).replace(publish.publish_fill(catalogue))
    return rows.select("row_id", "new_score", "changed")


CORRECT_PUBLISHED_SCORES_SQL = f"""
SELECT c.row_id, coalesce(s.score, coalesce(c.score, 'N/A')) AS new_score,
  (s.score IS NOT NULL AND s.score <> coalesce(c.score, 'N/A')) AS changed
FROM ({CURRENT_CATALOGUE}) c LEFT JOIN ({SCORE_CORRECTIONS}) s ON c.name = s.name
"""

# ---- carry-forward -----------------------------------------------------------------------------------


def carry_forward_scores(spark: SparkSession, base: str, harvest_no: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    h = newest_harvest(t) if harvest_no is None else harvest_no
    return carry.carry_forward(t.listings(), h)


_OLD_USABLE = f"""
SELECT name, arg_max(score, row_id) AS carried FROM shop_listings
WHERE harvest_no < (SELECT max(harvest_no) FROM shop_listings) AND NOT {missing('score')} AND name IS NOT NULL
GROUP BY name
"""

CARRY_FORWARD_SCORES_SQL = f"""
SELECT l.row_id, l.name, coalesce(o.carried, l.score) AS score, o.carried IS NOT NULL AS carried
FROM shop_listings l LEFT JOIN ({_OLD_USABLE}) o ON l.name = o.name
WHERE l.harvest_no = (SELECT max(harvest_no) FROM shop_listings)
"""


def todo_worklist(spark: SparkSession, base: str, harvest_no: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    h = newest_harvest(t) if harvest_no is None else harvest_no
    return carry.todo_worklist(t.listings(), h)


TODO_WORKLIST_SQL = f"""
SELECT row_id, name FROM shop_listings l
WHERE harvest_no = (SELECT max(harvest_no) FROM shop_listings)
  AND NOT EXISTS (SELECT 1 FROM ({_OLD_USABLE}) o WHERE o.name = l.name)
"""


def worklist_estimate(spark: SparkSession, base: str, harvest_no: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    h = newest_harvest(t) if harvest_no is None else harvest_no
    return carry.worklist_estimate(t.listings(), h)


WORKLIST_ESTIMATE_SQL = f"""
SELECT (SELECT count(*) FROM ({_OLD_USABLE}))::BIGINT AS known,
  (SELECT count(*) FROM ({TODO_WORKLIST_SQL}))::BIGINT AS todo,
  (SELECT count(*) FROM ({TODO_WORKLIST_SQL})) * 5 / 60.0 AS minutes
"""


def export_with_carried_scores(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the newest harvest with carried scores as CSV to <out>/exports, a folder for each source.

    <out>/todo gets the names still without a score, <out>/report the rows kept, carried and removed per source.
    Returns the exported rows. Without out, a new folder under the shared folder is used.
    """
    out = out or fresh_subdir(spark, "exports")
    kept, flags = carry.export_with_carried_scores(Tables(spark, base).listings())
    files.write_csv(kept, f"{out}/exports", folder_per="source")
    files.write_csv(kept.filter("score = 'N/A' and name is not null").select("source", "name").distinct(), f"{out}/todo")
    files.write_csv(carry.export_report(flags, kept), f"{out}/report", single_file=True)
    return kept


EXPORT_WITH_CARRIED_SCORES_SQL = f"""
WITH hs AS (SELECT DISTINCT source, harvest_no FROM shop_listings),
lt AS (SELECT source, max(harvest_no) AS latest FROM hs GROUP BY source),
pv AS (SELECT hs.source, max(hs.harvest_no) AS previous FROM hs JOIN lt USING (source)
       WHERE hs.harvest_no < lt.latest GROUP BY hs.source),
old AS (SELECT l.source, l.name, arg_max(l.score, l.row_id) AS carried
        FROM shop_listings l JOIN pv ON l.source = pv.source AND l.harvest_no = pv.previous
        WHERE NOT {missing('l.score')} AND l.name IS NOT NULL GROUP BY l.source, l.name),
nw AS (SELECT l.* FROM shop_listings l JOIN lt ON l.source = lt.source AND l.harvest_no = lt.latest),
c AS (SELECT n.row_id, n.source, n.store, n.name, n.price, n.url, n.image_url, n.type, n.size,
        coalesce(o.carried, 'N/A') AS score
      FROM nw n LEFT JOIN old o ON n.source = o.source AND n.name = o.name)
SELECT min(row_id) AS row_id, source, store, name, price, url, image_url, type, size, score
FROM c GROUP BY source, store, name, price, url, image_url, type, size, score
"""
