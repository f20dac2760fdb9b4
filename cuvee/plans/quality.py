"""Duplicate, publishing and problem-report jobs over the listing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.operators import dedupe, publish, quality
from cuvee.plans.common import Tables, newest_harvest
from cuvee.plans.sql_parts import CURRENT_CATALOGUE, LISTING_CONTENT, trim_ws
from cuvee.session import fresh_subdir
from cuvee.sources import files, worklists
from cuvee.sources.parts import PartTable, part_of
from cuvee.sources.tables import LISTING_CONTENT_COLUMNS, read_table

# ---- duplicates --------------------------------------------------------------------------------------


def mark_duplicates(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return dedupe.mark_duplicates(Tables(spark, base).listings(), cols or LISTING_CONTENT_COLUMNS)


MARK_DUPLICATES_SQL = f"""
SELECT row_id, dup_count, dup_count > 1 AS is_dup FROM (
  SELECT row_id, count(*) OVER (PARTITION BY {LISTING_CONTENT}) AS dup_count FROM shop_listings)
"""


def duplicate_stats(spark: SparkSession, base: str) -> DataFrame:
    return dedupe.duplicate_stats(Tables(spark, base).listings(), LISTING_CONTENT_COLUMNS)


DUPLICATE_STATS_SQL = f"""
SELECT coalesce(sum(n), 0)::BIGINT AS total, coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT AS duplicate_rows,
  count(*)::BIGINT AS unique_rows
FROM (SELECT count(*) AS n FROM shop_listings GROUP BY {LISTING_CONTENT})
"""


def duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    return dedupe.duplicate_groups(Tables(spark, base).listings(), LISTING_CONTENT_COLUMNS)


DUPLICATE_GROUPS_SQL = f"""
WITH w AS (SELECT *, count(*) OVER (PARTITION BY {LISTING_CONTENT}) AS c FROM shop_listings),
g AS (SELECT name, count(*)::BIGINT AS count, arg_min({{'p': price, 't': type, 's': size}}, row_id) AS f,
        list_sort(list(row_id)) AS row_ids
      FROM w WHERE c > 1 AND name IS NOT NULL GROUP BY name)
SELECT name, count, f.p AS price, f.t AS type, f.s AS size, row_ids FROM g
"""


def duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    return dedupe.duplicate_report(Tables(spark, base).listings(), LISTING_CONTENT_COLUMNS)


DUPLICATE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST, row_id) AS pos, row_id, name, group_size, first_row_id
FROM (SELECT row_id, name, count(*) OVER (PARTITION BY {LISTING_CONTENT}) AS group_size,
        min(row_id) OVER (PARTITION BY {LISTING_CONTENT}) AS first_row_id FROM shop_listings)
WHERE group_size > 1
"""


def remove_source_duplicates(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the listings without whole-row duplicates to <out>/listings and the counts per source to <out>/counts.

    Only sources that differ from what <out> has of them are written. Without out, a new shared folder is used.
    """
    out, rows = out or fresh_subdir(spark, "deduplicated"), Tables(spark, base).listings()
    kept = PartTable(spark, f"{out}/listings", part_of("source")).put(dedupe.remove_duplicates(rows, LISTING_CONTENT_COLUMNS))
    PartTable(spark, f"{out}/counts").replace(dedupe.dedupe_counts(rows, kept))
    return kept.select("row_id", "source", "name", "harvest_no")


REMOVE_SOURCE_DUPLICATES_SQL = f"""
SELECT min(row_id) AS row_id, source, name, harvest_no FROM shop_listings GROUP BY {LISTING_CONTENT}
"""


def dedupe_counts(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings()
    return dedupe.dedupe_counts(rows, dedupe.remove_duplicates(rows, LISTING_CONTENT_COLUMNS))


DEDUPE_COUNTS_SQL = f"""
WITH o AS (SELECT source, count(*) AS original FROM shop_listings GROUP BY source),
r AS (SELECT source, count(*) AS remaining FROM (SELECT DISTINCT {LISTING_CONTENT} FROM shop_listings) GROUP BY source)
SELECT o.source, o.original, coalesce(r.remaining, 0) AS remaining, o.original - coalesce(r.remaining, 0) AS removed
FROM o LEFT JOIN r USING (source)
"""


def first_seen_by_url(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dedupe.first_seen_by_url(t.listings(), t.shops())


FIRST_SEEN_BY_URL_SQL = """
SELECT url, row_id, source, name FROM (
  SELECT l.url, l.row_id, l.source, l.name,
    row_number() OVER (PARTITION BY l.url ORDER BY s.source_rank, l.row_id) AS rn
  FROM shop_listings l JOIN shops s USING (source) WHERE l.url IS NULL OR l.url <> '#')
WHERE rn = 1
"""

# ---- publishing --------------------------------------------------------------------------------------


def union_sources(spark: SparkSession, base: str, harvest_no: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    h = newest_harvest(t) if harvest_no is None else harvest_no
    return publish.union_sources(t.listings(), t.shops(), h)


UNION_SOURCES_SQL = """
SELECT l.row_id, l.source, coalesce(l.store, s.store_name) AS store, s.source_rank AS src_rank, l.name
FROM shop_listings l JOIN shops s USING (source)
WHERE NOT s.is_fallback AND l.harvest_no = (SELECT max(harvest_no) FROM shop_listings)
"""


def published(spark: SparkSession, base: str) -> DataFrame:
    """The newest harvest with the publishing fill."""
    t = Tables(spark, base)
    return publish.publish_fill(publish.current_catalogue(t.listings(), t.shops()))


def publish_catalogue(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the catalogue as JSON records to <out>/catalogue and its rows per store to <out>/counts.

    Returns the written records. Without out, a new folder under the shared folder is used.
    """
    out = out or fresh_subdir(spark, "published")
    written = files.publish_json(published(spark, base), f"{out}/catalogue")
    files.write_json_lines(publish.store_counts(written), f"{out}/counts")
    return written


PUBLISH_CATALOGUE_SQL = f"""
SELECT row_id, coalesce(name, '') AS name, coalesce(price_num, 0.0) AS price_num, coalesce(url, '') AS url,
  coalesce(image_url, '') AS image_url, coalesce(type, '') AS type, coalesce(size, '') AS size,
  coalesce(score_num, 0.0) AS score_num, coalesce(store, '') AS store
FROM ({CURRENT_CATALOGUE})
"""


def source_counts(spark: SparkSession, base: str) -> DataFrame:
    return publish.store_counts(published(spark, base))


SOURCE_COUNTS_SQL = f"""
SELECT store, count(*)::BIGINT AS rows FROM ({PUBLISH_CATALOGUE_SQL}) GROUP BY ROLLUP (store)
"""


def source_fallback(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return publish.source_fallback(t.listings(), t.shops())


SOURCE_FALLBACK_SQL = """
WITH fb AS (SELECT source AS fb_source, store_name AS fb_store, base_url AS fb_url FROM shops WHERE is_fallback),
pairs AS (
  SELECT fb.fb_source, p.source AS p_source FROM fb JOIN shops p
    ON NOT p.is_fallback AND (p.store_name = fb.fb_store OR (p.store_name IS NULL AND p.base_url = fb.fb_url))),
present AS (SELECT DISTINCT l.harvest_no, pairs.fb_source FROM shop_listings l JOIN pairs ON l.source = pairs.p_source)
SELECT l.row_id, l.harvest_no, l.source, l.name
FROM shop_listings l LEFT JOIN shops s USING (source)
WHERE NOT coalesce(s.is_fallback, false)
   OR NOT EXISTS (SELECT 1 FROM present p WHERE p.harvest_no = l.harvest_no AND p.fb_source = l.source)
"""

# ---- problem reports ---------------------------------------------------------------------------------


def other_type_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.other_type_rows(Tables(spark, base).listings())


OTHER_TYPE_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS report_no, row_id, name, type
FROM shop_listings WHERE lower(type) = 'other'
"""


def unrated_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.unrated_rows(Tables(spark, base).listings())


UNRATED_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) AS report_no, row_id, name, score
FROM shop_listings WHERE score IS NULL OR score = ''
"""


def export_problem_worklists(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes the worklists as CSV to <out>/worklists, a folder for each list, and their sizes to <out>/counts.

    Returns the rows of both lists. Without out, a new folder under the shared folder is used.
    """
    t = Tables(spark, base)
    out = out or fresh_subdir(spark, "worklists")
    catalogue = publish.current_catalogue(t.listings(), t.shops())
    lists = quality.problem_worklists(catalogue)
    files.write_csv(lists, f"{out}/worklists", folder_per="list")
    files.write_csv(quality.problem_counts(catalogue), f"{out}/counts", single_file=True)
    return lists


EXPORT_PROBLEM_WORKLISTS_SQL = f"""
WITH c AS ({CURRENT_CATALOGUE})
SELECT 'other_type' AS list, row_id, name, coalesce(store, 'N/A') AS store, coalesce(price, 'N/A') AS price,
  coalesce(type, 'Other') AS current, '' AS corrected, coalesce(url, 'N/A') AS url
FROM c WHERE lower({trim_ws('type')}) = 'other'
UNION ALL
SELECT 'no_rating', row_id, name, coalesce(store, 'N/A'), coalesce(price, 'N/A'), coalesce(score, ''), '',
  coalesce(url, 'N/A')
FROM c WHERE coalesce(score_num, 0) = 0
"""


def export_worklist_files(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes each worklist as one CSV file for people to fill in, and reads it and all returned files as correction rows.

    The files go to <out>/no_rating and <out>/other_type, and a report on all files that were read to <out>/report. Without
    out, a new folder under the shared folder is used.
    """
    t = Tables(spark, base)
    out = out or fresh_subdir(spark, "worklist-files")
    lists = quality.problem_worklists(publish.current_catalogue(t.listings(), t.shops()), keep=("type", "score"))
    for kind in worklists.COLUMNS:
        worklists.write_worklist(lists.filter(F.col("list") == kind), kind, f"{out}/{kind}")
    written = worklists.read_back(spark, {kind: f"{out}/{kind}" for kind in worklists.COLUMNS})
    parsed = worklists.parsed_worklists(written.unionByName(read_table(spark, base, "worklist_files"), allowMissingColumns=True))
    worklists.file_report(parsed).write.parquet(f"{out}/report")
    return worklists.correction_rows(parsed)


def problem_counts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.problem_counts(publish.current_catalogue(t.listings(), t.shops()))


PROBLEM_COUNTS_SQL = f"""
WITH c AS ({CURRENT_CATALOGUE})
SELECT 'other_type' AS list, count(*) FILTER (WHERE lower({trim_ws('type')}) = 'other')::BIGINT AS rows FROM c
UNION ALL
SELECT 'no_rating', count(*) FILTER (WHERE coalesce(score_num, 0) = 0)::BIGINT FROM c
"""


def preview_first(spark: SparkSession, base: str, harvest_no: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    h = newest_harvest(t) if harvest_no is None else harvest_no
    rows = t.listings().filter(F.col("harvest_no") == h).select("row_id", "name", "price")
    return rows.orderBy("row_id").limit(5)


PREVIEW_FIRST_SQL = """
SELECT row_id, name, price FROM shop_listings
WHERE harvest_no = (SELECT max(harvest_no) FROM shop_listings) ORDER BY row_id LIMIT 5
"""

