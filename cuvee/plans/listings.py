"""Row-level listing jobs: ingest, classification, name cleaning, parsing, links and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.functions import display, names
from cuvee.functions.text import parse_price_client as price_client
from cuvee.functions.text import parse_price_server as price_server
from cuvee.functions.text import parse_score_comma, parse_score_server
from cuvee.operators import listings as ops
from cuvee.operators.listings import with_store_filled
from cuvee.operators.prices import price_periods
from cuvee.plans.common import Tables
from cuvee.session import fresh_subdir
from cuvee.sources.parts import PartTable, part_of


def ingest_shop_listings(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes typed rows to <out>/valid, rows without a usable name to <out>/quarantine and their numbers to <out>/counts.

    Returns the typed rows. Without out, a new folder under the shared folder is used.
    """
    t, out = Tables(spark, base), out or fresh_subdir(spark, "ingested")
    valid, quarantine = ops.ingest(t.listings(), t.shops())
    valid = PartTable(spark, f"{out}/valid", part_of("source")).put(valid)
    quarantine = PartTable(spark, f"{out}/quarantine").put(quarantine)
    PartTable(spark, f"{out}/counts").replace(ops.ingest_counts(valid, quarantine))
    return valid


def classify_type(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).listings().select("row_id", names.wine_type("name").alias("type"))


CLASSIFY_TYPE_SQL = """
SELECT row_id,
  CASE
    WHEN contains(lower(name), 'rouge') OR contains(lower(name), 'red') OR contains(lower(name), 'merlot')
      OR contains(lower(name), 'cabernet') OR contains(lower(name), 'syrah') OR contains(lower(name), 'pinot noir')
      THEN 'Red'
    WHEN contains(lower(name), 'blanc') OR contains(lower(name), 'white') OR contains(lower(name), 'chardonnay')
      OR contains(lower(name), 'sauvignon') THEN 'White'
    WHEN contains(lower(name), 'rosé') OR contains(lower(name), 'rose') THEN 'Rosé'
    WHEN contains(lower(name), 'champagne') OR contains(lower(name), 'cava') OR contains(lower(name), 'prosecco')
      OR contains(lower(name), 'sparkling') OR contains(lower(name), 'crémant') THEN 'Sparkling'
    ELSE 'Other'
  END AS type
FROM shop_listings
"""


def classify_size(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).listings().select("row_id", names.bottle_size("name").alias("size"))


CLASSIFY_SIZE_SQL = """
SELECT row_id,
  CASE
    WHEN contains(lower(name), '25cl') OR contains(lower(name), '25 cl') THEN '25cl'
    WHEN contains(lower(name), '3 l') OR contains(lower(name), '3l') OR contains(lower(name), 'bib')
      OR contains(lower(name), 'box') OR contains(lower(name), 'bag in box') THEN 'Box'
    WHEN contains(lower(name), '75cl') OR contains(lower(name), '75 cl') THEN '75cl'
    ELSE 'Other'
  END AS size
FROM shop_listings
"""


def clean_name_page(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings().filter(F.col("name").isNotNull())
    return rows.select("row_id", names.clean_name_page("name").alias("clean_name"))


def clean_name_api(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings().filter(F.col("name").isNotNull())
    return rows.select("row_id", names.clean_name_api("name").alias("clean_name"))


def vintage_year(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).listings().select("row_id", names.vintage_year("name").alias("year"))


def parse_price_server(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).listings().select("row_id", price_server("price").alias("price_num"))


# White space class shared with the library's trimming rules.
_WS = "[\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
_DEC = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSE_PRICE_SERVER_SQL = f"""
WITH t AS (
  SELECT row_id, regexp_replace(replace(replace(price, '€', ''), ',', '.'), '^{_WS}+|{_WS}+$', '', 'g') AS p
  FROM shop_listings)
SELECT row_id, CASE WHEN regexp_full_match(p, '{_DEC}') THEN TRY_CAST(p AS DOUBLE) END AS price_num FROM t
"""


def parse_price_client(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).listings().select("row_id", price_client("price").alias("price_num"))


PARSE_PRICE_CLIENT_SQL = f"""
WITH t AS (
  SELECT row_id, regexp_extract(price, '^{_WS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS p
  FROM shop_listings)
SELECT row_id, CASE WHEN p <> '' THEN TRY_CAST(p AS DOUBLE) END AS price_num FROM t
"""


def parse_score(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).listings().select(
        "row_id", parse_score_server("score").alias("score_server"), parse_score_comma("score").alias("score_comma")
    )


PARSE_SCORE_SQL = f"""
WITH t AS (
  SELECT row_id,
    regexp_replace(score, '^{_WS}+|{_WS}+$', '', 'g') AS s,
    regexp_replace(replace(score, ',', '.'), '^{_WS}+|{_WS}+$', '', 'g') AS c
  FROM shop_listings)
SELECT row_id,
  CASE WHEN regexp_full_match(s, '{_DEC}') THEN TRY_CAST(s AS DOUBLE) END AS score_server,
  CASE WHEN regexp_full_match(c, '{_DEC}') THEN TRY_CAST(c AS DOUBLE) END AS score_comma
FROM t
"""


def absolutise_links(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.absolutise_links(t.listings(), t.shops())


ABSOLUTISE_LINKS_SQL = """
SELECT l.row_id,
  CASE WHEN starts_with(l.url, '/') AND s.base_url IS NOT NULL THEN s.base_url || l.url ELSE l.url END AS abs_url
FROM shop_listings l LEFT JOIN shops s USING (source)
"""


def usable_score_rows(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings()
    return rows.filter(ops.usable_score("score")).select("row_id", "score")


USABLE_SCORE_ROWS_SQL = f"""
SELECT row_id, score FROM shop_listings
WHERE score IS NOT NULL
  AND lower(regexp_replace(score, '^{_WS}+|{_WS}+$', '', 'g')) NOT IN ('', 'n/a', 'na', 'null', 'none')
"""


def detail_links(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings().filter(F.col("name").isNotNull())
    return rows.select(
        "row_id",
        F.concat(F.lit("/wine/"), display.uri_component("name")).alias("detail_link"),
        display.form_encode(names.clean_name_page("name")).alias("search_query"),
    )


def store_slug(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    rows = with_store_filled(t.listings(), t.shops())
    return rows.select(
        "row_id", display.style_key("store").alias("store_key"), F.lower("type").alias("type_key")
    )


STORE_SLUG_SQL = f"""
SELECT l.row_id,
  regexp_replace(lower(coalesce(l.store, s.store_name)), '{_WS}+', '-', 'g') AS store_key,
  lower(l.type) AS type_key
FROM shop_listings l LEFT JOIN shops s USING (source)
"""


def price_history(spark: SparkSession, base: str) -> DataFrame:
    """Each product's prices over all harvests, with the price before."""
    t = Tables(spark, base)
    return price_periods(t.listings(), t.shops())


PRICE_HISTORY_SQL = f"""
WITH l AS (
  SELECT source, harvest_no, row_id, regexp_replace(replace(replace(price, '€', ''), ',', '.'), '^{_WS}+|{_WS}+$', '', 'g') AS p,
    CASE WHEN starts_with(url, '/') AND base_url IS NOT NULL THEN base_url || url ELSE url END AS url
  FROM shop_listings LEFT JOIN shops USING (source) WHERE url NOT IN ('', '#')),
h AS (
  SELECT source, url, harvest_no, arg_max(CAST(p AS DOUBLE), row_id) AS price
  FROM l WHERE regexp_full_match(p, '{_DEC}') GROUP BY ALL),
c AS (SELECT *, lag(price) OVER w AS before FROM h WINDOW w AS (PARTITION BY source, url ORDER BY harvest_no)),
s AS (SELECT * FROM c WHERE before IS DISTINCT FROM price)
SELECT s.source, s.url, s.harvest_no AS from_harvest,
  (SELECT max(h.harvest_no) FROM h WHERE h.source = s.source AND h.url = s.url AND h.harvest_no < s.next_start) AS to_harvest,
  s.price, s.before AS previous_price
FROM (SELECT *, coalesce(lead(harvest_no) OVER (PARTITION BY source, url ORDER BY harvest_no), 2147483647) AS next_start FROM s) s
"""
