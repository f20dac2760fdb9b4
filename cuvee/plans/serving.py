"""Serving jobs: filters, sort orders, pages, lookups and the two composed catalogue queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuvee.functions.text import parse_price_server, parse_score_server
from cuvee.operators import notes, serving
from cuvee.operators.ordering import with_position
from cuvee.plans.common import Tables, default_device, default_name, default_store
from cuvee.plans.notes import _FOLD, _SERVER
from cuvee.plans.sql_parts import WS, decimal, trim_ws

_PRICE_SERVER = decimal(trim_ws("replace(replace(price, '€', ''), ',', '.')"))
_SCORE_SERVER = decimal(trim_ws("score"))
_LEAD = f"'^{WS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'"


def _client_num(x: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract({x}, {_LEAD}, 1), '') AS DOUBLE)"


# ---- filters -----------------------------------------------------------------------------------------


def store_filter_server(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    s = default_store(t) if store is None else store
    return serving.store_filter_server(t.listings(), s).select("row_id", "store")


STORE_FILTER_SERVER_SQL = """
SELECT row_id, store FROM shop_listings
WHERE lower(coalesce(store, '')) =
  lower((SELECT store_name FROM shops WHERE store_name IS NOT NULL ORDER BY source_rank LIMIT 1))
"""


def text_search(spark: SparkSession, base: str, term: str = "Rosé") -> DataFrame:
    return serving.text_search(Tables(spark, base).listings(), term).select("row_id", "name")


TEXT_SEARCH_SQL = """
SELECT row_id, name FROM shop_listings
WHERE coalesce(contains(lower(name), lower('Rosé')), false) OR coalesce(contains(lower(type), lower('Rosé')), false)
   OR coalesce(contains(lower(store), lower('Rosé')), false)
"""


def type_filter(spark: SparkSession, base: str, wine_type: str = "red") -> DataFrame:
    return serving.type_filter(Tables(spark, base).listings(), wine_type).select("row_id", "type")


TYPE_FILTER_SQL = "SELECT row_id, type FROM shop_listings WHERE lower(type) = 'red'"

# ---- server sort orders ------------------------------------------------------------------------------


def sort_price_low(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings().select("row_id", "price")
    order = serving.server_order("price-low", parse_price_server("price"), None)
    return with_position(rows, order).select("pos", "row_id", "price")


SORT_PRICE_LOW_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce({_PRICE_SERVER}, 99999.0), row_id) AS pos, row_id, price
FROM shop_listings
"""


def sort_price_high(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings().select("row_id", "price")
    order = serving.server_order("price-high", parse_price_server("price"), None)
    return with_position(rows, order).select("pos", "row_id", "price")


SORT_PRICE_HIGH_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce({_PRICE_SERVER}, 0.0) DESC, row_id) AS pos, row_id, price
FROM shop_listings
"""


def sort_score(spark: SparkSession, base: str) -> DataFrame:
    rows = Tables(spark, base).listings().select("row_id", "score")
    order = serving.server_order("score", None, parse_score_server("score"))
    return with_position(rows, order).select("pos", "row_id", "score")


SORT_SCORE_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce({_SCORE_SERVER}, 0.0) DESC, row_id) AS pos, row_id, score
FROM shop_listings
"""


def page_slice(spark: SparkSession, base: str, page_no: int = 2) -> DataFrame:
    """One page of 50 rows of the server price-low order, with whether more rows follow."""
    rows = Tables(spark, base).listings().select("row_id", "price")
    order = serving.server_order("price-low", parse_price_server("price"), None)
    return serving.page_rows(rows, order, page_no).select("pos", "row_id", "has_more")


PAGE_SLICE_SQL = f"""
SELECT pos, row_id, 100 < (SELECT count(*) FROM shop_listings) AS has_more
FROM ({SORT_PRICE_LOW_SQL}) WHERE pos BETWEEN 51 AND 100
"""

# ---- device view order -------------------------------------------------------------------------------


def client_sort(spark: SparkSession, base: str, sort: str = "price-low", device_id: int | None = None) -> DataFrame:
    t = Tables(spark, base)
    device = default_device(t) if device_id is None else device_id
    rows = t.listings().select("row_id", "name", "price", "score")
    if sort == "personal":
        rows = notes.attach_personal(rows, notes.reset_aware_fold(t.note_events()), device)
    return with_position(rows, serving.client_order(sort)).select("pos", "row_id")


CLIENT_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY {_client_num('price')} ASC NULLS LAST, row_id) AS pos, row_id
FROM shop_listings
"""

# ---- lookups and composed queries --------------------------------------------------------------------


def lookup_by_name(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    n = default_name(t) if name is None else name
    first = serving.lookup_first(t.listings(), n, ("price", "score"))
    with_notes = notes.attach_server_notes(first, notes.server_notes(t.note_events()))
    return with_notes.select("row_id", "name", "price", "score", "pairings", "description")


LOOKUP_BY_NAME_SQL = f"""
WITH f AS (SELECT row_id, name, price, score FROM shop_listings
  WHERE name = (SELECT name FROM shop_listings WHERE name IS NOT NULL ORDER BY row_id LIMIT 1)
  ORDER BY row_id LIMIT 1)
SELECT f.row_id, f.name, f.price, f.score,
  CASE WHEN s.name IS NULL THEN []::VARCHAR[] ELSE s.pairings END AS pairings,
  CASE WHEN s.name IS NULL THEN '' ELSE s.description END AS description
FROM f LEFT JOIN ({_SERVER}) s ON f.name = s.name
"""


def serve_catalogue_api(spark: SparkSession, base: str, store: str = "all", sort: str = "price-low") -> DataFrame:
    t = Tables(spark, base)
    return serving.serve_catalogue(t.listings(), t.shops(), notes.server_notes(t.note_events()), store, sort)


_SERVER_ROWS = f"""
WITH fs AS (
  SELECT * FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.url ORDER BY s.source_rank, l.row_id) AS rn
    FROM shop_listings l JOIN shops s USING (source)
    WHERE l.source IN ('vinoport', 'kelderhuis') AND (l.url IS NULL OR l.url <> '#'))
  WHERE rn = 1)
SELECT fs.row_id, fs.name, s.store_name AS store, fs.price, fs.score, fs.type,
  CASE WHEN n.name IS NULL THEN []::VARCHAR[] ELSE n.pairings END AS pairings,
  CASE WHEN n.name IS NULL THEN '' ELSE n.description END AS description
FROM fs JOIN shops s USING (source) LEFT JOIN ({_SERVER}) n ON fs.name = n.name
"""

SERVE_CATALOGUE_API_SQL = f"""
SELECT row_number() OVER (ORDER BY coalesce({_PRICE_SERVER}, 99999.0), row_id) AS pos,
  row_id, name, store, price, score, pairings, description
FROM ({_SERVER_ROWS})
"""


def client_catalogue_view(
    spark: SparkSession,
    base: str,
    device_id: int | None = None,
    store: str = "all",
    sort: str = "price-low",
    term: str = "",
    wine_type: str = "all",
    pairing: str | None = None,
    page_no: int = 1,
) -> DataFrame:
    t = Tables(spark, base)
    device = default_device(t) if device_id is None else device_id
    ev = t.note_events()
    return serving.client_view(
        t.listings(),
        t.shops(),
        notes.server_notes(ev),
        notes.reset_aware_fold(ev),
        device,
        store=store,
        sort=sort,
        term=term,
        wine_type=wine_type,
        pairing=pairing,
        page_no=page_no,
    )


CLIENT_CATALOGUE_VIEW_SQL = f"""
WITH r AS ({_SERVER_ROWS}),
d AS (SELECT * FROM ({_FOLD}) WHERE device_id = (SELECT min(device_id) FROM note_events)),
v AS (
  SELECT r.row_id, r.name, r.store, r.price, r.score,
    CASE WHEN dn.name IS NOT NULL THEN coalesce(dn.pairings, []::VARCHAR[]) ELSE r.pairings END AS pairings,
    coalesce(dr.rating, 0)::INTEGER AS personal
  FROM r LEFT JOIN (SELECT * FROM d WHERE kind = 'notes') dn ON r.name = dn.name
  LEFT JOIN (SELECT * FROM d WHERE kind = 'rating') dr ON r.name = dr.name),
o AS (SELECT row_number() OVER (ORDER BY {_client_num('price')} ASC NULLS LAST, row_id) AS pos, * FROM v)
SELECT pos, row_id, name, store, price, score, pairings, personal FROM o WHERE pos <= 50
"""

