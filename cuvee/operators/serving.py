"""Serving views: filters, server and client sort orders, pages, point lookups, and the two composed
catalogue queries (server API and one device's client page).

Full orderings are numbered with `with_position` (range partitioned, no single-task sort); pages use a
bounded top-k (ORDER BY ... OFFSET/LIMIT) so a page request never sorts more than it returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.functions.text import parse_price_client, parse_price_server, parse_score_comma, parse_score_server
from cuvee.operators.dedupe import first_seen_by_url
from cuvee.operators.listings import shop_columns
from cuvee.operators.notes import attach_personal, attach_server_notes, override_with_device_notes
from cuvee.operators.ordering import with_position

PAGE_SIZE = 50
UNKNOWN_PRICE_LAST = 99999.0
SERVER_SOURCES = ("vinoport", "kelderhuis")


# ---- filters -----------------------------------------------------------------------------------------


def store_filter_server(df: DataFrame, store: str) -> DataFrame:
    """'all' keeps everything; else lower(store, null as '') equals lower(store) (no trimming)."""
    if store == "all":
        return df
    return df.filter(F.lower(F.coalesce(F.col("store"), F.lit(""))) == F.lower(F.lit(store)))


def store_filter_client(df: DataFrame, store: str | None) -> DataFrame:
    """'all' or empty keeps everything; else case-insensitive equality, null store dropped."""
    if not store or store == "all":
        return df
    return df.filter(F.lower("store") == F.lower(F.lit(store)))


def text_search(df: DataFrame, term: str | None, fields: Sequence[str] = ("name", "type", "store")) -> DataFrame:
    """Keep rows where lower(term) is a literal substring of a lower-cased field; empty term keeps all."""
    if not term:
        return df
    t = F.lower(F.lit(term))
    hit = None
    for f in fields:
        c = F.coalesce(F.lower(F.col(f)).contains(t), F.lit(False))
        hit = c if hit is None else hit | c
    return df.filter(hit)


def type_filter(df: DataFrame, wine_type: str | None) -> DataFrame:
    """'all' keeps everything; else lower(type) equals lower(parameter), untrimmed."""
    if wine_type is None or wine_type == "all":
        return df
    return df.filter(F.lower("type") == F.lower(F.lit(wine_type)))


def pairing_filter(df: DataFrame, pairing: str | None) -> DataFrame:
    """Keep rows whose pairings contain the tag exactly; None turns the filter off."""
    if pairing is None:
        return df
    return df.filter(F.coalesce(F.array_contains("pairings", F.lit(pairing)), F.lit(False)))


# ---- orders ------------------------------------------------------------------------------------------


def server_order(sort: str, price_num: Column, score_num: Column) -> list[Column]:
    """The server's sort keys; ties always by row_id."""
    rid = F.col("row_id").asc()
    if sort == "price-low":
        return [F.coalesce(price_num, F.lit(UNKNOWN_PRICE_LAST)).asc(), rid]
    if sort == "price-high":
        return [F.coalesce(price_num, F.lit(0.0)).desc(), rid]
    if sort == "score":
        return [F.coalesce(score_num, F.lit(0.0)).desc(), rid]
    return [rid]


def client_order(sort: str) -> list[Column]:
    """The client's sort keys: prefix-parsed numbers, unparsable values last in both directions."""
    rid = F.col("row_id").asc()
    if sort == "price-low":
        return [parse_price_client("price").asc_nulls_last(), rid]
    if sort == "price-high":
        return [parse_price_client("price").desc_nulls_last(), rid]
    if sort == "score":
        s = F.when(F.col("score").isNull() | (F.col("score") == ""), F.lit("0")).otherwise(F.col("score"))
        return [parse_price_client(s).desc_nulls_last(), rid]
    if sort == "personal":
        return [F.col("personal").desc_nulls_last(), rid]
    return [rid]


def sorted_positions(df: DataFrame, order: list[Column]) -> DataFrame:
    return with_position(df, order)


def page_rows(df: DataFrame, order: list[Column], page_no: int, size: int = PAGE_SIZE) -> DataFrame:
    """Rows of one page with `pos` and `has_more` (whether any row follows the page)."""
    start = size * (page_no - 1)
    top = df.orderBy(*order).offset(start).limit(size + 1)
    numbered = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)) + F.lit(start).cast("long"))
    numbered = numbered.withColumn("has_more", F.max("pos").over(Window.partitionBy()) > F.lit(start + size))
    return numbered.filter(F.col("pos") <= start + size)


def lookup_first(listings: DataFrame, name: str, carry: Sequence[str]) -> DataFrame:
    """The listing with the smallest row_id among those named exactly `name` (zero rows if none)."""
    hit = listings.filter(F.col("name") == F.lit(name))
    g = hit.groupBy("name").agg(F.min(F.struct("row_id", *carry)).alias("f"))
    return g.select("name", "f.*")


def preview(listings: DataFrame, harvest_no: int, k: int = 5) -> DataFrame:
    """The k rows of a harvest with the smallest row_id."""
    return listings.filter(F.col("harvest_no") == harvest_no).orderBy("row_id").limit(k)


# ---- composed queries --------------------------------------------------------------------------------


def server_rows(listings: DataFrame, shops: DataFrame, server, sources: Sequence[str] = SERVER_SOURCES) -> DataFrame:
    """First-seen-by-url rows of the served sources, store from the shops table, server notes attached."""
    base = listings.filter(F.col("source").isin(*sources))
    first = first_seen_by_url(base, shops, carry=("price", "score", "type"))
    with_store = first.join(shop_columns(shops, "store_name"), "source", "left").withColumnRenamed(
        "store_name", "store"
    )
    return attach_server_notes(with_store, server)


def serve_catalogue(
    listings: DataFrame, shops: DataFrame, server: DataFrame, store: str = "all", sort: str = "price-low"
) -> DataFrame:
    rows = store_filter_server(server_rows(listings, shops, server), store)
    order = server_order(sort, parse_price_server("price"), parse_score_comma("score"))
    ranked = with_position(rows, order)
    return ranked.select("pos", "row_id", "name", "store", "price", "score", "pairings", "description")


def client_view(
    listings: DataFrame,
    shops: DataFrame,
    server: DataFrame,
    folded: DataFrame,
    device_id,
    store: str = "all",
    sort: str = "score",
    term: str = "",
    wine_type: str = "all",
    pairing: str | None = None,
    page_no: int = 1,
) -> DataFrame:
    rows = server_rows(listings, shops, server)
    rows = override_with_device_notes(rows, folded, device_id)
    rows = attach_personal(rows, folded, device_id)
    rows = store_filter_client(rows, store)
    rows = text_search(rows, term)
    # the client sends 'all' or nothing for a filter that is off
    rows = type_filter(rows, wine_type or "all")
    rows = pairing_filter(rows, None if pairing in ("", "all") else pairing)
    page = page_rows(rows, client_order(sort), page_no)
    return page.select("pos", "row_id", "name", "store", "price", "score", "pairings", "personal")


__all__ = [
    "client_order",
    "client_view",
    "lookup_first",
    "page_rows",
    "pairing_filter",
    "parse_score_server",
    "preview",
    "serve_catalogue",
    "server_order",
    "server_rows",
    "sorted_positions",
    "store_filter_client",
    "store_filter_server",
    "text_search",
    "type_filter",
]
