"""Duplicate detection and removal.

Whole-row duplicates are found with one aggregation keyed on the compared columns (partial aggregation
collapses copies before the shuffle, so a product with a huge number of copies costs one row per task),
then joined back with null-safe keys where every copy needs its group's figures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators.ordering import with_position


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `cols` where null equals null; the right side's key columns are dropped."""
    renamed = right.select(
        *[F.col(c).alias(f"_k_{i}") for i, c in enumerate(cols)], *[c for c in right.columns if c not in cols]
    )
    cond = [left[c].eqNullSafe(renamed[f"_k_{i}"]) for i, c in enumerate(cols)]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_k_{i}" for i in range(len(cols))])


def group_figures(df: DataFrame, cols: Sequence[str], key: str = "row_id") -> DataFrame:
    """One row per group of rows equal on `cols`: its size and its smallest `key`."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size"), F.min(key).alias("first_row_id"))


def mark_duplicates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """row_id, dup_count (rows equal on cols, itself included), is_dup."""
    figures = group_figures(df.select(*cols, "row_id"), cols).drop("first_row_id")
    j = join_null_safe(df.select("row_id", *cols), figures, cols)
    return j.select("row_id", F.col("group_size").alias("dup_count"), (F.col("group_size") > 1).alias("is_dup"))


def duplicate_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: total rows, rows in groups of two or more, and distinct rows."""
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("unique_rows"),
    )


def duplicated_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every row that has an equal twin on `cols`, with group_size and first_row_id of its group."""
    figures = group_figures(df, cols).filter(F.col("group_size") > 1)
    return join_null_safe(df, figures, cols)


def duplicate_groups(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per name among duplicated rows: copies, price/type/size of the first row, sorted row ids."""
    dups = duplicated_rows(df, cols).filter(F.col("name").isNotNull())
    first = F.min_by(F.struct("price", "type", "size"), "row_id")
    g = dups.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"),
        first.alias("_first"),
        F.array_sort(F.collect_list("row_id")).alias("row_ids"),
    )
    return g.select("name", "count", "_first.price", "_first.type", "_first.size", "row_ids")


def duplicate_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every duplicated row with its group figures, numbered by name (nulls last) then row_id."""
    dups = duplicated_rows(df, cols).select("row_id", "name", "group_size", "first_row_id")
    ranked = with_position(dups, [F.col("name").asc_nulls_last(), F.col("row_id").asc()])
    return ranked.select("pos", "row_id", "name", "group_size", "first_row_id")


def remove_duplicates(df: DataFrame, cols: Sequence[str], key: str = "row_id") -> DataFrame:
    """One row per group of rows equal on `cols`: the one with the smallest `key`."""
    return df.groupBy(*cols).agg(F.min(key).alias(key)).select(key, *cols)


def dedupe_counts(original: DataFrame, remaining: DataFrame, by: str = "source") -> DataFrame:
    """Per `by`: original rows, remaining rows and removed rows."""
    o = original.groupBy(by).agg(F.count(F.lit(1)).alias("original"))
    r = remaining.groupBy(by).agg(F.count(F.lit(1)).alias("remaining"))
    j = o.join(r, by, "left")
    rem = F.coalesce("remaining", F.lit(0))
    return j.select(by, "original", rem.alias("remaining"), (F.col("original") - rem).alias("removed"))


def first_seen_by_url(listings: DataFrame, shops: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per url (all null urls one group), '#' dropped: the row first in (source_rank, row_id).

    An aggregation (min over a struct) instead of a window: copies of a hot url are reduced map-side.
    Returns url, row_id, source, name and the `carry` columns of the chosen row.
    """
    ranks = F.broadcast(shops.select("source", "source_rank"))  # one row per source
    rows = listings.filter(F.col("url").isNull() | (F.col("url") != "#")).join(ranks, "source")
    best = F.min(F.struct("source_rank", "row_id", "source", "name", *carry))
    g = rows.groupBy("url").agg(best.alias("b"))
    return g.select("url", "b.row_id", "b.source", "b.name", *[f"b.{c}" for c in carry])
