"""Problem reports: rows typed Other, rows without a rating, and the two manual worklists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.functions.text import utrim
from cuvee.operators.ordering import with_position


def numbered(rows: DataFrame, name: str = "report_no") -> DataFrame:
    """Number rows 1, 2, ... by row_id."""
    return with_position(rows, [F.col("row_id").asc()], name)


def other_type_rows(listings: DataFrame) -> DataFrame:
    """Rows whose type is 'other' in any case, untrimmed, numbered by row_id."""
    rows = listings.filter(F.lower("type") == "other").select("row_id", "name", "type")
    return numbered(rows).select("report_no", "row_id", "name", "type")


def unrated_rows(listings: DataFrame) -> DataFrame:
    """Rows whose raw score is null or empty text ('0', '0.0' and 'N/A' count as rated), numbered."""
    rows = listings.filter(F.col("score").isNull() | (F.col("score") == "")).select("row_id", "name", "score")
    return numbered(rows).select("report_no", "row_id", "name", "score")


def problem_worklists(catalogue: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both worklists from the published catalogue before its fill: one row per (list, row), with the text columns in keep.

    other_type: trimmed type is 'other' in any case. no_rating: the published score reading is 0
    (null, 'N/A' and unreadable scores included).
    """
    is_other = F.coalesce(F.lower(utrim("type")) == "other", F.lit(False))
    no_rating = F.coalesce(F.col("score_num"), F.lit(0.0)) == 0
    common = [
        "row_id",
        "name",
        F.coalesce("store", F.lit("N/A")).alias("store"),
        F.coalesce("price", F.lit("N/A")).alias("price"),
    ]
    tail = [F.lit("").alias("corrected"), F.coalesce("url", F.lit("N/A")).alias("url")]
    tail += [F.coalesce(c, F.lit("N/A")).alias(c) for c in keep]
    other = catalogue.filter(is_other).select(
        F.lit("other_type").alias("list"), *common, F.coalesce("type", F.lit("Other")).alias("current"), *tail
    )
    unrated = catalogue.filter(no_rating).select(
        F.lit("no_rating").alias("list"), *common, F.coalesce("score", F.lit("")).alias("current"), *tail
    )
    return other.unionByName(unrated)


def problem_counts(catalogue: DataFrame) -> DataFrame:
    """Rows on each worklist, zero included, from one pass over the catalogue."""
    is_other = F.coalesce(F.lower(utrim("type")) == "other", F.lit(False))
    no_rating = F.coalesce(F.col("score_num"), F.lit(0.0)) == 0
    one = catalogue.agg(F.count_if(is_other).alias("o"), F.count_if(no_rating).alias("n"))
    return one.select(F.expr("stack(2, 'other_type', o, 'no_rating', n) as (list, rows)"))
