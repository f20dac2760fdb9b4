"""The catalogue rebuilt from exported rows: carried scores, then matches, then what people corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.operators.listings import non_fallback, with_store_filled
from cuvee.operators.publish import with_numbers


def values_by_name(found: DataFrame, scores: DataFrame, types: DataFrame) -> DataFrame:
    """name, found, corr_score, corr_type: one row for each name that a search or a correction has a value for."""
    parts = [(found, "query_name", "found"), (scores, "name", "score"), (types, "name", "type")]
    rows = None
    for k, (part, name, value) in enumerate(parts):
        part = part.select(F.col(name).alias("name"), *[(F.col(value) if i == k else F.lit(None).cast("string")).alias(c) for i, c in enumerate(("found", "corr_score", "corr_type"))])
        rows = part if rows is None else rows.union(part)
    merged = rows.filter("name is not null").groupBy("name").agg(*[F.max(c).alias(c) for c in ("found", "corr_score", "corr_type")])
    # the exchange between this grouping and a join by name lets Spark split a very frequent name
    return merged.withColumn("name", F.coalesce("name", F.lit("")))


def rebuilt(exported: DataFrame, shops: DataFrame, values: DataFrame) -> DataFrame:
    """The exported rows of all but fallback sources with their final type and score, before the publishing fill.

    A score of 'N/A' becomes the one found by a search of the exact name; a correction replaces any score or type.
    Flags tell where the score came from: carried, matched, corrected.
    """
    rows = with_store_filled(non_fallback(exported, shops), shops).join(values, "name", "left")
    unknown = F.col("score") == "N/A"
    rows = rows.withColumns(
        {
            "carried": ~unknown,
            "matched": unknown & F.coalesce(F.col("found") != "N/A", F.lit(False)),
            "corrected": F.col("corr_score").isNotNull() | F.col("corr_type").isNotNull(),
            "type": F.coalesce("corr_type", "type"),
            "score": F.coalesce("corr_score", F.when(unknown, F.col("found")), "score"),
        }
    )
    return with_numbers(rows)


def rebuild_report(rows: DataFrame) -> DataFrame:
    """One row: how many rows there are, and how many have a carried or matched score or a correction."""
    return rows.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(c) for c in ("carried", "matched", "corrected")])
