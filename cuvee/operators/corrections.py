"""Manual corrections: compact the returned worklists to one value per product name, apply them to every
listing row of that name, and report what changed.

Both correction sets are merged into one table keyed by name before the join, so each listing row is
joined once and no name fans out. The correction table is one row per corrected name; adaptive
execution broadcasts it when its runtime size is small and falls back to a sort-merge join with
skew splitting of hot names when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuvee.sources.tables import LISTING_SCHEMA

from cuvee.functions.text import utrim


def _return_order():
    return F.struct("returned_at", "return_id")


def pick_score_corrections(returns: DataFrame) -> DataFrame:
    """name, score: per exact name the value of its last returned no-rating row that gives one.

    A row gives its trimmed corrected value when that is non-empty and not '0', else its trimmed
    current value under the same rule, else nothing.
    """
    c = utrim(F.coalesce("corrected_value", F.lit("")))
    k = utrim("current_value")
    value = F.when((c != "") & (c != "0"), c).when((k != "") & (k != "0"), k)
    rows = returns.filter(F.col("worklist") == "no_rating").withColumn("_v", value)
    picked = rows.groupBy("name").agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), _return_order())).alias("score"))
    return picked.filter(F.col("score").isNotNull())


def pick_type_corrections(returns: DataFrame) -> DataFrame:
    """name, type: per exact name the value of its last returned other-type row that gives one.

    A row gives its trimmed corrected value when non-empty, else its trimmed current value unless that
    is empty or 'other' (any case).
    """
    c = utrim(F.coalesce("corrected_value", F.lit("")))
    k = utrim("current_value")
    value = F.when(c != "", c).when((k != "") & (F.lower(k) != "other"), k)
    rows = returns.filter(F.col("worklist") == "other_type").withColumn("_v", value)
    picked = rows.groupBy("name").agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), _return_order())).alias("type"))
    return picked.filter(F.col("type").isNotNull())


def correction_table(score_corrections: DataFrame, type_corrections: DataFrame) -> DataFrame:
    """One row per corrected name: corr_type and corr_score (null when that field has no correction)."""
    t = type_corrections.select("name", F.col("type").alias("corr_type"))
    s = score_corrections.select("name", F.col("score").alias("corr_score"))
    return t.join(s, "name", "full")


def apply_corrections(listings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every listing row with new_type/new_score and whether each changed (as text; null old differs)."""
    # the exchange between the corrections' grouping and this join lets Spark split a very frequent name
    corrections = corrections.filter("name is not null").withColumn("name", F.coalesce("name", F.lit("")))
    j = listings.join(corrections, "name", "left")
    type_changed = F.col("corr_type").isNotNull() & ~F.col("type").eqNullSafe(F.col("corr_type"))
    score_changed = F.col("corr_score").isNotNull() & ~F.col("score").eqNullSafe(F.col("corr_score"))
    return j.select(
        *listings.columns,
        F.coalesce("corr_type", "type").alias("new_type"),
        F.coalesce("corr_score", "score").alias("new_score"),
        type_changed.alias("type_changed"),
        score_changed.alias("score_changed"),
    )


def change_log(applied: DataFrame) -> DataFrame:
    """One row per changed field: row_id, source, name, field, old_value, new_value."""
    stacked = applied.select(
        "row_id",
        "source",
        "name",
        F.expr(
            "stack(2, 'type', type, new_type, type_changed, 'score', score, new_score, score_changed)"
            " as (field, old_value, new_value, changed)"
        ),
    )
    return stacked.filter("changed").drop("changed")


def change_counts(applied: DataFrame) -> DataFrame:
    """Type and score changes per source, and a total row with source null."""
    g = applied.rollup("source").agg(
        F.count_if("type_changed").alias("type_changes"), F.count_if("score_changed").alias("score_changes")
    )
    return g.withColumn("changes", F.col("type_changes") + F.col("score_changes"))


def corrected_listings(applied: DataFrame) -> DataFrame:
    """The listing rows, with their new type and score, of all sources in which a row changed."""
    changed = applied.filter(F.col("type_changed") | F.col("score_changed")).select("source").distinct()
    rows = applied.join(F.broadcast(changed), "source", "left_semi")
    new = {"type": F.col("new_type").alias("type"), "score": F.col("new_score").alias("score")}
    return rows.select([new.get(c, F.col(c)) for c in LISTING_SCHEMA.names])


def affected_rows(listings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Listing rows whose exact name has any correction, changed or not (a semi-join)."""
    return listings.join(corrections.select("name"), "name", "left_semi")


def correct_published_scores(catalogue: DataFrame, score_corrections: DataFrame) -> DataFrame:
    """Apply score corrections (never types) to the published catalogue; old null reads as 'N/A'."""
    j = catalogue.join(score_corrections.select("name", F.col("score").alias("corr")), "name", "left")
    old = F.coalesce(F.col("score"), F.lit("N/A"))
    return j.select(
        *catalogue.columns,
        F.coalesce("corr", old).alias("new_score"),
        (F.col("corr").isNotNull() & (F.col("corr") != old)).alias("changed"),
    )
