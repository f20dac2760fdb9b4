"""Score carry-forward from older harvests and the lookup worklist of names that still need a rating.

Older scores are compacted to one row per name (the usable score of the greatest row_id, by max_by,
which aggregates map-side) before they meet the new harvest in one left join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuvee.operators.listings import usable_score
from cuvee.sources.tables import LISTING_TEXT_COLUMNS


def last_usable_scores(rows: DataFrame, keys: tuple[str, ...] = ("name",)) -> DataFrame:
    """Per key: the usable score of the row with the greatest row_id."""
    ok = rows.filter(usable_score("score") & F.col("name").isNotNull())
    return ok.groupBy(*keys).agg(F.max_by("score", "row_id").alias("carried"))


def carry_forward(listings: DataFrame, harvest_no: int) -> DataFrame:
    """Rows of harvest h with the last usable score their name had in any older harvest."""
    new = listings.filter(F.col("harvest_no") == harvest_no)
    old = last_usable_scores(listings.filter(F.col("harvest_no") < harvest_no))
    j = new.join(old, "name", "left")
    return j.select(
        "row_id", "name", F.coalesce("carried", "score").alias("score"), F.col("carried").isNotNull().alias("carried")
    )


def todo_worklist(listings: DataFrame, harvest_no: int) -> DataFrame:
    """Rows of harvest h whose name has no usable score in older harvests (null names always kept)."""
    new = listings.filter(F.col("harvest_no") == harvest_no)
    known = last_usable_scores(listings.filter(F.col("harvest_no") < harvest_no)).select("name")
    return new.join(known, "name", "left_anti").select("row_id", "name")


def worklist_estimate(listings: DataFrame, harvest_no: int, seconds_per_lookup: float = 5.0) -> DataFrame:
    """known names, worklist rows, and the minutes a lookup run takes at `seconds_per_lookup` each."""
    known = last_usable_scores(listings.filter(F.col("harvest_no") < harvest_no)).select(F.lit("k").alias("t"))
    todo = todo_worklist(listings, harvest_no).select(F.lit("t").alias("t"))
    counts = known.unionByName(todo).agg(
        F.count_if(F.col("t") == "k").alias("known"), F.count_if(F.col("t") == "t").alias("todo")
    )
    return counts.withColumn("minutes", F.col("todo") * F.lit(seconds_per_lookup) / F.lit(60.0))


def latest_two_harvests(listings: DataFrame) -> DataFrame:
    """Per source: its newest harvest_no (latest) and the largest one below it (previous, may be null).

    Built from distinct (source, harvest) pairs, a table of sources x harvests rows.
    """
    pairs = listings.select("source", "harvest_no").distinct()
    w = Window.partitionBy("source").orderBy(F.col("harvest_no").desc())
    ranked = pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    return ranked.groupBy("source").agg(
        F.max(F.when(F.col("_r") == 1, F.col("harvest_no"))).alias("latest"),
        F.max(F.when(F.col("_r") == 2, F.col("harvest_no"))).alias("previous"),
    )


EXPORT_COLUMNS = ["source", *LISTING_TEXT_COLUMNS]


def export_with_carried_scores(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per source, its latest harvest with the previous harvest's usable scores carried by exact name
    (else 'N/A'), then whole-row duplicates dropped keeping the smallest row_id.

    Returns (export rows, per-row flags before dedupe: row_id, source, carried) for reporting.
    """
    h = latest_two_harvests(listings)  # one row per source
    oldest = h.agg(F.min(F.coalesce("previous", "latest"))).first()[0]
    tagged = listings.filter(F.col("harvest_no") >= F.lit(oldest)).join(F.broadcast(h), "source")
    new = tagged.filter(F.col("harvest_no") == F.col("latest"))
    old = last_usable_scores(tagged.filter(F.col("harvest_no") == F.col("previous")), ("source", "name"))
    carried = new.join(old, ["source", "name"], "left").withColumn(
        "score", F.coalesce(F.col("carried"), F.lit("N/A"))
    )
    flags = carried.select("row_id", "source", F.col("carried").isNotNull().alias("carried"))
    kept = carried.groupBy(*EXPORT_COLUMNS).agg(F.min("row_id").alias("row_id"))
    return kept.select("row_id", *EXPORT_COLUMNS), flags


def export_report(flags: DataFrame, kept: DataFrame) -> DataFrame:
    """Per source: rows of the latest harvest, rows with a carried score, duplicates removed, rows kept."""
    f = flags.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.count_if("carried").alias("carried"))
    k = kept.groupBy("source").agg(F.count(F.lit(1)).alias("kept"))
    j = f.join(k, "source", "left")
    return j.select(
        "source", "rows", "carried", (F.col("rows") - F.col("kept")).alias("removed_duplicates"), "kept"
    )
