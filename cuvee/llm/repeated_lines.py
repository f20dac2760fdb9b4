"""Removes runs of lines that stand in an earlier text already, by a suffix array over line ids.

Every line that isn't blank starts a suffix: the line ids from there to the end of its text. Prefix doubling sorts
the suffixes by their first line, then by two, four and so on, each round ranking the pairs of ranks that the round
before gave. Suffixes of equal rank share a prefix of that many lines: they are an interval of the suffix array whose
longest common prefix is at least that long. Sorting stops at four lines, where every repeated run counts, as longer
ones are covered by such intervals line by line. Runs of one, two and three lines are judged by their total length. In
each interval the first copy stays.

A short line by itself may repeat by chance. It counts if so many texts share it that it must be boilerplate.

All steps are joins and aggregations of DataFrames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.storage import saved

#: A repeated run of up to three lines is removed if it has so many characters in all, a longer one always.
MIN_RUN_CHARS = 50
#: A shorter line by itself is removed if one in so many texts has it, and at least MIN_TEXTS.
TEXTS_PER_COPY, MIN_TEXTS = 1000, 10
#: Shorter ones than this, such as closing brackets, are parts of many texts in their own right.
MIN_SHARED_CHARS = 8


def _row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def line_table(docs: DataFrame) -> DataFrame:
    """at (doc_id, row key, number among the lines that aren't blank), line_no, chars and rank (the id) of each line."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("no"), x.alias("line"))), lambda x: F.trim(x["line"]) != "")
    rows = docs.select("doc_id", _row_key(docs).alias("row"), F.posexplode(lines).alias("n", "of"))
    return rows.select("doc_id", "row", "n", F.col("of.no").alias("line_no"), F.length("of.line").alias("chars"), F.xxhash64("of.line").alias("rank"))


def joined(runs: DataFrame, later: DataFrame, lines: int) -> DataFrame:
    """Ranks runs of so many lines together with the later ones that follow them; those that no other equals are settled and go."""
    after = later.select("row", (F.col("n") - lines).alias("n"), F.col("rank").alias("next"), F.col("chars").alias("more"))
    pairs = runs.join(after, ["row", "n"])
    shared = pairs.groupBy("rank", "next").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    # ids rise with the sorted order, from one partition to the next
    ranked = shared.orderBy("rank", "next").select("rank", "next", F.monotonically_increasing_id().alias("new")).checkpoint()
    return pairs.join(ranked, ["rank", "next"]).select("doc_id", "row", "n", (F.col("chars") + F.col("more")).alias("chars"), F.col("new").alias("rank"))


def _later_copies(suffixes: DataFrame) -> DataFrame:
    """row and n of the suffixes that aren't the first of their rank."""
    at = F.struct("doc_id", "row", "n")
    first = suffixes.groupBy("rank").agg(F.min(at).alias("first")).select(F.coalesce("rank", F.lit(0)).alias("rank"), "first")
    return suffixes.join(first, "rank").filter(at > F.col("first")).select("row", "n")


def _widespread(lines: DataFrame, texts: int) -> DataFrame:
    """The short lines that very many of the texts share."""
    short = lines.filter(F.col("chars").between(MIN_SHARED_CHARS, MIN_RUN_CHARS - 1))
    copies = short.select("rank", "row").distinct().groupBy("rank").agg(F.count(F.lit(1)).alias("texts"))
    common = copies.filter(F.col("texts") >= max(MIN_TEXTS, texts / TEXTS_PER_COPY)).select(F.coalesce("rank", F.lit(0)).alias("rank"))
    return short.join(common, "rank")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """row (the key of a text) and drop, the numbers of the lines in it that an earlier text or place has already."""
    lines = saved(line_table(docs), "lines")
    shared = lines.groupBy("rank").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1").select(F.coalesce("rank", F.lit(0)).alias("rank"))
    # a run that is repeated has repeated lines only; equal rows of the input count once
    suffixes = saved(lines.join(shared, "rank").distinct(), "repeated-lines")
    texts = lines.select("row").distinct().count()
    two = saved(joined(suffixes, suffixes, 1), "repeated-pairs")
    runs = {1: suffixes, 2: two, 3: joined(two, suffixes, 2)}
    found = [(size, run.filter(F.col("chars") >= MIN_RUN_CHARS)) for size, run in runs.items()]
    found += [(1, _widespread(suffixes, texts)), (4, joined(two, two, 2))]
    covered = [_later_copies(run).select("row", F.explode(F.sequence(F.col("n"), F.col("n") + size - 1)).alias("n")) for size, run in found]
    gone = reduce(DataFrame.union, covered).distinct()
    return gone.join(suffixes.select("row", "n", "line_no"), ["row", "n"]).groupBy("row").agg(F.collect_set("line_no").alias("drop"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with what each text keeps, and n_removed, the number of lines taken out of it.

    docs needs doc_id and text; its other columns stay, and one named n_removed is replaced. Texts come in the order
    of doc_id, nulls first. Blank lines don't break a run and stay. Null texts stay null, and empty ones empty. Equal
    rows are treated as one and stay equal. An empty table gives an empty result.
    """
    drops = repeated_lines(docs)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _row_key(docs).alias("row")).join(drops, "row", "left")
    # the outer transform binds the lines once for all positions
    lines = F.array(F.split("doc.text", "\n"))
    kept = F.transform(
        lines, lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "drop"), lambda i: F.get(x, i)), "\n")
    )[0]
    text = F.when(F.col("drop").isNull(), F.col("doc.text")).otherwise(kept)
    same = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return rows.select(*same, F.coalesce(F.size("drop"), F.lit(0)).alias("n_removed"))


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the line runs that an earlier document has."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "text", "n_removed")
