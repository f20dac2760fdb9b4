"""Turns raw documents into training tokens, one stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm import contamination, near_duplicates, piece_encoding, preference_quality, repeated_lines
from cuvee.llm.storage import saved


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score passes."""
    return preference_quality.passing(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line runs that an earlier one has; those with nothing else go."""
    cleaned = repeated_lines.without_repeated_lines(docs)
    cleaned = cleaned.filter((F.col("n_removed") == 0) | (F.trim("text") != "")).withColumn("n_chars", F.length("text").cast("long"))
    return cleaned.select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, with an end id, and where each piece ends in the text's bytes."""
    encoded = piece_encoding.encode_texts(docs, piece_encoding.model_path(), ["doc_id", "lang", "source", "text"])
    # the ids must give back the text
    return encoded.select("doc_id", "lang", "source", "ids", "ends", F.coalesce(F.col("decoded") == F.coalesce("text", F.lit("")), F.lit(False)).alias("exact"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", new_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", no_benchmark_items),
    ("piece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; what each one keeps is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
