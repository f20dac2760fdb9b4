"""Quality rules whose limits follow each language and source instead of being fixed.

Mergeable quantile sketches (KLL) of several measures are built per language and source. A text fails when a
measure lies far outside what is usual for its group: beyond the median by more than REACH times the distance
from the median to the lowest tenth, or times a least spread if that is larger. The quantiles of a
group are blended with those of its whole language, whose weight falls smoothly as the group grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.storage import saved
from cuvee.llm.text_features import with_counts

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: In a group of so many texts its own quantiles and those of its language weigh the same.
EVEN_GROUP = 200
REACH = 4.0


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def measures() -> dict[str, tuple[Column, float, bool]]:
    """Measure -> (its value, the least spread that is assumed, whether low values fail too)."""
    return {
        "symbol_share": (_share("n_symbols", "word_chars"), 0.01, False),
        "dup_line_share": (_share("n_dup_lines", "n_lines"), 0.1, False),
        "repeat_share": (_share("n_repeat_words", "n_words"), 0.06, False),
        "echo_share": (_share("n_echo_words", "n_words"), 0.05, False),
        "word_length": (_share("word_chars", "n_words"), 1.0, True),
    }


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, failed_measures.

    docs needs doc_id, text, lang and source; other columns are ignored. base_failed: fewer than 20 words, or over
    30 % of them in repeated runs of eight. Null and empty texts have no words and fail. Null languages and sources
    form groups of their own. Repeated rows are judged row by row. An empty table gives an empty result.
    """
    own = measures()
    counts = saved(with_counts(docs, ["doc_id", "lang", "source"]), "quality-counts")
    rows = counts.withColumns({m: v for m, (v, _, _) in own.items()} | {
        "lang_key": F.coalesce("lang", F.lit("")), "source_key": F.coalesce("source", F.lit(""))
    })
    # texts without words say nothing about their group
    groups = rows.filter("n_words > 0").groupBy("lang_key", "source_key").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in own]
    )
    langs = groups.groupBy("lang_key").agg(*[F.kll_merge_agg_double(m).alias(f"{m}_lang") for m in own])
    limits = groups.join(langs, "lang_key")
    own_weight = F.col("n") / (F.col("n") + EVEN_GROUP)
    for m, (_, least, both) in own.items():
        low, mid = (
            own_weight * F.kll_sketch_get_quantile_double(m, F.lit(q)) + (1 - own_weight) * F.kll_sketch_get_quantile_double(f"{m}_lang", F.lit(q))
            for q in (0.1, 0.5)
        )
        limits = limits.withColumn(f"{m}_q", F.struct(low.alias("low"), mid.alias("mid")))
        q = F.col(f"{m}_q")
        # high values may themselves be junk, so the spread comes from the side where junk doesn't lie
        spread = REACH * F.greatest(q["mid"] - q["low"], F.lit(least))
        limits = limits.withColumn(f"{m}_max", q["mid"] + spread).withColumn(f"{m}_min", q["mid"] - spread if both else F.lit(float("-inf")))
    limits = limits.select("lang_key", "source_key", *[f"{m}_{end}" for m in own for end in ("min", "max")])

    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    failed = F.array_compact(F.array(*[F.when((F.col(m) > F.col(f"{m}_max")) | (F.col(m) < F.col(f"{m}_min")), F.lit(m)) for m in own]))
    return (
        rows.join(limits, ["lang_key", "source_key"], "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"), failed.alias("failed_measures"))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_measures") == 0))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_measures")
    )


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdicts of all documents."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
