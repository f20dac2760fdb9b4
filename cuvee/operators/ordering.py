"""Global ordering helpers: dense 1-based positions, pages and first-k without a single-task sort.

`with_position` numbers rows in a total order the way a data-parallel engine must: range-partition on
the order, sort inside each partition, take each row's index inside its partition, and add the row count
of all earlier partitions. The only data that meets in one place is one count per partition. The numbered
rows are checkpointed, since a second evaluation could draw other range bounds and deal them differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuvee.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Add `name` = 1-based position of each row in `order`, which must be a total order."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ids = ranged.withColumn("_mid", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftrightunsigned("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    shared_dir(df.sparkSession)
    ids = ids.checkpoint()
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so the offsets table is bounded by the partition count
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = ids.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_local") + 1)
    return out.drop("_mid", "_part", "_local", "_offset")


def page(df: DataFrame, order: Sequence[Column], page_no: int, size: int = 50, name: str = "pos") -> DataFrame:
    """Rows at positions [size*(page_no-1)+1, size*page_no] of `order`, with their 1-based position.

    Uses a bounded top-k (ORDER BY ... LIMIT/OFFSET), so only page_no*size rows per task are kept.
    """
    start = size * (page_no - 1)
    rows = df.orderBy(*order).offset(start).limit(size)
    w = Window.orderBy(*order)
    return rows.withColumn(name, F.row_number().over(w) + F.lit(start).cast("long"))


def first_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The k first rows of `order` (a top-k report)."""
    return df.orderBy(*order).limit(k)
