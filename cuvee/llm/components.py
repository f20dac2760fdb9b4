"""Connected components of a link table, as alternating joins and minima that never gather a node's neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the smallest node around it.

    larger: only neighbours above the node move (the node's other links stay as they are with them); else those
    below it, and the node itself.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    # the exchange between the minimum and the join lets Spark split a node with very many links
    lowest = lowest.select(F.coalesce("a", F.lit(0)).alias("a"), "low")
    if larger:
        out = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        down = both.filter("b < a")
        out = down.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        out = out.union(lowest.select("a", F.col("low").alias("b")))
    return out.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component: the smallest node that each linked node reaches, without that smallest node itself.

    links: two columns of integers. Nulls link nothing, and a link of a node to itself adds no node. Each round is checkpointed; the number of rounds
    grows with the logarithm of the largest component.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter("a != b").distinct().checkpoint()
    state = None
    while True:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
