"""Global positions and pages against a plain Python sort of the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from cuvee.operators.ordering import page, with_position


def _rows(n: int):
    rng = random.Random(11)
    # made-up prices with repeats and missing values; the id makes the order total
    return [(i, None if rng.random() < 0.1 else round(rng.uniform(1, 30), 1)) for i in range(n)]


def test_positions_follow_total_order(spark):
    rows = _rows(3000)
    df = spark.createDataFrame(rows, "id long, price double").repartition(7)
    order = [F.col("price").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.pos for r in with_position(df, order).collect()}
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0.0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(want)}


def test_page_is_a_slice_of_the_order(spark):
    rows = _rows(500)
    df = spark.createDataFrame(rows, "id long, price double").repartition(5)
    order = [F.col("price").desc_nulls_last(), F.col("id").asc()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
    got = [(r.id, r.pos) for r in page(df, order, page_no=3, size=50).orderBy("pos").collect()]
    assert got == [(r[0], 101 + i) for i, r in enumerate(want[100:150])]


def test_empty_input_has_no_positions(spark):
    df = spark.createDataFrame([], "id long, price double")
    assert with_position(df, [F.col("id")]).count() == 0
