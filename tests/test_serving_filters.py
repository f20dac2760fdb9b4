"""Serving filters on small hand-made catalogue rows."""

from __future__ import annotations

from cuvee.operators import serving

ROWS = "id long, name string, type string, store string, pairings array<string>"


def _df(spark):
    # made-up catalogue rows for the test, with odd characters and missing fields
    return spark.createDataFrame(
        [
            (1, "Rosé 100% Bio", "Rosé", "Kelderhuis", ["Fish"]),
            (2, "Vin_rouge", "red", None, None),
            (3, "Cava Brut", "Sparkling", "kelderhuis ", ["fish"]),
            (4, None, "RED", "Druivenhal", []),
        ],
        ROWS,
    )


def ids(df):
    return sorted(r.id for r in df.collect())


def test_text_search_is_a_literal_lower_case_substring(spark):
    df = _df(spark)
    assert ids(serving.text_search(df, "100%")) == [1]
    assert ids(serving.text_search(df, "n_r")) == [2]
    assert ids(serving.text_search(df, "RED")) == [2, 4]
    assert ids(serving.text_search(df, "")) == [1, 2, 3, 4]
    assert ids(serving.text_search(df, "kelderhuis ")) == [3]


def test_type_store_and_pairing_filters(spark):
    df = _df(spark)
    assert ids(serving.type_filter(df, "Red")) == [2, 4]
    assert ids(serving.type_filter(df, "all")) == [1, 2, 3, 4]
    assert ids(serving.store_filter_server(df, "KELDERHUIS")) == [1]
    assert ids(serving.store_filter_server(df, "")) == [2]
    assert ids(serving.store_filter_client(df, "kelderhuis")) == [1]
    assert ids(serving.pairing_filter(df, "Fish")) == [1]
    assert ids(serving.pairing_filter(df, None)) == [1, 2, 3, 4]
