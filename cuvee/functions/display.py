"""Card and link presentation: labels, star bars, style keys, link encodings and pairing tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuvee.functions.text import WS, col_of

# The fixed pairing vocabulary of the notes form, in display order.
PAIRING_VOCABULARY = ["Red meat", "White meat", "Seafood", "Fish", "Dessert"]

# Display symbol of each pairing tag.
PAIRING_SYMBOLS = {
    "Red meat": "🥩",
    "White meat": "🍗",
    "Seafood": "🦞",
    "Fish": "🐟",
    "Dessert": "🍰",
}


def price_label(price: Column | str) -> Column:
    return F.concat(F.lit("€"), F.coalesce(col_of(price), F.lit("")))


def personal_label(personal: Column | str) -> Column:
    p = col_of(personal)
    return F.when(p > 0, F.concat(p.cast("string"), F.lit("/5"))).otherwise(F.lit("Not rated"))


def star_bar(personal: Column | str) -> Column:
    n = F.least(F.greatest(F.coalesce(col_of(personal), F.lit(0)), F.lit(0)), F.lit(5))
    return F.concat(F.repeat(F.lit("★"), n), F.repeat(F.lit("☆"), F.lit(5) - n))


def style_key(c: Column | str) -> Column:
    """Lower-case text with every run of white space replaced by one '-'."""
    return F.regexp_replace(F.lower(col_of(c)), f"{WS}+", "-")


def uri_component(c: Column | str) -> Column:
    """Percent-encoding that keeps A-Z a-z 0-9 - _ . ! ~ * ' ( ) literal and writes space as %20."""
    e = F.url_encode(col_of(c))
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    for code, ch in (("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        e = F.replace(e, F.lit(code), F.lit(ch))
    return e


def form_encode(c: Column | str) -> Column:
    """Form encoding: letters, digits and _ . - ~ literal, space as '+', the rest UTF-8 percent-encoded."""
    e = F.url_encode(col_of(c))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def pairing_symbols(pairings: Column | str) -> Column:
    m = F.create_map(*[x for k, v in PAIRING_SYMBOLS.items() for x in (F.lit(k), F.lit(v))])
    return F.transform(col_of(pairings), lambda p: F.coalesce(F.try_element_at(m, p), F.lit("")))


def pairing_flags(pairings: Column | str) -> Column:
    p = F.coalesce(col_of(pairings), F.array().cast("array<string>"))
    vocab = F.array(*[F.lit(v) for v in PAIRING_VOCABULARY])
    return F.transform(vocab, lambda o: F.coalesce(F.array_contains(p, o), F.lit(False)))


def pairings_written_back(pairings: Column | str) -> Column:
    p = F.coalesce(col_of(pairings), F.array().cast("array<string>"))
    vocab = F.array(*[F.lit(v) for v in PAIRING_VOCABULARY])
    return F.filter(vocab, lambda o: F.coalesce(F.array_contains(p, o), F.lit(False)))
