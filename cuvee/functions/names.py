"""Product-name functions: ordered substring classifiers, search-name cleaners and vintage year.

Rules are data (ordered lists of (label, substrings)), so a user can extend them; the generic
`classify` turns them into one chained CASE expression that Catalyst evaluates in codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cuvee.functions.text import NOT_WORD_AFTER, NOT_WORD_BEFORE, WS, col_of, squeeze_ws

# Wine type rules, tried in this order on the lower-cased name; the first group with a member that is
# a substring wins.
TYPE_RULES: list[tuple[str, list[str]]] = [
    ("Red", ["rouge", "red", "merlot", "cabernet", "syrah", "pinot noir"]),
    ("White", ["blanc", "white", "chardonnay", "sauvignon"]),
    ("Rosé", ["rosé", "rose"]),
    ("Sparkling", ["champagne", "cava", "prosecco", "sparkling", "crémant"]),
]
TYPE_DEFAULT = "Other"

# Bottle size rules, tried in this order on the lower-cased name.
SIZE_RULES: list[tuple[str, list[str]]] = [
    ("25cl", ["25cl", "25 cl"]),
    ("Box", ["3 l", "3l", "bib", "box", "bag in box"]),
    ("75cl", ["75cl", "75 cl"]),
]
SIZE_DEFAULT = "Other"

# Volume words removed from a name before a page search (whole words, case-insensitive).
PAGE_VOLUME_WORDS = ["75cl", "750ml", "1L", "1.5L", "3L", "Bag in Box", "Bib"]


def classify(name: Column | str, rules: Sequence[tuple[str, Sequence[str]]], default: str) -> Column:
    """First label whose substrings occur in lower(name); `default` when none does or name is null."""
    low = F.lower(col_of(name))
    expr = None
    for label, needles in rules:
        cond = None
        for n in needles:
            c = low.contains(F.lit(n))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.coalesce(expr.otherwise(F.lit(None)), F.lit(default)) if expr is not None else F.lit(default)


def wine_type(name: Column | str) -> Column:
    return classify(name, TYPE_RULES, TYPE_DEFAULT)


def bottle_size(name: Column | str) -> Column:
    return classify(name, SIZE_RULES, SIZE_DEFAULT)


def _escape(word: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in word)


_PAGE_VOLUME_RE = (
    "(?iu)" + NOT_WORD_BEFORE + "(?:" + "|".join(_escape(w) for w in PAGE_VOLUME_WORDS) + ")" + NOT_WORD_AFTER
)
_ALCOHOL_RE = "(?iu)" + NOT_WORD_BEFORE + "\\p{Nd}+(?:\\.\\p{Nd}+)?%" + WS + "*alc" + NOT_WORD_AFTER
_API_VOLUME_RE = "(?iu)" + NOT_WORD_BEFORE + "\\p{Nd}+" + WS + "*(?:cl|ml|l)" + NOT_WORD_AFTER
_YEAR_RE = NOT_WORD_BEFORE + "(?:19|20)\\p{Nd}{2}" + NOT_WORD_AFTER


def clean_name_page(name: Column | str) -> Column:
    """Name for a page search: drop volume words, then alcohol percentages, then squeeze white space."""
    n = F.regexp_replace(col_of(name), _PAGE_VOLUME_RE, "")
    n = F.regexp_replace(n, _ALCOHOL_RE, "")
    return squeeze_ws(n)


def clean_name_api(name: Column | str) -> Column:
    """Name for an API search: drop number-plus-unit volume tokens, then squeeze white space."""
    return squeeze_ws(F.regexp_replace(col_of(name), _API_VOLUME_RE, ""))


def vintage_year(name: Column | str) -> Column:
    """First whole-word four-digit year starting 19 or 20, as text; null when absent."""
    return F.nullif(F.regexp_extract(col_of(name), f"({_YEAR_RE})", 1), F.lit(""))


def years_conflict(a: Column, b: Column) -> Column:
    """True when both years are present and differ."""
    return a.isNotNull() & b.isNotNull() & (a != b)
