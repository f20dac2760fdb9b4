"""Text helpers shared by every job: Unicode-aware trimming, missing-value tokens, number parsing.

All helpers return Spark Columns built from built-in functions, so they stay inside whole-stage codegen.
Patterns are Java regular expressions; the white-space class is spelled out so that the meaning does not
depend on the JVM's regex flags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unicode white space (the White_Space property): ASCII tab..carriage return, space, next line, no-break
# space, ogham space, en quad..hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space.
WS = "[\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

# Characters that count as part of a word for whole-word matches: letters, numbers and underscore.
WORD = "[\\p{L}\\p{N}_]"
NOT_WORD_BEFORE = f"(?<!{WORD})"
NOT_WORD_AFTER = f"(?!{WORD})"

# Text values that the source files use for "no value" (compared after trimming, case-insensitively).
MISSING_TOKENS = ("", "n/a", "na", "null", "none")

# A plain decimal number: optional sign, digits with at most one '.', optional exponent.
DECIMAL_RE = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The longest leading decimal number after leading white space, as a number prefix parser reads it.
LEADING_DECIMAL_RE = f"^{WS}*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as WS, as a set of characters for the native trim.
WS_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space (including no-break space) at both ends (native, no regex)."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def squeeze_ws(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(col_of(c), f"{WS}+", " "))


def is_missing(c: Column | str) -> Column:
    """True when a text value is null, blank, or one of the missing-value tokens."""
    v = col_of(c)
    return v.isNull() | F.lower(utrim(v)).isin(*MISSING_TOKENS)


def present_or_null(c: Column | str) -> Column:
    """Trimmed text, or null when the value is missing."""
    return F.when(is_missing(c), F.lit(None).cast("string")).otherwise(utrim(c))


def read_decimal(c: Column | str) -> Column:
    """Read text as a double when it is exactly a plain decimal number, else null."""
    v = col_of(c)
    return F.when(v.rlike(DECIMAL_RE), v.try_cast("double"))


def parse_price_server(c: Column | str) -> Column:
    """Server price: drop every euro sign, decimal comma to point, trim, then a plain decimal number."""
    cleaned = utrim(F.replace(F.replace(col_of(c), F.lit("€"), F.lit("")), F.lit(","), F.lit(".")))
    return read_decimal(cleaned)


def parse_price_client(c: Column | str) -> Column:
    """Client price: the longest decimal-number prefix after leading white space, else null."""
    lead = F.regexp_extract(col_of(c), LEADING_DECIMAL_RE, 1)
    return F.when(lead != "", lead.try_cast("double"))


def parse_score_server(c: Column | str) -> Column:
    """Score as the server reads it: trimmed text as a plain decimal number ('3,8' is unreadable)."""
    return read_decimal(utrim(c))


def parse_score_comma(c: Column | str) -> Column:
    """Score as the rating step writes it: decimal comma to point, then a plain decimal number."""
    return read_decimal(utrim(F.replace(col_of(c), F.lit(","), F.lit("."))))


def nfc(c: Column | str) -> Column:
    """Unicode NFC normalisation (Spark has no built-in for it, so an Arrow-batched helper)."""
    return _nfc_udf(col_of(c))


@F.pandas_udf(T.StringType())
def _nfc_udf(s):
    import unicodedata

    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
