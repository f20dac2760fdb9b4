"""Shared fragments of the DuckDB reference SQL: the same trimming, missing-value and number rules the
Spark jobs use, spelled in SQL so the reference queries state results independently of the library."""

# Unicode white space class (RE2 syntax).
WS = "[\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
DECIMAL = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
LISTING_CONTENT = "harvest_no, harvested_at, source, store, name, price, url, image_url, type, size, score"


def trim_ws(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def missing(x: str) -> str:
    return f"({x} IS NULL OR lower({trim_ws(x)}) IN ('', 'n/a', 'na', 'null', 'none'))"


def decimal(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '{DECIMAL}') THEN TRY_CAST({x} AS DOUBLE) END"


def price_num(x: str) -> str:
    cleaned = trim_ws(f"replace(replace({x}, '€', ''), ',', '.')")
    return f"CASE WHEN NOT {missing(x)} THEN {decimal(cleaned)} END"


def score_num(x: str) -> str:
    cleaned = trim_ws(f"replace({x}, ',', '.')")
    return f"CASE WHEN NOT {missing(x)} THEN {decimal(cleaned)} END"


# The newest harvest's rows of non-fallback sources with store filled from the shops table.
CURRENT_CATALOGUE = f"""
SELECT l.row_id, l.harvest_no, l.source, coalesce(l.store, s.store_name) AS store, l.name, l.price, l.url,
  l.image_url, l.type, l.size, l.score, {price_num('l.price')} AS price_num, {score_num('l.score')} AS score_num
FROM shop_listings l JOIN shops s USING (source)
WHERE NOT s.is_fallback AND l.harvest_no = (SELECT max(harvest_no) FROM shop_listings)
"""

SCORE_CORRECTIONS = f"""
SELECT name, last(val ORDER BY returned_at, return_id) AS score FROM (
  SELECT name, returned_at, return_id,
    CASE WHEN c <> '' AND c <> '0' THEN c WHEN k <> '' AND k <> '0' THEN k END AS val
  FROM (SELECT name, returned_at, return_id, {trim_ws("coalesce(corrected_value, '')")} AS c,
          {trim_ws('current_value')} AS k
        FROM worklist_returns WHERE worklist = 'no_rating'))
WHERE val IS NOT NULL GROUP BY name
"""

TYPE_CORRECTIONS = f"""
SELECT name, last(val ORDER BY returned_at, return_id) AS type FROM (
  SELECT name, returned_at, return_id,
    CASE WHEN c <> '' THEN c WHEN k <> '' AND lower(k) <> 'other' THEN k END AS val
  FROM (SELECT name, returned_at, return_id, {trim_ws("coalesce(corrected_value, '')")} AS c,
          {trim_ws('current_value')} AS k
        FROM worklist_returns WHERE worklist = 'other_type'))
WHERE val IS NOT NULL GROUP BY name
"""

APPLIED_CORRECTIONS = f"""
SELECT l.row_id, l.source, l.name, l.type, l.score,
  coalesce(t.type, l.type) AS new_type, coalesce(s.score, l.score) AS new_score,
  (t.type IS NOT NULL AND l.type IS DISTINCT FROM t.type) AS type_changed,
  (s.score IS NOT NULL AND l.score IS DISTINCT FROM s.score) AS score_changed
FROM shop_listings l
LEFT JOIN ({TYPE_CORRECTIONS}) t ON l.name = t.name
LEFT JOIN ({SCORE_CORRECTIONS}) s ON l.name = s.name
"""
