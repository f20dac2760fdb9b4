"""Block and allow rules for web addresses that also reach a page's aliases.

Addresses are aliases when one redirects to the other, names it as canonical, or differs only in what servers
ignore (scheme, query, fragment, a closing slash or .html). Aliases form groups, the connected components of these
links. A rule decides for the addresses it fits; the others follow their group: allowed if an address in it is
allowed by a rule, else blocked if one is blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.components import components
from cuvee.llm.storage import saved

#: (verdict, host and path); a rule fits its host and all subdomains, and paths that start with its own.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*([^"'\s>]+)"""


def host(url: Column) -> Column:
    """What follows the first :// up to /, ?, # or the end, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ?, # or the end; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host_col: Column, path_col: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host_col == name) | host_col.endswith(f".{name}")) & path_col.startswith(slash + start)

    longest_first = sorted(rules, key=lambda r: -len(r[1]))
    made = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, rule in longest_first]
    return F.coalesce(*made)


def canonical(host_col: Column, path_col: Column) -> Column:
    """One address for all that differ only in scheme, query, fragment, a closing slash or .html."""
    return F.concat(host_col, F.regexp_replace(path_col, r"(?:/|\.html?|/index\.html?)$", ""))


def page_links(pages: DataFrame) -> DataFrame:
    """source, target: the address of each page, and the one that it redirects to or names as canonical."""
    found = F.array(*[F.nullif(F.regexp_extract("html", p, 1), F.lit("")) for p in (_CANONICAL, _REFRESH)])
    links = pages.filter("url is not null and html is not null").select(F.col("url").alias("source"), F.explode(found).alias("target"))
    links = links.filter("target is not null").withColumn("target", F.replace("target", F.lit("&amp;"), F.lit("&")))
    site = F.regexp_extract("source", r"(?s)^(.*?://[^/?#]*)", 1)
    absolute = F.when(F.col("target").startswith("//"), F.concat(F.regexp_extract("source", r"(?s)^(.*?:)//", 1), "target")).when(
        F.col("target").startswith("/"), F.concat(site, "target")
    ).otherwise(F.col("target"))
    return links.select("source", absolute.alias("target"))


def url_verdicts(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """page_id, host, path, rule, verdict, decided_by for each row of pages (page_id, url; others are ignored).

    links: source and target addresses that are aliases, by redirects or canonical links. decided_by tells what the
    verdict came from: rule, alias or default (allow). An address that is null or has no :// has an empty host and
    path, fits no rule, has no aliases and is allowed. Repeated rows are judged alike; an empty table gives no rows.
    """
    def parts(url: str) -> list[Column]:
        return [host(F.col(url)).alias("host"), path(F.col(url)).alias("path")]

    rows = pages.select("page_id", *parts("url"))
    fit = rule_for(F.col("host"), F.col("path"), rules)
    key = F.when(F.col("host") != "", F.xxhash64(canonical(F.col("host"), F.col("path"))))
    rows = saved(rows.select("page_id", "host", "path", fit.alias("fit"), key.alias("alias")), "url-rows")

    ends = [links.select(*parts(end)).select(key.alias("alias"), fit.alias("fit")) for end in links.columns]
    pairs = links.select(*[F.struct(*parts(end)).alias(end) for end in links.columns])
    pairs = pairs.select(*[
        F.when(F.col(end)["host"] != "", F.xxhash64(canonical(F.col(end)["host"], F.col(end)["path"]))).alias(end) for end in links.columns
    ]).dropna()
    groups = components(pairs)

    # addresses that are known only as the end of a link can carry a rule too
    decided = reduce(DataFrame.union, [rows.select("alias", "fit"), *ends]).filter("alias is not null and fit is not null")
    decided = decided.groupBy("alias").agg(F.min(F.col("fit")["verdict"]).alias("verdict"))  # allow comes before block
    decided = decided.join(groups, decided["alias"] == groups["node"], "left").groupBy(F.coalesce("component", "alias").alias("component"))
    decided = decided.agg(F.min("verdict").alias("by_alias"))
    unruled = rows.filter("fit is null").select("alias").distinct().join(groups, F.col("alias") == F.col("node"), "left")
    unruled = unruled.select("alias", F.coalesce("component", "alias").alias("component")).join(decided, "component").select("alias", "by_alias")

    fitted = F.col("fit")["verdict"]
    return rows.join(unruled, "alias", "left").select(
        "page_id", "host", "path", F.col("fit")["rule"].alias("rule"),
        F.coalesce(fitted, "by_alias", F.lit("allow")).alias("verdict"),
        F.when(fitted.isNotNull(), "rule").when(F.col("by_alias").isNotNull(), "alias").otherwise("default").alias("decided_by"),
    )


def judge_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on the addresses of all pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return url_verdicts(pages, page_links(pages), RULES)
