"""The main text of web pages, found as the stretch of the page with the highest score.

Along a page, every word scores positive and every tag negative. Elements that hold no article text on labelled
pages take more from each word in them than it gives, so that menus and adverts count against a stretch. One linear
scan finds the best contiguous stretch; what counts against it inside is left out of the text.

Labelled pages are those that mark their article themselves, by an article or main element.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuvee.llm.words import text_blocks

#: The weights are learned from at most so many labelled pages, chosen by the hash of their id, of at most so many characters.
MAX_LABELLED, MAX_LABELLED_CHARS = 2_000, 50_000
WORD_SCORE, TAG_SCORE = 1.0, -0.2
#: The least that a word scores: an advert amid an article mustn't outweigh the text after it.
LEAST_SCORE = -0.25
#: Texts of these elements never show, or belong to a control.
HIDDEN = "script|style|title|textarea|noscript|template|iframe|svg|select|button|object|canvas|math"
#: Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACING = frozenset(("br", "td", "th", "img"))
#: What these elements hold, or those with such a name in their class or id, counts as outside until labelled pages say otherwise.
OUTSIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsored subscribe widget".split()
)
#: Words' worth of evidence that an element's name counts for.
PRIOR_WORDS = 50

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>|<[/!?][^>]*>", re.S | re.I
)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


@dataclass
class Run:
    """Text between two tags, with the elements around it, or a tag (no text)."""

    text: str | None
    inside: tuple[str, ...] = ()
    breaks: bool = False
    spaces: bool = False


def _key(tag: str, attributes: str) -> str:
    names = " ".join(x for m in _NAMES.findall(attributes) for x in m if x) if attributes else ""
    return f"{tag} {names.lower()}".strip()


def page_runs(page: str) -> Iterator[Run]:
    """The page's texts and tags in order. Elements that are left open end with the one around them."""
    stack: list[tuple[str, str]] = []
    inside: tuple[str, ...] = ()
    at = 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            yield Run(page[at : m.start()], inside)
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        yield Run(None, inside, tag not in INLINE, tag in SPACING)
        if m[2]:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if k is None:
                continue
            del stack[k:]
        elif tag in VOID:
            continue
        elif tag not in INLINE:
            if stack and stack[-1][0] == tag and tag in ("p", "li"):
                stack.pop()  # the next paragraph or item ends the one before
            stack.append((tag, _key(tag, m[4])))
        else:
            continue
        inside = tuple(k for _, k in stack)
    if at < len(page):
        yield Run(page[at:], inside)


def _prior(key: str) -> float:
    """Whether an element's name alone says that it is outside (1) or nothing (0)."""
    tag, _, names = key.partition(" ")
    return float(tag in OUTSIDE_TAGS or not OUTSIDE_NAMES.isdisjoint(re.split(r"[^a-z]+", names)))


def _is_article(key: str) -> bool:
    return key.partition(" ")[0] in ("article", "main")


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Element -> what each word in it scores more or less; only elements that labelled pages have outside articles."""
    within: dict[str, int] = defaultdict(int)
    outside: dict[str, int] = defaultdict(int)
    for page in pages:
        runs = [(r.inside, len(r.text.split())) for r in page_runs(page) if r.text]
        around = {k for inside, _ in runs for n, x in enumerate(inside) if _is_article(x) for k in inside[: n + 1]}
        if not around:
            continue
        for inside, n in runs:
            article = next((k for k, x in enumerate(inside) if _is_article(x)), None)
            if article is not None:
                for key in set(inside[article + 1 :]):
                    within[key] += n
            elif key := next((k for k in inside if k not in around), None):
                outside[key] += n  # the outermost element says it; what is in it may serve articles too
    return {key: weight(key, within[key], n) for key, n in outside.items()}


def weight(key: str, within: int = 0, outside: int = 0) -> float:
    """Log odds of a word in the element to be article text, if they are against it."""
    prior = _prior(key) * PRIOR_WORDS
    return min(0.0, math.log((within + 1) / (outside + prior + 1)))


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best stretch, joined by an empty line."""
    runs = list(page_runs(page))
    best = total = 0.0
    start, found = 0, (0, 0)
    scores = []
    known: dict[tuple[str, ...], float] = {}
    for k, run in enumerate(runs):
        if run.text is None:
            score = TAG_SCORE
        else:
            if run.inside not in known:
                less = sum(weights[x] if x in weights else weight(x) for x in run.inside if not _is_article(x))
                known[run.inside] = max(WORD_SCORE + less, LEAST_SCORE)
            score = known[run.inside] * len(run.text.split())
        scores.append(score)
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, found = total, (start, k + 1)
    blocks, block = [], []
    for run, score in zip(runs[slice(*found)], scores[slice(*found)], strict=True):
        if run.text is not None:
            if score >= 0:
                block.append(run.text)
        elif run.breaks:
            blocks.append(block)
            block = []
        elif run.spaces:
            block.append(" ")
    texts = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n\n".join(t for t in texts if t)


def labelled_pages(pages: DataFrame) -> list[str]:
    """A bounded sample of the pages that mark their article."""
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]") & (F.length("html") <= MAX_LABELLED_CHARS))
    return [r["html"] for r in marked.select("html").orderBy(F.xxhash64("page_id", "html")).limit(MAX_LABELLED).collect()]


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text, n_chars for each row of pages (page_id, url, html; others are ignored).

    A null or empty page, and one without words, has an empty text. Without labelled pages the elements' names alone
    decide. Repeated rows are treated alike; an empty table gives an empty result.
    """
    pages = pages.select("page_id", "url", "html")
    weights = learn_weights(labelled_pages(pages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _ in text_blocks(batch, "html"):
                texts = [main_text(x or "", weights) for x in rows.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kinds = dict(pages.dtypes)
    out = pages.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
    return out.withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract(spark.read.parquet(f"{sf_dir}/pages.parquet"))
