"""Product extraction from raw listing pages.

Each page is parsed on its own (pages are independent, so this is a per-partition map with no shuffle),
with the standard library's HTML parser inside `mapInArrow`. Two block layouts exist:

- tile blocks (`div.product.js-product`): the product tile carries an HTML-escaped event JSON in
  `data-select-item-event-object`; name and price come from its first item, else from the visible
  title and price; the link from `.pdp-link a`, then `.image-container a`, then the first link; the image
  from `src`, then `data-src`.
- article blocks (`article`): name from `[data-testid=product-title]`, then `h3`, then `.title`; price
  from `[data-testid=price-amount]`, then `.price-amount`; the first link; an optional image.

A block that cannot be read is skipped; the rest of the page continues.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cuvee.functions.text import utrim

# Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Pages whose blocks are held at once.
PAGES_AT_ONCE = 100
TILE_ATTRIBUTE = "data-select-item-event-object"
PLACEHOLDER_IMAGE = "https://static.catalog.example/img/no-image.svg"

BLOCK_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("block_no", T.IntegerType()),
        T.StructField("layout", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("image_url", T.StringType()),
    ]
)
_ARROW_TYPES = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.string()}


def _block_parser():
    from html.parser import HTMLParser

    class Blocks(HTMLParser):
        """Collects product blocks as dicts of the fields each layout can supply."""

        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.blocks: list[dict] = []
            self.cur: dict | None = None
            self.depth = 0
            self.tags: list[str] = []  # open elements of the current block, the block itself first
            self.capture: list[tuple[str, int]] = []  # (field, depth at which the capture started)
            self.in_a = 0

        def _classes(self, attrs):
            return (dict(attrs).get("class") or "").split()

        def handle_starttag(self, tag, attrs):
            a = dict(attrs)
            cls = self._classes(attrs)
            void = tag in VOID_TAGS
            if self.cur is None:
                if tag == "div" and "product" in cls and "js-product" in cls:
                    self.cur = {"layout": "tile", "ctx": []}
                    self.tags, self.depth = [tag], 1
                elif tag == "article":
                    self.cur = {"layout": "article", "ctx": []}
                    self.tags, self.depth = [tag], 1
                return
            if not void:
                self.tags.append(tag)
                self.depth += 1
            cur = self.cur
            if TILE_ATTRIBUTE in a and "tile_json" not in cur:
                cur["tile_json"] = a[TILE_ATTRIBUTE]
            if not void:
                cur["ctx"].append(cls)
            if tag == "a":
                href = a.get("href")
                in_ctx = [c for cls_ in cur["ctx"][:-1] for c in cls_]
                if href is not None:
                    cur.setdefault("first_a", href)
                    if "pdp-link" in in_ctx:
                        cur.setdefault("pdp_a", href)
                    if "image-container" in in_ctx:
                        cur.setdefault("img_a", href)
            if tag == "img" and "img" not in cur:
                cur["img"] = (a.get("src"), a.get("data-src"))
            testid = a.get("data-testid")
            field = None
            if testid == "product-title":
                field = "t_testid"
            elif testid == "price-amount":
                field = "p_testid"
            elif tag == "h3" and "product-card__title" in cls:
                field = "t_card"
            elif tag == "h3":
                field = "t_h3"
            elif "title" in cls:
                field = "t_title"
            elif "price-amount" in cls:
                field = "p_amount"
            elif "price" in cls:
                field = "p_price"
            elif tag == "a" and "pdp-link" in [c for cls_ in cur["ctx"][:-1] for c in cls_]:
                field = "t_pdp"
            if field and field not in cur and not void:
                cur[field] = ""
                self.capture.append((field, self.depth))

        def handle_endtag(self, tag):
            if self.cur is None or tag not in self.tags:
                return
            # elements that were left open end with the one around them
            while self.tags.pop() != tag:
                if self.cur["ctx"]:
                    self.cur["ctx"].pop()
            if self.cur["ctx"]:
                self.cur["ctx"].pop()
            self.depth = len(self.tags)
            while self.capture and self.capture[-1][1] > self.depth:
                self.capture.pop()
            if self.depth <= 0:
                self.blocks.append(self.cur)
                self.cur = None
                self.capture = []

        def handle_data(self, data):
            if self.cur is None:
                return
            for field, _ in self.capture:
                self.cur[field] += data

    return Blocks


def _first(*values):
    for v in values:
        if v is not None and str(v).strip() != "":
            return v
    return None


def _tile_item(raw: str | None):
    """(name, price) of the first item of a tile's event JSON, or None when it yields nothing."""
    import html
    import json

    if raw is None:
        return None
    try:
        obj = json.loads(html.unescape(raw))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    items = (obj.get("ecommerce") or {}).get("items") if isinstance(obj.get("ecommerce"), dict) else None
    if items is None:
        return ("N/A", "N/A")
    if not isinstance(items, list) or not items or not isinstance(items[0], dict):
        return None
    item = items[0]
    price = item.get("price")
    return (item.get("item_name") or "N/A", "N/A" if price is None else str(price))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of all pages, a few pages at a time, so that memory doesn't grow with the batches."""
    parser_cls = _block_parser()
    schema = pa.schema([(f.name, _ARROW_TYPES[f.dataType]) for f in BLOCK_SCHEMA.fields])
    for pages in (batch.slice(at, PAGES_AT_ONCE) for batch in batches for at in range(0, len(batch), PAGES_AT_ONCE)):
        rows = []
        for page_id, page_html in zip(pages.column("page_id").to_pylist(), pages.column("html"), strict=True):
            p = parser_cls()
            try:
                p.feed(page_html.as_py() or "")
                p.close()
            except Exception:
                continue
            for i, b in enumerate(p.blocks, start=1):
                try:
                    src, data_src = b.get("img") or (None, None)
                    if b["layout"] == "tile":
                        item = _tile_item(b.get("tile_json"))
                        name = _first(item[0] if item and item[0] != "N/A" else None, b.get("t_card"), b.get("t_pdp"))
                        price = _first(item[1] if item and item[1] != "N/A" else None, b.get("p_price"))
                        link = _first(b.get("pdp_a"), b.get("img_a"), b.get("first_a"))
                        image = _first(src, data_src, PLACEHOLDER_IMAGE)
                    else:
                        name = _first(b.get("t_testid"), b.get("t_h3"), b.get("t_title"))
                        price = _first(b.get("p_testid"), b.get("p_amount"))
                        link = b.get("first_a")
                        image = src if src is not None else PLACEHOLDER_IMAGE
                    rows.append((page_id, i, b["layout"], None if name is None else str(name).strip(), price, link, image))
                except Exception:
                    rows.append((page_id, i, b["layout"], None, None, None, None))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def extract_blocks(pages: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """One row per product block: page_id, block_no, layout, name, price text, link, image.

    Blocks without a readable name are dropped unless `keep_unreadable` (then their name is null), which
    is what block counts per page need."""
    blocks = pages.select("page_id", "html").mapInArrow(_extract, BLOCK_SCHEMA)
    return blocks if keep_unreadable else blocks.filter(F.col("name").isNotNull())


# ---- the tile event JSON, natively ------------------------------------------------------------------

TILE_JSON = T.StructType(
    [
        T.StructField(
            "ecommerce",
            T.StructType(
                [
                    T.StructField(
                        "items",
                        T.ArrayType(
                            T.StructType(
                                [T.StructField("item_name", T.StringType()), T.StructField("price", T.StringType())]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)


@F.pandas_udf(T.StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """HTML entity decoding (named and numeric references), as a browser or parser decodes them."""
    import html

    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def tile_items(pages: DataFrame) -> DataFrame:
    """First item of every tile event JSON in document order: page_id, tile_no, name, price text.

    The attribute value is entity-decoded twice (once as an attribute, once more explicitly) and
    parsed; invalid JSON and empty item lists give no row, a missing item list gives 'N/A' values.
    """
    raw = F.regexp_extract_all(F.col("html"), F.lit(TILE_ATTRIBUTE + '="([^"]*)"'), 1)
    tiles = pages.select("page_id", F.posexplode(raw).alias("_pos", "raw"))
    decoded = tiles.withColumn("j", html_unescape(html_unescape(F.col("raw"))))
    keys = F.json_object_keys("j")
    parsed = decoded.withColumn("p", F.from_json("j", TILE_JSON)).withColumn("_keys", keys)
    items = F.col("p.ecommerce.items")
    has_items = F.get_json_object("j", "$.ecommerce.items").isNotNull()
    item = F.get(items, 0)
    price_txt = item["price"]
    is_text = F.get_json_object("j", "$.ecommerce.items[0]").rlike('"price":"')
    numeric = price_txt.rlike("^-?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$") & price_txt.rlike("[.eE]")
    price = F.when(numeric & ~is_text, price_txt.cast("double").cast("string")).otherwise(price_txt)
    kept = parsed.filter(F.col("_keys").isNotNull() & (~has_items | (F.size(items) > 0)))
    return kept.select(
        "page_id",
        (F.col("_pos") + 1).cast("int").alias("tile_no"),
        F.when(has_items, F.coalesce(item["item_name"], F.lit("N/A"))).otherwise(F.lit("N/A")).alias("name"),
        F.when(has_items, F.coalesce(price, F.lit("N/A"))).otherwise(F.lit("N/A")).alias("price"),
    )


def clean_price_text(c):
    """Visible price text without the euro sign."""
    return utrim(F.replace(c, F.lit("€"), F.lit("")))
