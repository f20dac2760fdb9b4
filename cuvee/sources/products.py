"""The products on raw listing pages, by the rules of each shop's layout.

A page is parsed by itself, within a task. A product that can't be read is left out, not its page.
"""

from __future__ import annotations

import html
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

from cuvee.sources.pages import PLACEHOLDER_IMAGE, TILE_ATTRIBUTE, VOID_TAGS

#: The source whose pages carry each product as a tile with an item in an attribute; the others use articles.
TILE_SOURCE = "vinoport"
UNKNOWN, NO_LINK = "N/A", "#"
PRODUCT_SCHEMA = "page_id bigint, place int, source string, name string, price string, link string, image_url string"


@dataclass
class Element:
    """An element inside a product block, with the classes of all elements of the block that hold it."""

    tag: str
    attributes: dict[str, str | None]
    inside: frozenset[str]
    texts: list[str] = field(default_factory=list)

    @property
    def classes(self) -> list[str]:
        return (self.attributes.get("class") or "").split()

    @property
    def text(self) -> str:
        return "".join(self.texts).strip()


class BlockReader(HTMLParser):
    """Collects the elements of every product block in the order of the page."""

    def __init__(self, is_block: Callable[[Element], bool]):
        super().__init__(convert_charrefs=True)
        self.is_block, self.blocks, self.open = is_block, [], []

    def handle_starttag(self, tag, attrs):
        holder = self.open[-1] if self.open else None
        element = Element(tag, dict(attrs), holder.inside.union(holder.classes) if holder else frozenset())
        if holder is None:
            if not self.is_block(element):
                return
            self.blocks.append([])
        else:
            self.blocks[-1].append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(e.tag == tag for e in self.open):
            while self.open.pop().tag != tag:
                pass  # what was left open ends with the element around it

    def handle_data(self, data):
        for element in self.open:
            element.texts.append(data)


def first(block: list[Element], *rules: Callable[[Element], bool]) -> Element | None:
    """The first element that fits the first rule, or else the next rule."""
    return next((e for rule in rules for e in block if rule(e)), None)


def has_class(name: str) -> Callable[[Element], bool]:
    return lambda e: name in e.classes


def link_within(name: str) -> Callable[[Element], bool]:
    return lambda e: e.tag == "a" and name in e.inside


def is_link(element: Element) -> bool:
    return element.tag == "a"


def tile_item(value: str) -> tuple[str, str] | None:
    """(name, price) of the first item in a tile's attribute; None if there is none or it can't be read."""
    try:
        event = json.loads(html.unescape(value))
        shop = event.get("ecommerce") or {}
        if shop.get("items") is None:
            return UNKNOWN, UNKNOWN
        item = shop["items"][0]
        price = item.get("price")
        return str(item.get("item_name") or UNKNOWN), UNKNOWN if price is None else str(price)
    except (ValueError, AttributeError, LookupError, TypeError):
        return None


def tile_product(block: list[Element]) -> tuple[str, str, Element | None] | None:
    """(name, price, link element) of a tile: from its item or, where it has none, from what the page shows."""
    tile = first(block, has_class("product-tile"))
    if tile and tile.attributes.get(TILE_ATTRIBUTE):
        item = tile_item(tile.attributes[TILE_ATTRIBUTE])
        return item and (*item, first(block, link_within("pdp-link"), link_within("image-container")))
    name = first(block, lambda e: e.tag == "h3" or "product-card__title" in e.classes)
    price = first(block, lambda e: not {"product-card__price", "price"}.isdisjoint(e.classes))
    return (name.text, price.text, first(block, is_link)) if name and price else None


def article_product(block: list[Element]) -> tuple[str, str, Element | None] | None:
    """(name, price, link element) of an article; without a name it is no product."""
    name = first(block, lambda e: e.attributes.get("data-testid") == "product-title", lambda e: e.tag == "h3", has_class("title"))
    price = first(block, lambda e: e.attributes.get("data-testid") == "price-amount", has_class("price-amount"))
    return (name.text, price.text.replace("€", "").strip() if price else UNKNOWN, first(block, is_link)) if name else None


def products_of(source: str, page: str | None) -> Iterator[tuple[int, str, str, str, str]]:
    """(place, name, price, link, image) of each product of a page; places count all blocks from 1."""
    tiles = source == TILE_SOURCE
    reader = BlockReader(lambda e: {"product", "js-product"} <= set(e.classes) and e.tag == "div" if tiles else e.tag == "article")
    reader.feed(page or "")
    reader.close()
    for place, block in enumerate(reader.blocks, 1):
        if found := (tile_product if tiles else article_product)(block):
            name, price, link = found
            image = first(block, lambda e: e.tag == "img")
            shown = image and (image.attributes.get("src") or image.attributes.get("data-src"))
            yield place, name, price, (link.attributes.get("href") if link else None) or NO_LINK, shown or PLACEHOLDER_IMAGE


def page_products(pages: DataFrame) -> DataFrame:
    """One row for each product of each page, from rows page_id, source, html. A null or empty page has none."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (page_id, place, source, *rest)
                for page_id, source, text in zip(batch["page_id"], batch["source"], batch["html"], strict=True)
                for place, *rest in products_of(source, text)
            ]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PRODUCT_SCHEMA.split(", ")])

    return pages.select("page_id", "source", "html").mapInPandas(run, PRODUCT_SCHEMA)
