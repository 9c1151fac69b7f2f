"""Brand extraction from parsed pages: JSON-LD, meta tags, microdata, title; then one brand per page."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import WS_CLASS, storable, strip_ws
from shelfwise.functions.urls import url_host
from shelfwise.sources.pages import parse_batches, usable_pages

# JSON-LD node types (lower case) whose brand or manufacturer names the product's brand.
BRAND_NODE_TYPES = ("product", "offer")
# Keys tried on a qualifying node, in order.
BRAND_KEYS = ("brand", "manufacturer")
# Keys tried on a brand object, in order.
BRAND_NAME_KEYS = ("name", "brand", "manufacturer")

# "Marque : X" or "Brand: X" in a title: the keyword in any case, an ASCII or
# full-width colon, then an ASCII letter followed by letters, digits,
# underscores, hyphens, spaces, apostrophes or ampersands (taken greedily).
TITLE_BRAND_PATTERN = (rf"(?iU)(?:marque|brand){WS_CLASS}*[:\x{{ff1a}}]{WS_CLASS}*"
                       r"([A-Za-z][\p{L}\p{N}_\- '&]+)")

# Names of the brand sources, in priority order.
SOURCES = ("jsonld", "meta", "microdata", "title")


def stated_brand(node: dict) -> str | None:
    """The brand that a product or offer itself states, stripped; None if the node states none or is something else."""
    types = node["@type"] if isinstance(node.get("@type"), list) else [node.get("@type")]
    if not {t.lower() for t in types if isinstance(t, str)}.intersection(BRAND_NODE_TYPES):
        return None
    stated = []
    for key in BRAND_KEYS:
        value = node.get(key)
        stated += map(value.get, BRAND_NAME_KEYS) if isinstance(value, dict) else [value] if isinstance(value, str) else []
    return next((str(name).strip() for name in stated if name), None)


def first_brand(value) -> str | None:
    """First brand in a parsed JSON-LD value, in document order, however deeply it is nested.

    A node that states a blank brand is passed over with all that it holds.
    """
    waiting = [value]
    while waiting:
        node = waiting.pop()
        inner = []
        if isinstance(node, list):
            inner = node
        elif isinstance(node, dict):
            brand = stated_brand(node)
            if brand:
                return brand
            inner = node.values() if brand is None else []
        waiting.extend(reversed([x for x in inner if isinstance(x, (dict, list))]))
    return None


def brand_from_blocks(blocks) -> str | None:
    """Brand of a page from its JSON-LD blocks, tried in page order; invalid blocks are skipped."""
    for text in blocks if blocks is not None else ():
        try:
            name = first_brand(json.loads(text or ""))
        except (ValueError, RecursionError):  # the JSON parser's own depth limit
            continue
        if name:
            return storable(name)
    return None


@F.pandas_udf(T.StringType())
def _jsonld_brand_udf(blocks: pd.Series) -> pd.Series:
    return blocks.map(brand_from_blocks)


def _nonblank(col):
    s = strip_ws(col)
    return F.when(s != "", s)


def brand_from_jsonld(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("brand", _jsonld_brand_udf(F.col("jsonld")))


def brand_from_meta(parsed: DataFrame) -> DataFrame:
    """First meta kind whose first tag carries a non-blank value."""
    values = F.transform(F.col("meta_brand"), _nonblank)
    return parsed.withColumn("brand", F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1)))


def brand_from_microdata(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("brand", _nonblank(F.col("microdata_brand")))


def brand_from_title(parsed: DataFrame) -> DataFrame:
    raw = F.regexp_extract(F.col("title"), TITLE_BRAND_PATTERN, 1)
    return parsed.withColumn("brand", _nonblank(raw))


def _brand_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for parts in parse_batches(batches):
        yield parts.drop(columns="parse_failed").assign(jsonld=parts["jsonld"].map(brand_from_blocks).astype(object))


def page_brands(crawl: DataFrame) -> DataFrame:
    """One brand per usable crawled page: the first source that answers, with the source's name.

    Pages are parsed and their JSON-LD searched in the same pass, so only short texts leave it.
    """
    parts = usable_pages(crawl).select("url", "html").mapInPandas(
        _brand_batches, "url string, jsonld string, title string, meta_brand array<string>, microdata_brand string")
    cols = {
        "jsonld": F.col("jsonld"),
        "meta": F.try_element_at(F.filter(F.transform(F.col("meta_brand"), _nonblank), lambda v: v.isNotNull()),
                                 F.lit(1)),
        "microdata": _nonblank(F.col("microdata_brand")),
        "title": _nonblank(F.regexp_extract(F.col("title"), TITLE_BRAND_PATTERN, 1)),
    }
    staged = parts.select("url", *[c.alias(f"b_{n}") for n, c in cols.items()])
    brand = F.coalesce(*[F.col(f"b_{n}") for n in SOURCES])
    source = F.coalesce(*[F.when(F.col(f"b_{n}").isNotNull(), F.lit(n)) for n in SOURCES])
    return staged.select("url", brand.alias("brand"), source.alias("source"))


def page_brand_sources(brands: DataFrame) -> DataFrame:
    """Pages per (host, brand source); a null source counts pages without a brand."""
    return (brands.withColumn("host", url_host(F.col("url")))
            .groupBy("host", "source").agg(F.count(F.lit(1)).alias("pages")))
