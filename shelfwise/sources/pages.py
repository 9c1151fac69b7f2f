"""Crawled pages: selection of the pages search results point to, and one lenient parse per page.

A page is parsed once, in an Arrow-batched ``mapInPandas`` pass with the
standard library's ``html.parser`` (unclosed tags and stray ``<br>`` are
fine), into the few parts the brand extractors read.  The raw HTML is dropped
right there, so it is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.joins import likely_among

# The <meta> tags that may name a brand, in priority order: (attribute, value).
META_BRAND_KINDS = (("property", "product:brand"), ("property", "og:brand"), ("name", "brand"),
                    ("itemprop", "brand"))
JSONLD_TYPE = "application/ld+json"

# Elements that never have content (closed as soon as they open).
VOID_ELEMENTS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link",
                           "menuitem", "meta", "param", "source", "track", "wbr", "basefont", "bgsound",
                           "command", "frame", "image", "isindex", "nextid", "spacer"})
# Elements whose text is code, not page text.
NON_TEXT_ELEMENTS = frozenset({"script", "style", "template"})
_ASCII_SPACES = "\x20\x0a\x09\x0c\x0d"

PARSED_SCHEMA = ("url string, jsonld array<string>, title string, meta_brand array<string>, "
                 "microdata_brand string, parse_failed boolean")


class _Capture:
    """Text pieces of one element while it is open."""

    def __init__(self, depth: int):
        self.depth = depth
        self.pieces: list[str] = []


class BrandPartsParser(HTMLParser):
    """Collects JSON-LD blocks, the first title, brand meta tags and brand microdata of one page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.run: list[str] = []
        self.jsonld: list[str | None] = []
        self.script: _Capture | None = None
        self.title: _Capture | None = None
        self.title_text: str | None = None
        self.meta: dict[int, str | None] = {}
        self.micro: _Capture | None = None
        self.micro_content: str | None = None
        self.micro_text: str | None = None
        self.micro_seen = False

    # -- text runs: a run is the data between two markup events, as one piece
    def _flush(self) -> None:
        if not self.run:
            return
        text = "".join(self.run)
        self.run = []
        if text.translate({ord(c): None for c in _ASCII_SPACES}) == "":
            text = "\n" if "\n" in text else " "
        in_code = bool(self.stack) and self.stack[-1] in NON_TEXT_ELEMENTS
        if self.script is not None:
            self.script.pieces.append(text)
        if in_code:
            return
        for cap in (self.title, self.micro):
            if cap is not None:
                cap.pieces.append(text)

    def handle_data(self, data: str) -> None:
        self.run.append(data)

    def handle_comment(self, data: str) -> None:
        self._flush()

    def handle_decl(self, decl: str) -> None:
        self._flush()

    def handle_pi(self, data: str) -> None:
        self._flush()

    # -- elements
    def handle_starttag(self, tag: str, attrs) -> None:
        self._flush()
        attr = {}
        for k, v in attrs:
            attr[k] = "" if v is None else v
        if tag == "meta":
            for i, (a, val) in enumerate(META_BRAND_KINDS):
                if i not in self.meta and attr.get(a) == val:
                    self.meta[i] = attr.get("content") or attr.get("value")
        if not self.micro_seen and attr.get("itemprop") == "brand":
            self.micro_seen = True
            self.micro_content = attr.get("content") or None
            self.micro = _Capture(len(self.stack))
        if tag == "title" and self.title is None and self.title_text is None:
            self.title = _Capture(len(self.stack))
        if tag == "script" and attr.get("type") == JSONLD_TYPE and self.script is None:
            self.script = _Capture(len(self.stack))
        self.stack.append(tag)
        if tag in VOID_ELEMENTS:
            self._close_to(len(self.stack) - 1)

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._flush()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i] == tag:
                self._close_to(i)
                return

    def _close_to(self, depth: int) -> None:
        """Close every open element from ``depth`` up, finishing captures they hold."""
        del self.stack[depth:]
        if self.script is not None and self.script.depth >= depth:
            self.jsonld.append(self.script.pieces[0] if len(self.script.pieces) == 1 else None)
            self.script = None
        if self.title is not None and self.title.depth >= depth:
            self.title_text = " ".join(self.title.pieces).strip()
            self.title = None
        if self.micro is not None and self.micro.depth >= depth:
            self.micro_text = " ".join(self.micro.pieces)
            self.micro = None

    def finish(self) -> dict:
        self._flush()
        self._close_to(0)
        micro = None
        if self.micro_seen:
            micro = (self.micro_content or self.micro_text or "").strip()
        return {"jsonld": self.jsonld, "title": self.title_text,
                "meta_brand": [self.meta.get(i) for i in range(len(META_BRAND_KINDS))],
                "microdata_brand": micro}


def parse_page(html: str) -> dict:
    """Brand-bearing parts of one page; if its markup cannot be read on, those complete by then, and ``parse_failed``."""
    parser, failed = BrandPartsParser(), False
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        failed = True
        parser.script = parser.title = parser.micro = None
    return {**parser.finish(), "parse_failed": failed}


def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        parts = [parse_page(h) for h in pdf["html"]]
        yield pd.DataFrame({
            "url": pdf["url"].values,
            "jsonld": [p["jsonld"] for p in parts],
            "title": [p["title"] for p in parts],
            "meta_brand": [p["meta_brand"] for p in parts],
            "microdata_brand": [p["microdata_brand"] for p in parts],
            "parse_failed": [p["parse_failed"] for p in parts],
        })


def usable_pages(crawl: DataFrame) -> DataFrame:
    """Pages fetched successfully: HTTP status below 400 and HTML present."""
    return crawl.where((F.col("http_status") < 400) & F.col("html").isNotNull())


def page_scan(crawl: DataFrame, urls: DataFrame) -> DataFrame:
    """Usable pages whose URL (exact, case-sensitive) is among ``urls.url``, each once."""
    wanted = urls.select("url").where(F.col("url").isNotNull()).distinct()
    return likely_among(usable_pages(crawl), wanted, "url").join(wanted, "url", "left_semi").select("url", "http_status", "html")


def page_parse(crawl: DataFrame) -> DataFrame:
    """Parse every usable page once into JSON-LD blocks, title, brand meta values and brand microdata."""
    return usable_pages(crawl).select("url", "html").mapInPandas(parse_batches, PARSED_SCHEMA)
