"""Decoders of stored service answers: product-database records and web-search results.

Bodies are parsed strictly, one Arrow batch at a time, and only the wanted fields are returned.  A field
counts only when it has the expected JSON type (a numeric ``product_name`` is not a name).  Invalid or
truncated JSON decodes to null and never fails a job.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import storable, strip_ws


def _value(body: str | None):
    """What a body holds; ``ValueError`` or ``RecursionError`` for anything that is not valid JSON."""
    def refuse(constant: str):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(body or "", parse_constant=refuse)


def _parsed(body: str | None) -> dict:
    """The object that a body holds; empty for other values and anything that is not valid JSON."""
    try:
        value = _value(body)
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


@F.pandas_udf(T.BooleanType())
def _readable(bodies: pd.Series) -> pd.Series:
    def readable(body: str | None) -> bool:
        try:
            _value(body)
        except (ValueError, RecursionError):
            return False
        return True

    return bodies.map(readable).astype(bool)


def _text(value) -> str | None:
    return storable(value) if isinstance(value, str) else None


@F.pandas_udf(T.StructType().add("found", "boolean").add("product_name", "string").add("brands", "string"))
def _product(bodies: pd.Series) -> pd.DataFrame:
    rows = []
    for answer in map(_parsed, bodies):
        status, product = answer.get("status"), answer.get("product")
        found = not isinstance(status, bool) and status == 1
        product = product if found and isinstance(product, dict) else {}
        rows.append((found, _text(product.get("product_name")), _text(product.get("brands"))))
    return pd.DataFrame(rows, columns=["found", "product_name", "brands"])


@F.pandas_udf(T.ArrayType(T.StringType()))
def _links(bodies: pd.Series) -> pd.Series:
    """The link of every result, null where it is absent or no text."""
    items = [a.get("items") for a in map(_parsed, bodies)]
    return pd.Series([[_text(i.get("link")) if isinstance(i, dict) else None for i in x] if isinstance(x, list) else [] for x in items],
                     dtype=object)


def latest_per_key(responses: DataFrame, key: str, order: tuple[str, ...] = ("fetched_at", "body")) -> DataFrame:
    """One response per key: the greatest ``order`` tuple (latest fetch, then greatest body).

    ``max`` over a struct is a partial aggregate, so a barcode fetched many
    times is reduced on the map side before any shuffle.
    """
    keep = [c for c in responses.columns if c != key]
    latest = responses.groupBy(key).agg(F.max(F.struct(*order, *[c for c in keep if c not in order])).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in keep])


def product_records(responses: DataFrame) -> DataFrame:
    """One decoded product record per barcode.

    The barcode's latest response counts; ``found`` is true only if the body is
    valid JSON whose top-level ``status`` is the number 1.  ``product_name``
    and ``brands`` are kept exactly as written when they are JSON strings
    (brands are not split on commas), else null.
    """
    latest = latest_per_key(responses.select(strip_ws(F.col("ean")).alias("ean"), "fetched_at", "body"), "ean")
    return latest.select("ean", _product("body").alias("p")).select("ean", "p.*")


def answered_keys(responses: DataFrame) -> DataFrame:
    """Barcodes whose latest response is valid JSON, whatever it says."""
    latest = latest_per_key(responses.select(strip_ws(F.col("ean")).alias("ean"), "fetched_at", "body"), "ean")
    return latest.where(_readable("body")).select("ean")


def clamp_num(num: int) -> int:
    """Number of result links considered per search, clamped to 1..10."""
    return min(max(int(num), 1), 10)


def search_hits(responses: DataFrame, num: int = 3) -> DataFrame:
    """Ranked result links per barcode from its latest successful (HTTP 200) search.

    The first ``num`` items are considered; ``rank`` is the item's 1-based
    position, kept when items without a usable link (absent, not a string,
    empty) are dropped.  Bodies that are not JSON or lack items give nothing.
    """
    num = clamp_num(num)
    ok = responses.where(F.col("http_status") == 200).select(
        strip_ws(F.col("ean")).alias("ean"), "fetched_at", "body")
    latest = latest_per_key(ok, "ean")
    return (latest.select("ean", F.posexplode(F.slice(_links("body"), 1, num)).alias("pos", "link"))
            .select("ean", (F.col("pos") + 1).cast("int").alias("rank"), "link")
            .where(F.col("link").isNotNull() & (F.col("link") != "")))
