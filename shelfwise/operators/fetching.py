"""What a run lacks: barcodes to look up or search, and pages to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key
from shelfwise.functions.urls import url_host
from shelfwise.operators.lookup import lookup_candidates, needs_record


def to_look_up(catalog: DataFrame, answered: DataFrame) -> DataFrame:
    """Barcodes of lines with a placeholder name or brand that have no readable answer (``answered``: ean)."""
    waiting = lookup_candidates(catalog).where(needs_record()).select(normalize_key(F.col("ean")).alias("target")).where("target is not null")
    counts = waiting.groupBy("target").agg(F.count("*").alias("lines"))
    return counts.join(answered, F.col("target") == F.col("ean"), "left_anti").select(F.lit("lookup").alias("kind"), "target", "lines")


def to_search(pending: DataFrame, searched: DataFrame) -> DataFrame:
    """Those of the ``pending`` barcodes (ean, pending_rows) that are not among ``searched`` (ean)."""
    return pending.join(searched, "ean", "left_anti").select(F.lit("search").alias("kind"), F.col("ean").alias("target"), F.col("pending_rows").alias("lines"))


def to_fetch(pending: DataFrame, hits: DataFrame, resolved: DataFrame, fetched: DataFrame) -> DataFrame:
    """Web addresses among the ``hits`` (ean, rank, url) of ``pending`` barcodes that are not among ``fetched`` (url).

    Hits ranked after the one that gave a barcode its brand (``resolved``: ean, rank) aren't needed.
    """
    known = resolved.select("ean", F.col("rank").alias("answered_at"))
    needed = (hits.where(F.col("url").rlike("^(?i)https?://") & url_host(F.col("url")).isNotNull())
              .join(pending, "ean").join(known, "ean", "left").where("answered_at is null or rank < answered_at")
              .select("ean", "url", "pending_rows").distinct())
    return (needed.groupBy(F.col("url").alias("target")).agg(F.sum("pending_rows").alias("lines"))
            .join(fetched, F.col("target") == F.col("url"), "left_anti").select(F.lit("page").alias("kind"), "target", "lines"))
