"""Web stage: resolve still-missing brands from the pages of each barcode's search results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key
from shelfwise.functions.missing import web_missing
from shelfwise.functions.text import strip_ws
from shelfwise.functions.urls import normalize_url
from shelfwise.operators.joins import join_known

# Prefix of the stand-in designation written for a barcode whose brand was found.
DESIGNATION_PREFIX = "Produit "


def synthesize_designation(brand):
    """``Produit <brand>`` when a brand was found, else null."""
    return F.when(brand.isNotNull(), F.concat(F.lit(DESIGNATION_PREFIX), brand))


def web_candidates(catalog: DataFrame) -> DataFrame:
    """Rows with a usable key and a missing brand or designation, flagged per column."""
    return (catalog.withColumns({"ean": normalize_key(F.col("ean")),
                                 "brand_missing": web_missing(F.col("brand")),
                                 "designation_missing": web_missing(F.col("designation"))})
            .where(F.col("ean").isNotNull() & (F.col("brand_missing") | F.col("designation_missing"))))


def pending_keys(candidates: DataFrame) -> DataFrame:
    """Distinct keys needing web work, with their first row (order of first appearance) and row count."""
    return candidates.groupBy("ean").agg(F.min("row_id").alias("first_row_id"),
                                         F.count(F.lit(1)).alias("pending_rows"))


def searched_keys(search_responses: DataFrame) -> DataFrame:
    """Barcodes with at least one successful (HTTP 200) search."""
    return (search_responses.where(F.col("http_status") == 200)
            .select(strip_ws(F.col("ean")).alias("ean")).distinct())


def budget_keys(pending: DataFrame, search_responses: DataFrame, budget: int = 100) -> DataFrame:
    """The first ``budget`` pending keys, in first-appearance order, that have a successful search.

    Keys without one cost nothing and are never served.  The top-N is a
    bounded ``TakeOrderedAndProject`` (each task keeps only ``budget`` rows),
    so the numbering window afterwards sees at most ``budget`` rows.
    """
    costing = pending.join(searched_keys(search_responses), "ean", "left_semi")
    served = costing.orderBy("first_row_id", "ean").limit(int(budget))
    order = Window.orderBy("first_row_id", "ean")
    return served.select("ean", "first_row_id", F.row_number().over(order).cast("int").alias("served_order"))


def hit_urls(hits: DataFrame) -> DataFrame:
    """Search hits with absolute URLs."""
    return hits.withColumn("url", normalize_url(F.col("link")))


def resolve_brand(hits_with_urls: DataFrame, brands: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Per barcode, the brand of the best-ranked hit whose page yields a non-blank brand.

    ``keys`` (one ``ean`` per row, other columns kept) lists the barcodes to
    answer for; a key without such a hit gets null brand and rank.  Hits meet pages on the exact
    URL; only the small ``(url, brand)`` result of parsing is joined, never
    HTML.  The per-key choice is ``min`` over ``(rank, brand)``, a partial
    aggregate.
    """
    usable = brands.where(F.col("brand").isNotNull() & (strip_ws(F.col("brand")) != "")).select("url", "brand")
    found = (hits_with_urls.join(usable, "url")
             .groupBy("ean").agg(F.min(F.struct("rank", "brand")).alias("best"))
             .select("ean", "best.brand", "best.rank"))
    out = found if keys is None else keys.join(found, "ean", "left")
    return out.withColumn("designation", synthesize_designation(F.col("brand")))


def web_columns(resolved: DataFrame) -> DataFrame:
    """Resolutions by barcode, as ``fill_from_web`` reads them."""
    extra = [F.col("searched").alias("__searched")] if "searched" in resolved.columns else []
    return resolved.select("ean", F.col("brand").alias("__brand"), F.col("designation").alias("__designation"), *extra)


def needs_web() -> Column:
    """Whether a line lacks its brand or designation."""
    return web_missing(F.col("brand")) | web_missing(F.col("designation"))


def fill_from_web(joined: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Write what ``web_columns`` joined to each line into its missing cells."""
    missing = {c: web_missing(F.col(c)) for c in ("brand", "designation")}
    if keep_keys:
        key = normalize_key(F.col("ean"))
        joined = joined.withColumns({"web_key": key, "web_pending": key.isNotNull() & needs_web(), "web_found": F.col("__brand").isNotNull(),
                                     **({"web_searched": F.coalesce("__searched", F.lit(False))} if "__searched" in joined.columns else {})})
    filled = {f"{c}_filled": lacks & F.col(f"__{c}").isNotNull() for c, lacks in missing.items()}
    return (joined.withColumns(filled)
            .withColumns({c: F.when(F.col(f"{c}_filled"), F.col(f"__{c}")).otherwise(F.col(c)) for c in missing})
            .drop("__brand", "__designation", "__searched"))


def web_fill(catalog: DataFrame, resolved: DataFrame, row_id_col: str = "row_id",
             keep_keys: bool = False) -> DataFrame:
    """Write resolved brands and designations into missing cells; present cells never change.

    ``resolved`` (ean, brand, designation) holds at most one row per barcode; a null there fills nothing.
    Values are written as found, without title casing.  Adds ``designation_filled`` and
    ``brand_filled``; with ``keep_keys`` also ``web_key``, ``web_pending``, ``web_found`` and (if
    ``resolved`` has it) ``web_searched``, for counting keys afterwards.
    """
    return fill_from_web(join_known(catalog, web_columns(resolved), needs_web(), row_id_col), keep_keys)


def web_stage_stats(filled: DataFrame) -> DataFrame:
    """Keys considered and failed, successful searches, and cells written.

    ``filled`` is ``web_fill(..., keep_keys=True)`` over resolutions that
    carry ``searched``.  Row flags are counted directly; pending rows are
    first reduced to one row per key (a partial aggregate).  Both parts are
    stacked and counted in one aggregation, and both read the same join, so
    the catalogue is scanned once.
    """
    per_key = (filled.where(F.col("web_pending")).groupBy("web_key")
               .agg(F.max("web_found").alias("found"), F.max("web_searched").alias("searched"))
               .select(F.lit(True).alias("is_key"), (~F.col("found")).alias("failed"), "searched",
                       F.lit(False).alias("brand_filled"), F.lit(False).alias("designation_filled")))
    per_row = filled.select(F.lit(False).alias("is_key"), F.lit(False).alias("failed"),
                            F.lit(False).alias("searched"), "brand_filled", "designation_filled")
    return per_key.unionByName(per_row).agg(
        F.count_if(F.col("is_key")).alias("eans_considered"),
        F.count_if(F.col("failed")).alias("failed_eans"),
        F.count_if(F.col("searched")).alias("api_calls"),
        F.count_if(F.col("brand_filled")).alias("marque_filled_cells"),
        F.count_if(F.col("designation_filled")).alias("designation_filled_cells"),
        F.lit(0).cast("bigint").alias("skipped_already_filled"))
