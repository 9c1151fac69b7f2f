"""Jobs of page parsing, brand extraction and the web fill stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_ws
from shelfwise.operators import brands as B
from shelfwise.operators import fetching
from shelfwise.operators import web as W
from shelfwise.operators.joins import likely_among
from shelfwise.operators.lookup import lookup_fill
from shelfwise.session import work_path
from shelfwise.sources import pages as P
from shelfwise.sources.responses import answered_keys, product_records
from shelfwise.sources.responses import search_hits as hits_op
from shelfwise.sources.sink import write_and_read
from shelfwise.plans.sql_fragments import key, strip, web_missing
from shelfwise.sources.tables import SCHEMAS, Tables
from shelfwise.sources.versions import VersionedTable

# Result links considered per barcode.
TOP_LINKS = 3
# Successful searches served per run when a budget applies.
SEARCH_BUDGET = 100

# Reference SQL: first 3 usable links of each barcode's latest successful search.
SEARCH_HITS_SQL = f"""
WITH r AS (SELECT {strip('ean')} AS ean, body,
                  row_number() OVER (PARTITION BY {strip('ean')}
                                     ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST) AS rn
           FROM search_responses WHERE http_status = 200),
     v AS (SELECT ean, body FROM r WHERE rn = 1 AND coalesce(json_valid(body), false)),
     n AS (SELECT ean, body, least(coalesce(CASE WHEN json_type(body, '$.items') = 'ARRAY'
                                                 THEN json_array_length(body, '$.items') END, 0), 3) AS k FROM v),
     e AS (SELECT ean, body, unnest(range(0, CAST(k AS BIGINT))) AS j FROM n),
     i AS (SELECT ean, CAST(j + 1 AS INTEGER) AS rank, json_extract(body, '$.items[' || j || ']') AS item FROM e)
SELECT ean, rank, json_extract_string(item, '$.link') AS link FROM i
WHERE json_type(item, '$.link') = 'VARCHAR' AND json_extract_string(item, '$.link') <> ''
"""

# Reference SQL: absolute URL of each hit.
HIT_URLS_SQL = f"""
SELECT ean, rank, CASE WHEN link = '' THEN ''
                       WHEN regexp_matches(link, '^[A-Za-z][A-Za-z0-9+.\\-]*:') THEN link
                       WHEN starts_with(link, '//') THEN 'https:' || link
                       WHEN starts_with(link, '/') OR starts_with(link, '?') OR starts_with(link, '#')
                            THEN 'https://' || link
                       ELSE 'https:///' || link END AS url
FROM ({SEARCH_HITS_SQL})
"""

# Reference SQL: rows with a usable key and a missing brand or designation.
WEB_CANDIDATES_SQL = f"""
SELECT row_id, k AS ean, bm AS brand_missing, dm AS designation_missing
FROM (SELECT row_id, {key('ean')} AS k, {web_missing('brand')} AS bm, {web_missing('designation')} AS dm
      FROM catalog_rows) WHERE k IS NOT NULL AND (bm OR dm)
"""

# Reference SQL: distinct pending keys with first row and row count.
PENDING_KEYS_SQL = f"""
SELECT ean, min(row_id) AS first_row_id, CAST(count(*) AS BIGINT) AS pending_rows
FROM ({WEB_CANDIDATES_SQL}) GROUP BY ean
"""

# Reference SQL: the first 100 pending keys that have a successful search.
BUDGET_KEYS_SQL = f"""
WITH p AS ({PENDING_KEYS_SQL}),
     s AS (SELECT DISTINCT {strip('ean')} AS ean FROM search_responses WHERE http_status = 200),
     c AS (SELECT p.ean, p.first_row_id FROM p WHERE p.ean IN (SELECT ean FROM s)
           ORDER BY first_row_id, ean LIMIT {SEARCH_BUDGET})
SELECT ean, first_row_id, CAST(row_number() OVER (ORDER BY first_row_id, ean) AS INTEGER) AS served_order FROM c
"""


def search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked result links per barcode from stored searches."""
    return hits_op(Tables(spark, tables_dir).search_responses, TOP_LINKS)


def _hit_urls(t: Tables) -> DataFrame:
    return W.hit_urls(hits_op(t.search_responses, TOP_LINKS))


def normalize_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute URL of every search hit."""
    return _hit_urls(Tables(spark, tables_dir)).select("ean", "rank", "url")


def page_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable crawled pages that search results point to."""
    t = Tables(spark, tables_dir)
    return P.page_scan(t.crawled_pages, _hit_urls(t))


def page_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable crawled page parsed once into its brand-bearing parts."""
    return P.page_parse(Tables(spark, tables_dir).crawled_pages).drop("parse_failed")


def broken_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable pages whose markup could not be read to the end, so that a brand may have been missed."""
    return P.page_parse(Tables(spark, tables_dir).crawled_pages).where("parse_failed").select("url")


def brand_from_jsonld(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.brand_from_jsonld(page_parse(spark, tables_dir)).select("url", "brand")


def brand_from_meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.brand_from_meta(page_parse(spark, tables_dir)).select("url", "brand")


def brand_from_microdata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.brand_from_microdata(page_parse(spark, tables_dir)).select("url", "brand")


def brand_from_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.brand_from_title(page_parse(spark, tables_dir)).select("url", "brand")


def page_brands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One brand per usable page and the part of the page it came from."""
    return B.page_brands(Tables(spark, tables_dir).crawled_pages)


def page_brand_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages per shop host and brand source."""
    return B.page_brand_sources(page_brands(spark, tables_dir))


def resolved_brands(t: Tables, keys: DataFrame) -> DataFrame:
    """Brand, rank and stand-in designation for each of ``keys``.

    The links of these keys are stored first, so few other pages than those that they lead to are parsed.
    """
    hits = hits_op(t.search_responses, TOP_LINKS).join(keys.select("ean"), "ean", "left_semi")
    wanted = write_and_read(W.hit_urls(hits), work_path(t.spark, "wanted_links", unique=True))
    return W.resolve_brand(wanted, B.page_brands(likely_among(t.crawled_pages, wanted, "url")), keys)


def all_resolutions(t: Tables) -> DataFrame:
    """Resolution of every searched barcode, with ``searched`` (it has a successful search).

    A barcode's answer does not depend on which catalogue rows are pending,
    so the stored responses alone are enough and the catalogue is not read.
    Most crawled pages are wanted here, so all are parsed where they lie and
    only their brands are joined.
    """
    keys = (t.search_responses.groupBy(strip_ws(F.col("ean")).alias("ean"))
            .agg(F.bool_or(F.col("http_status") == 200).alias("searched")))
    return W.resolve_brand(_hit_urls(t), B.page_brands(t.crawled_pages), keys)


def resolve_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched barcode, the brand of its best-ranked hit whose page yields one."""
    return all_resolutions(Tables(spark, tables_dir)).select("ean", "brand", "rank", "designation")


def synthesize_designation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in designation for every barcode whose brand was found."""
    return resolve_brand(spark, tables_dir).where(F.col("brand").isNotNull()).select("ean", "designation")


def web_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows still missing a brand or designation that carry a usable barcode."""
    return W.web_candidates(Tables(spark, tables_dir).catalog_rows).select(
        "row_id", "ean", "brand_missing", "designation_missing")


def pending_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct barcodes needing web work, with first row and row count."""
    return W.pending_keys(W.web_candidates(Tables(spark, tables_dir).catalog_rows))


def budget_keys(spark: SparkSession, tables_dir: str, budget: int = SEARCH_BUDGET) -> DataFrame:
    """Pending barcodes served under the search budget."""
    t = Tables(spark, tables_dir)
    return W.budget_keys(W.pending_keys(W.web_candidates(t.catalog_rows)), t.search_responses, budget)


def web_fill_catalog(t: Tables, catalog: DataFrame, budget: int | None = None) -> tuple[DataFrame, DataFrame,
                                                                                          DataFrame]:
    """Web stage over ``catalog``: returns (filled catalogue, pending keys, resolved keys)."""
    pending = W.pending_keys(W.web_candidates(catalog))
    served = pending if budget is None else W.budget_keys(pending, t.search_responses, budget)
    resolved = resolved_brands(t, served.select("ean"))
    return W.web_fill(catalog, resolved), pending, resolved


_FILL_COLUMNS = ["row_id", "designation", "brand", "designation_filled", "brand_filled"]


def web_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brands and designations after the web stage (no search budget); one catalogue pass."""
    t = Tables(spark, tables_dir)
    return W.web_fill(t.catalog_rows, all_resolutions(t)).select(*_FILL_COLUMNS)


def budgeted_web_fill(spark: SparkSession, tables_dir: str, budget: int = SEARCH_BUDGET) -> DataFrame:
    """Web stage where only the first ``budget`` successfully searched pending barcodes are served."""
    t = Tables(spark, tables_dir)
    return web_fill_catalog(t, t.catalog_rows, budget)[0].select(*_FILL_COLUMNS)


def web_stage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the web stage (no budget)."""
    t = Tables(spark, tables_dir)
    return W.web_stage_stats(W.web_fill(t.catalog_rows, all_resolutions(t), keep_keys=True))


def resolve_unseen(t: Tables, keys: DataFrame, results_dir: str) -> DataFrame:
    """Resolve those of ``keys`` that the results table at ``results_dir`` lacks, and append them to it.

    A new table starts with ``prior_resolutions``.  Misses are kept too, but not
    barcodes without a successful search, so that a later run tries them again.
    Stored rows and files stay as they are, and runs at the same time add each barcode only once.  Returns what this run resolved, the
    barcodes to try again included.
    """
    results = results_table(t.spark, results_dir)
    if not results.exists():
        results.publish(t.prior_resolutions, after=0)
    unseen = keys.select("ean").join(results.read(), "ean", "left_anti")
    unseen = write_and_read(unseen, work_path(t.spark, "unseen_barcodes", unique=True))
    fresh = write_and_read(
        resolved_brands(t, unseen).select("ean", F.current_timestamp().alias("resolved_at"), "brand", "designation"),
        work_path(t.spark, "new_resolutions", unique=True))
    results.add_new(fresh.join(W.searched_keys(t.search_responses), "ean", "left_semi"), "ean")
    return fresh


def results_table(spark: SparkSession, results_dir: str) -> VersionedTable:
    """The results of all runs so far: ean, resolved_at, brand and designation."""
    return VersionedTable(spark, results_dir, SCHEMAS["prior_resolutions"])


def _pending(t: Tables) -> DataFrame:
    pending = W.pending_keys(W.web_candidates(t.catalog_rows)).select("ean")
    return write_and_read(pending, work_path(t.spark, "pending_barcodes", unique=True))


def reuse_resolved(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Brand of each pending barcode: remembered from earlier runs (``reused``) or resolved now.

    ``results_dir`` names the lasting results table (see ``resolve_unseen``); without it, this
    run starts its own.
    """
    t = Tables(spark, tables_dir)
    results_dir = results_dir or work_path(spark, "resolutions", unique=True)
    keys = _pending(t)
    fresh = resolve_unseen(t, keys, results_dir)
    remembered = (results_table(spark, results_dir).read().join(keys, "ean", "left_semi")
                  .join(fresh.select("ean"), "ean", "left_anti"))
    return (remembered.select("ean", "brand", "designation", F.lit(True).alias("reused"))
            .unionByName(fresh.select("ean", "brand", "designation", F.lit(False).alias("reused"))))


def resolution_memory(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """The lasting results table after two runs over the same inputs; the second one adds nothing.

    ``added`` tells the rows of these runs from those of ``prior_resolutions``.
    """
    t = Tables(spark, tables_dir)
    results_dir = results_dir or work_path(spark, "resolutions", unique=True)
    keys = _pending(t)
    for _ in range(2):
        resolve_unseen(t, keys, results_dir)
    earlier = t.prior_resolutions.select("ean", F.lit(False).alias("added"))
    return (results_table(spark, results_dir).read().join(earlier, "ean", "left")
            .select("ean", "resolved_at", "brand", "designation", F.coalesce("added", F.lit(True)).alias("added")))


def fetch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Barcodes to look up or search and pages to fetch before the next run, with the lines that wait for each.

    ``kind`` is ``lookup``, ``search`` or ``page``.  Barcodes that an earlier run resolved need no search.
    """
    t = Tables(spark, tables_dir)
    # Stored before it is filtered: Spark would repeat the whole fill in each filter that it moves down.
    filled = write_and_read(lookup_fill(t.catalog_rows.select("row_id", "ean", "designation", "brand"), product_records(t.product_responses))
                            .select("row_id", "ean", "designation", "brand"), work_path(spark, "looked_up_lines", unique=True))
    pending = W.pending_keys(W.web_candidates(filled)).join(t.prior_resolutions, "ean", "left_anti").select("ean", "pending_rows")
    pending = write_and_read(pending, work_path(spark, "waiting_barcodes", unique=True))
    fetched = P.usable_pages(t.crawled_pages).select("url")
    return (fetching.to_look_up(t.catalog_rows, answered_keys(t.product_responses))
            .unionByName(fetching.to_search(pending, W.searched_keys(t.search_responses)))
            .unionByName(fetching.to_fetch(pending, _hit_urls(t), resolved_brands(t, pending), fetched)))
