"""Each job whose result SQL can state exactly is compared with its reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from shelfwise.plans import barcodes, classify, ingest, lookup, quality, quantity, web

TABLES = ["catalog_rows", "sheet_headers", "category_codes", "labelled_products", "product_responses",
          "search_responses", "crawled_pages", "prior_resolutions"]

CASES = {
    "fold_text": (quality.fold_text, quality.FOLDED_TEXT_SQL),
    "title_case": (quality.title_case, quality.TITLE_CASED_SQL),
    "normalize_keys": (quality.normalize_keys, quality.BARCODE_KEYS_SQL),
    "repair_barcodes": (barcodes.repair_barcodes, barcodes.REPAIRED_BARCODES_SQL),
    "decode_categories": (quality.decode_categories, quality.DECODED_CATEGORIES_SQL),
    "canonicalize_missing": (quality.canonicalize_missing, quality.CANONICAL_CELLS_SQL),
    "flag_empty_cells": (quality.flag_empty_cells, quality.EMPTY_FLAGS_SQL),
    "completeness_profile": (quality.completeness_profile, quality.COMPLETENESS_SQL),
    "completeness_by_file": (quality.completeness_by_file, quality.COMPLETENESS_BY_FILE_SQL),
    "normalize_headers": (ingest.normalize_headers, ingest.HEADER_NAMES_SQL),
    "header_collisions": (ingest.header_collisions, ingest.HEADER_COLLISIONS_SQL),
    "ensure_columns": (ingest.ensure_columns, ingest.ENSURED_COLUMNS_SQL),
    "catalog_ingest": (ingest.catalog_ingest, ingest.INGESTED_CATALOG_SQL),
    "catalog_sink": (ingest.catalog_sink, ingest.STORED_CATALOG_SQL),
    "catalog_scan": (ingest.catalog_scan, ingest.STORED_CATALOG_SQL),
    "clean_quantity_text": (quantity.clean_quantity_text, quantity.CLEANED_DESIGNATIONS_SQL),
    "parse_pack_format": (quantity.parse_pack_format, quantity.PACK_FORMATS_SQL),
    "convert_to_kg": (quantity.convert_to_kg, quantity.UNIT_WEIGHTS_SQL),
    "extract_quantity": (quantity.extract_quantity, quantity.PACK_WEIGHTS_SQL),
    "fill_quantity": (quantity.fill_quantity, quantity.FILLED_QUANTITIES_SQL),
    "quantity_stage_stats": (quantity.quantity_stage_stats, quantity.QUANTITY_COUNTERS_SQL),
    "quantity_recovery_report": (quantity.quantity_recovery_report, quantity.QUANTITY_RECOVERY_SQL),
    "product_records": (lookup.product_records, lookup.PRODUCT_RECORDS_SQL),
    "lookup_candidates": (lookup.lookup_candidates, lookup.LOOKUP_CANDIDATES_SQL),
    "lookup_fill": (lookup.lookup_fill, lookup.LOOKUP_FILL_SQL),
    "lookup_stage_stats": (lookup.lookup_stage_stats, lookup.LOOKUP_COUNTERS_SQL),
    "search_hits": (web.search_hits, web.SEARCH_HITS_SQL),
    "normalize_urls": (web.normalize_urls, web.HIT_URLS_SQL),
    "web_candidates": (web.web_candidates, web.WEB_CANDIDATES_SQL),
    "pending_keys": (web.pending_keys, web.PENDING_KEYS_SQL),
    "budget_keys": (web.budget_keys, web.BUDGET_KEYS_SQL),
    "training_rows": (classify.training_rows, classify.TRAINING_ROWS_SQL),
    "encode_labels": (classify.encode_labels, classify.LABEL_VOCABULARY_SQL),
}


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (np.floating, float)):
        return None if math.isnan(v) else round(float(v), 9)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    tables_dir = data_dir(folder)
    got = job(spark, tables_dir)
    cols = got.columns
    spark_rows = sorted((tuple(_norm(r[c]) for c in cols) for r in got.collect()), key=repr)
    ref = _duck(tables_dir).execute(sql).fetchdf()
    assert set(cols) <= set(ref.columns), f"reference SQL lacks {set(cols) - set(ref.columns)}"
    ref_rows = sorted((tuple(_norm(v) for v in r) for r in ref[cols].itertuples(index=False)), key=repr)
    assert len(spark_rows) == len(ref_rows)
    assert spark_rows == ref_rows
