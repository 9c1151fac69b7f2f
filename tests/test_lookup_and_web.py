"""Product lookup and web stages: stored answers decoded, ranks honoured, present cells never changed.

Barcodes, responses and pages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from conftest import catalog_row
from shelfwise.plans import lookup as L
from shelfwise.plans import web as W

T0, T1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)


def _product(name, brands, status=1):
    return json.dumps({"code": "x", "status": status, "product": {"product_name": name, "brands": brands}})


def _search(*links):
    return json.dumps({"items": [{"title": "t", "link": link} for link in links]})


def _page_with_brand(brand):
    return f'<html><head><meta property="og:brand" content="{brand}"></head><body></body></html>'


def test_product_records_latest_answer_and_bad_bodies(spark, tables):
    folder = tables(product_responses=[
        ("0001", T0, _product("Old", "OldBrand")), ("0001", T1, _product("New", "A, B")),
        ("0002", T0, '{"status": 1, "product": {"product_na'),
        ("0003", T0, _product("Gone", "X", status=0)),
        (" 0004 ", T0, _product(12, "")),
    ])
    got = {r.ean: (r.found, r.product_name, r.brands) for r in L.product_records(spark, folder).collect()}
    assert got == {"0001": (True, "New", "A, B"), "0002": (False, None, None), "0003": (False, None, None),
                   "0004": (True, None, "")}


def test_lookup_fill_placeholders_only(spark, tables):
    folder = tables(
        catalog_rows=[catalog_row(1, ean="0001", designation="INCONNU", brand="non cree"),
                      catalog_row(2, ean="0001.0", designation="lait entier", brand=None),
                      catalog_row(3, ean="0001", designation="?", brand="Non Créé"),
                      catalog_row(4, ean=None, designation="inconnu", brand="nan"),
                      catalog_row(5, ean="0009", designation="inconnu", brand="lulu")],
        product_responses=[("0001", T0, _product("biscuit au beurre", "Lulu, Kador"))])
    got = {r.row_id: (r.designation, r.brand, r.designation_filled, r.brand_filled)
           for r in L.lookup_fill(spark, folder).collect()}
    assert got == {1: ("Biscuit Au Beurre", "Lulu, Kador", True, True),
                   2: ("Lait Entier", "Lulu, Kador", False, True),
                   3: ("?", "Non Créé", False, False),
                   4: ("Inconnu", "Non Cree", False, False),
                   5: ("Inconnu", "Lulu", False, False)}
    stats = L.lookup_stage_stats(spark, folder).collect()[0].asDict()
    assert stats == {"total_rows": 5, "designation_filled": 1, "brand_filled": 2, "api_calls": 2}


def _web_tables(tables):
    return tables(
        catalog_rows=[catalog_row(1, ean="0001", designation="inconnu", brand=None),
                      catalog_row(2, ean="0001", designation="Riz 1 kg", brand="non créé"),
                      catalog_row(3, ean="0002", designation="Pâtes", brand="Barilla"),
                      catalog_row(4, ean="0003", designation=None, brand="  "),
                      catalog_row(5, ean="", designation=None, brand=None),
                      catalog_row(6, ean="0004", designation="non creé", brand="NON CRÉÉE")],
        search_responses=[("0001", T0, 200, _search("//a.example/p/1", "https://b.example/p/2", "https://c.example/p/3")),
                          ("0003", T0, 200, _search("/p/rel", "https://c.example/p/3", "https://d.example/p/4",
                                                    "https://e.example/p/5")),
                          ("0003", T1, 500, None),
                          ("0004", T0, 429, None)],
        crawled_pages=[("https://a.example/p/1", T0, 404, _page_with_brand("Dead")),
                       ("https://b.example/p/2", T0, 200, _page_with_brand("Lulu")),
                       ("https://c.example/p/3", T0, 200, _page_with_brand("Kador")),
                       ("https://e.example/p/5", T0, 200, _page_with_brand("TooFar"))])


def test_resolve_brand_best_rank(spark, tables):
    folder = _web_tables(tables)
    got = {r.ean: (r.brand, r.rank, r.designation) for r in W.resolve_brand(spark, folder).collect()}
    assert got == {"0001": ("Lulu", 2, "Produit Lulu"), "0003": ("Kador", 2, "Produit Kador"),
                   "0004": (None, None, None)}


def test_web_fill_writes_missing_cells_only(spark, tables):
    folder = _web_tables(tables)
    got = {r.row_id: (r.designation, r.brand, r.designation_filled, r.brand_filled)
           for r in W.web_fill(spark, folder).collect()}
    assert got == {1: ("Produit Lulu", "Lulu", True, True),
                   2: ("Riz 1 kg", "Lulu", False, True),
                   3: ("Pâtes", "Barilla", False, False),
                   4: ("Produit Kador", "Kador", True, True),
                   5: (None, None, False, False),
                   6: ("non creé", "NON CRÉÉE", False, False)}
    stats = W.web_stage_stats(spark, folder).collect()[0].asDict()
    assert stats == {"eans_considered": 2, "failed_eans": 0, "api_calls": 2, "marque_filled_cells": 3,
                     "designation_filled_cells": 2, "skipped_already_filled": 0}


def test_budget_serves_first_searched_keys(spark, tables):
    rows = [catalog_row(i, ean=f"{i:04d}", designation="inconnu") for i in range(1, 8)]
    searches = [(f"{i:04d}", T0, 200 if i % 2 else 500, _search("https://b.example/p/2")) for i in range(1, 8)]
    folder = tables(catalog_rows=rows, search_responses=searches,
                    crawled_pages=[("https://b.example/p/2", T0, 200, _page_with_brand("Lulu"))])
    from shelfwise.operators import web as WO
    from shelfwise.sources.tables import Tables
    t = Tables(spark, folder)
    pending = WO.pending_keys(WO.web_candidates(t.catalog_rows))
    served = {r.ean: r.served_order for r in WO.budget_keys(pending, t.search_responses, budget=2).collect()}
    assert served == {"0001": 1, "0003": 2}


def test_reuse_resolved_keeps_prior_misses(spark, tables):
    folder = _web_tables(tables)
    import os
    from shelfwise.sources.tables import SCHEMAS
    spark.createDataFrame([("0001", T0, None, None), ("0777", T0, "Other", "Produit Other")],
                          SCHEMAS["prior_resolutions"]).write.parquet(os.path.join(folder, "prior_resolutions.parquet"))
    got = {r.ean: (r.brand, r.designation, r.reused) for r in W.reuse_resolved(spark, folder).collect()}
    assert got == {"0001": (None, None, True), "0003": ("Kador", "Produit Kador", False)}


def test_reuse_resolved_results_table(spark, tables, tmp_path):
    folder = tables(
        catalog_rows=[catalog_row(1, ean="0001", brand=None), catalog_row(2, ean="0002", brand=None),
                      catalog_row(3, ean="0003", brand=None), catalog_row(4, ean="0004", brand=None)],
        search_responses=[("0001", T0, 200, _search("https://b.example/p/2")),
                          ("0002", T0, 200, _search("https://none.example/p")),
                          ("0003", T0, 429, None)],
        crawled_pages=[("https://b.example/p/2", T0, 200, _page_with_brand("Lulu"))])
    import os
    from shelfwise.sources.tables import SCHEMAS
    spark.createDataFrame([("0004", T0, "Old", "Produit Old"), ("0999", T0, None, None)],
                          SCHEMAS["prior_resolutions"]).write.parquet(os.path.join(folder, "prior_resolutions.parquet"))
    out = str(tmp_path / "results")
    answer = {r.ean: (r.brand, r.reused) for r in W.reuse_resolved(spark, folder, results_dir=out).collect()}
    assert answer == {"0001": ("Lulu", False), "0002": (None, False), "0003": (None, False), "0004": ("Old", True)}
    stored = {r.ean: r.brand for r in W.results_table(spark, out).read().collect()}
    # Prior rows stay; new hits and new misses are kept; the failed search (0003) is left out to be retried.
    assert stored == {"0004": "Old", "0999": None, "0001": "Lulu", "0002": None}
    # A second run starts from that table: its files stay, and only the failed search is tried again.
    files = {f: f.stat().st_mtime for f in (tmp_path / "results" / "data").rglob("part-*")}
    again = {r.ean: (r.brand, r.reused) for r in W.reuse_resolved(spark, folder, results_dir=out).collect()}
    assert again == {"0001": ("Lulu", True), "0002": (None, True), "0003": (None, False), "0004": ("Old", True)}
    assert files and files == {f: f.stat().st_mtime for f in files}
    assert W.results_table(spark, out).read().count() == 4
    memory = {r.ean: (r.brand, r.added, r.resolved_at == T0) for r in W.resolution_memory(spark, folder).collect()}
    assert memory == {"0004": ("Old", False, True), "0999": (None, False, True), "0001": ("Lulu", True, False),
                      "0002": (None, True, False)}
