"""Job-level checks on small hand-built tables: headers, page selection, shop statistics, budget,
and the classifier jobs end to end.

Catalogue lines, pages and labelled products below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from conftest import catalog_row
from shelfwise.plans import classify as PC
from shelfwise.plans import ingest, web

T0 = dt.datetime(2025, 1, 1)


def test_header_collisions(spark, tables):
    folder = tables(sheet_headers=[("a", 1, "EAN"), ("a", 2, "codebarre"), ("a", 3, "Marque"), ("a", 4, " ean "),
                                   ("b", 1, "Marque"), ("b", 2, "TVA"), ("b", 3, "tva")])
    got = {(r.source_file, r.column_name): (r.occurrences, list(r.positions))
           for r in ingest.header_collisions(spark, folder).collect()}
    assert got == {("a", "EAN"): (3, [1, 2, 4]), ("b", "Tva"): (2, [2, 3])}


def _search(*links):
    return json.dumps({"items": [{"title": "t", "link": link} for link in links]})


def _page(brand_meta=None, title=None):
    head = (f'<meta name="brand" content="{brand_meta}">' if brand_meta else "") + \
           (f"<title>{title}</title>" if title else "")
    return f"<html><head>{head}</head><body></body></html>"


def _web(tables):
    return tables(
        catalog_rows=[catalog_row(i, ean=f"{i:04d}", designation="inconnu") for i in range(1, 5)],
        search_responses=[("0001", T0, 200, _search("https://Shop.example:8080/p/1", "https://b.example/p/2")),
                          ("0002", T0, 200, _search("https://b.example/p/2")),
                          ("0003", T0, 200, _search("https://c.example/p/3")),
                          ("0004", T0, 200, _search("https://user@d.example/p/4"))],
        crawled_pages=[("https://Shop.example:8080/p/1", T0, 200, _page(title="Marque : Lulu")),
                       ("https://b.example/p/2", T0, 200, _page(brand_meta="Kador")),
                       ("https://c.example/p/3", T0, 503, None),
                       ("https://user@d.example/p/4", T0, 200, _page()),
                       ("https://e.example/unlinked", T0, 200, _page(brand_meta="Nobody"))])


def test_page_scan_keeps_linked_usable_pages_once(spark, tables):
    got = sorted(r.url for r in web.page_scan(spark, _web(tables)).collect())
    assert got == ["https://Shop.example:8080/p/1", "https://b.example/p/2", "https://user@d.example/p/4"]


def test_page_brand_sources_by_host(spark, tables):
    got = {(r.host, r.source): r.pages for r in web.page_brand_sources(spark, _web(tables)).collect()}
    assert got == {("shop.example", "title"): 1, ("b.example", "meta"): 1, ("d.example", None): 1,
                   ("e.example", "meta"): 1}


def test_budgeted_fill_serves_only_budgeted_keys(spark, tables):
    folder = _web(tables)
    got = {r.row_id: (r.brand, r.brand_filled) for r in web.budgeted_web_fill(spark, folder, budget=1).collect()}
    assert got == {1: ("Lulu", True), 2: (None, False), 3: (None, False), 4: (None, False)}
    full = {r.row_id: r.brand for r in web.web_fill(spark, folder).collect()}
    assert full == {1: "Lulu", 2: "Kador", 3: None, 4: None}


LABELLED = [
    (1, "lait entier bio 1 l", "Crèmerie", "Lait", "Lait entier"),
    (2, "lait demi écrémé 1 l", "Crèmerie", "Lait", "Lait demi"),
    (3, "yaourt nature x4", "Crèmerie", "Yaourts", "Yaourt nature"),
    (4, "yaourt fraise x4", "Crèmerie", "Yaourts", "Yaourt fruits"),
    (5, "pomme golden 1 kg", "Fruits", "Pommes", "Pomme jaune"),
    (6, "pomme gala 1 kg", "Fruits", "Pommes", "Pomme rouge"),
    (7, "banane bio", "Fruits", "Bananes", "Banane"),
    (8, "banane cavendish", "Fruits", "Bananes", "Banane"),
    (9, None, "Fruits", "Bananes", "Banane"),
    (10, "poire", None, "Poires", "Poire"),
    (11, "Inconnu", " divers famille ", "divers famille", "divers famille"),
] * 3

CODES = [(1, "famille", "Crèmerie"), (2, "famille", "Fruits")]


def _catalog(tables):
    rows = [catalog_row(1, designation="lait entier bio", family=None),
            catalog_row(2, designation="banane bio", family=9999),
            catalog_row(3, designation="pomme golden", family=77),
            catalog_row(4, designation="yaourt fraise", family=1),
            catalog_row(5, designation="banane cavendish", family=1)]
    labelled = [(i * 100 + r[0], *r[1:]) for i, r in enumerate(LABELLED)]
    return tables(catalog_rows=rows, category_codes=CODES, labelled_products=labelled)


def test_classifier_jobs_end_to_end(spark, tables):
    folder = _catalog(tables)
    trained = {r.level: (r.classes, r.training_rows) for r in PC.train_classifiers(spark, folder).collect()}
    assert trained == {"family": (3, 27), "subfamily": (5, 27), "segment": (8, 27)}
    assert sorted(r.row_id for r in PC.classify_candidates(spark, folder).collect()) == [1, 2, 3]
    predicted = {r.row_id: r.family for r in PC.model_roundtrip(spark, folder).collect()}
    assert predicted == {1: "Crèmerie", 2: "Fruits", 3: "Fruits"}
    filled = {r.row_id: (r.family, r.predicted) for r in PC.classify_fill(spark, folder).collect()}
    assert filled == {1: ("Crèmerie", True), 2: ("Fruits", True), 3: ("Fruits", True),
                      4: ("Crèmerie", False), 5: ("Crèmerie", False)}
    stats = PC.classify_stage_stats(spark, folder).collect()[0].asDict()
    assert stats == {"status": "success", "famille_filled": 3, "sous_famille_filled": 3, "segment_filled": 3}
    odd = {r.row_id: r.predicted_family for r in PC.category_inconsistencies(spark, folder, threshold=0.5).collect()}
    assert odd == {5: "Fruits"}


def test_classify_without_training_data(spark, tables):
    folder = tables(catalog_rows=[catalog_row(1, designation="lait", family=None)], category_codes=CODES,
                    labelled_products=[(1, None, "Fruits", "Pommes", "Pomme")])
    stats = PC.classify_stage_stats(spark, folder).collect()[0].asDict()
    assert stats["status"] == "not run"
    assert PC.model_roundtrip(spark, folder).count() == 0
    assert [(r.family, r.predicted) for r in PC.classify_fill(spark, folder).collect()] == [(None, False)]
