"""Product records by vote and the brand check, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from conftest import catalog_row
from shelfwise.plans import products

T0 = dt.datetime(2025, 1, 1)


def test_product_master_votes_by_form(spark, tables):
    folder = tables(
        catalog_rows=[catalog_row(1, ean="1", designation="Crème  75 g", brand="LULU", family=10, source_file="a"),
                      catalog_row(2, ean=" 1.0", designation="CREME 75 G", brand="Kador", source_file="a"),
                      catalog_row(3, ean="1", designation="CREME 75 G ", brand="non créé", source_file="b"),
                      catalog_row(4, ean="1", designation="Autre", brand="non  cree", source_file=None),
                      catalog_row(5, ean="2", designation="inconnu", brand=None, quantity="?", family=9999),
                      catalog_row(6, ean=None, designation="sans code")],
        category_codes=[(10, "famille", "Épicerie")])
    got = {r.ean: tuple(r)[1:] for r in products.product_master(spark, folder).collect()}
    # Brands tie with one vote each: the smallest form wins.
    assert got == {"1": (4, 2, "CREME 75 G", "Kador", "0.075", "Épicerie", None, None),
                   "2": (1, 1, None, None, None, None, None, None)}


def test_brand_audit(spark, tables):
    def product(brands):
        return json.dumps({"status": 1, "product": {"product_name": "x", "brands": brands}})

    page = '<meta property="og:brand" content="Kador">'
    search = json.dumps({"items": [{"link": "https://a.example/1"}]})
    folder = tables(
        catalog_rows=[catalog_row(1, ean="1", brand="Lulu"), catalog_row(2, ean="1", brand=" LÚLU "),
                      catalog_row(3, ean="1", brand="Kador"), catalog_row(4, ean="1", brand="Autre"),
                      catalog_row(5, ean="2", brand="Seul"), catalog_row(6, ean="1", brand="non créé"),
                      catalog_row(7, ean="3", brand="Riz")],
        product_responses=[("1", T0, product("Lulu, Bis")), ("3", T0, product(" , "))],
        search_responses=[("1", T0, 200, search)],
        crawled_pages=[("https://a.example/1", T0, 200, page)])
    got = {(r.ean, r.brand): (r.lines, r.in_record, r.on_page, r.contradicted)
           for r in products.brand_audit(spark, folder).collect()}
    assert got == {("1", "lulu"): (2, True, False, False), ("1", "kador"): (1, False, True, False),
                   ("1", "autre"): (1, False, False, True), ("2", "seul"): (1, None, None, False),
                   ("3", "riz"): (1, None, None, False)}
