"""Small jobs against rows written by hand; all input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from conftest import catalog_row
from shelfwise.plans import barcodes, classify, ingest, quality, quantity, web

T0 = dt.datetime(2025, 1, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_absent_columns_get_their_defaults(spark, tables):
    folder = tables(catalog_rows=[catalog_row(1, "1", "Sel", "Val", "1", source_file="all"), catalog_row(2, "2", "Riz", "Lulu", "?", source_file="few"),
                                  catalog_row(3, "3", "Thé", None, None, source_file="none")],
                    sheet_headers=[("all", i, h) for i, h in enumerate(("EAN", " désignation", "MARQUE", "contenant"))] + [("few", 1, "CodeBarre"), ("few", 2, "Designation")])
    assert rows(ingest.ensure_columns(spark, folder)) == [(1, "1", "Sel", "Val", "1"), (2, "2", "", "", None), (3, "", "", "", None)]


def test_cells_with_placeholders(spark, tables):
    folder = tables(catalog_rows=[catalog_row(1, designation=" NaN", brand=None, family=10, subfamily=9999), catalog_row(2, designation="", brand="None ", family=11)],
                    category_codes=[(10, "famille", "Épicerie "), (10, "segment", "Autre")])
    assert rows(quality.canonicalize_missing(spark, folder)) == [
        (1, "inconnu", "non cree", "épicerie", "divers famille", "divers famille"), (2, "", "non cree", *["divers famille"] * 3)]


def test_stand_in_designations(spark, tables):
    def search(*links):
        return json.dumps({"items": [{"link": x} for x in links]})

    folder = tables(search_responses=[("1", T0, 200, search("https://a.example/1", "https://a.example/2")), ("2", T0, 200, search("https://a.example/1"))],
                    crawled_pages=[("https://a.example/1", T0, 200, "<p>"), ("https://a.example/2", T0, 200, '<meta name="brand" content=" Val ">')])
    assert rows(web.synthesize_designation(spark, folder)) == [("1", "Produit Val")]


def test_labels_are_numbered_by_code_point(spark, tables):
    folder = tables(labelled_products=[(1, "x", " b", "S", "g"), (2, "x", "É", "S", "g"), (3, "x", "Z", "s ", "g"), (4, None, "no", "no", "no"), (5, "x", "b", "S", "g")])
    assert rows(classify.encode_labels(spark, folder)) == sorted([
        ("family", "Z", 0), ("family", "b", 1), ("family", "É", 2), ("subfamily", "S", 0), ("subfamily", "s", 1), ("segment", "g", 0)], key=str)


def test_pack_size_counters(spark, tables):
    folder = tables(catalog_rows=[catalog_row(1, designation="Miel 500 g"), catalog_row(2, designation="Miel 500 g", quantity="?"),
                                  catalog_row(3, designation="Miel 2x20cl", quantity=" "), catalog_row(4, designation="Miel")])
    assert rows(quantity.quantity_stage_stats(spark, folder)) == [(4, 2)]


def test_damaged_barcodes_are_restored(spark, tables):
    typed = {1: "3012345678902", 2: "3.01234567890E12", 3: "3.0123E12", 4: "12345670", 5: "12345670.0", 6: "12345671", 7: None, 8: "0", 9: "5.0E12",
             10: "4999999999999", 11: "3.012345678902E12", 12: "1E200", 13: "+3.01234568E12", 14: "2.00000000002E12", 15: "12345678901234"}
    folder = tables(catalog_rows=[catalog_row(i, ean) for i, ean in typed.items()],
                    product_responses=[(" 3012399999992 ", T0, None), ("2000000000015", T0, None)], search_responses=[("3012345678902", T0, 200, None)])
    got = {r.row_id: (r.key, r.barcode, r.state) for r in barcodes.repair_barcodes(spark, folder).collect()}
    whole = "3012345678902"
    assert got == {
        1: (whole, whole, "intact"), 2: ("3012345678900", whole, "restored"), 3: ("3012300000000", whole, "restored"),
        4: ("12345670", "0000012345670", "restored"), 5: ("12345670", "0000012345670", "restored"), 6: ("12345671", None, "invalid"),
        7: (None, None, "missing"), 8: ("0", None, "invalid"), 9: ("5000000000000", "4999999999999", "restored"),
        10: ("4999999999999", "4999999999999", "intact"), 11: (whole, whole, "intact"), 12: ("1" + "0" * 200, None, "invalid"),
        13: ("3012345680000", whole, "restored"), 14: ("2000000000020", "2000000000015", "restored"), 15: ("12345678901234", None, "invalid")}


def test_what_is_still_to_fetch(spark, tables):
    def hits(*links):
        return json.dumps({"items": [{"link": x} for x in links]})

    page = '<meta name="brand" content="Val">'
    named = json.dumps({"status": 1, "product": {"product_name": "Miel", "brands": "Lulu"}})
    folder = tables(
        catalog_rows=[catalog_row(i, ean, "inconnu", "non cree") for i, ean in enumerate(["1", "1.0", "2", "3", "4", "5", "6", None])] + [catalog_row(9, "7", "Sel", "Val")],
        product_responses=[("1", T0, "{"), ("2", T0, '{"status": 0}'), ("3", T0, named), ("4", T0, "[]"), ("5", T0, None), ("6", T0, "NaN")],
        search_responses=[("1", T0, 200, hits("https://a.fr/1", "//b.fr", "https://c.fr")), ("2", T0, 200, hits("HTTP://x.fr", "HTTP://x.fr", "/none")),
                          ("4", T0, 500, None), ("5", T0, 200, hits("//b.fr", "mailto:a@b.fr", "https://:80/"))],
        crawled_pages=[("https://a.fr/1", T0, 404, page), ("https://b.fr", T0, 200, page), ("https://c.fr", T0, 500, None)],
        prior_resolutions=[("6", T0, None, None)])
    assert rows(web.fetch_list(spark, folder)) == sorted([
        ("lookup", "1", 2), ("lookup", "5", 1), ("lookup", "6", 1), ("search", "4", 1), ("page", "https://a.fr/1", 2), ("page", "HTTP://x.fr", 1)], key=str)
