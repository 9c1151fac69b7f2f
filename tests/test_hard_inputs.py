"""Inputs that are rare but valid, or broken in ways that must not fail a job; all made up for these tests."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key
from shelfwise.operators.brands import brand_from_blocks, page_brands
from shelfwise.operators.categories import decode_categories
from shelfwise.operators.classify import consistent_paths
from shelfwise.sources.responses import product_records, search_hits


def test_keys_in_exponent_form(spark):
    keys = {"1E20": "1" + "0" * 20, "1E-9": None, "-3E5": None, "3.01234567890E12": "3012345678900", "120E-1": "12",
            "125E-1": None, "0E5": "0", "9007199254740993E0": "9007199254740993", "E5": "E5", "1E0000000012": "1" + "0" * 12,
            "1E308": "1" + "0" * 308, "1E309": None, "1E23456789": None, "1E999999999": None, "1E99999999999999999999": None,
            "0E99999999999": "0", "1E-99999999999": None, "10E-01": "1", "1E": "1E"}
    got = spark.createDataFrame([(k,) for k in keys], "ean string").select("ean", normalize_key(F.col("ean"))).collect()
    assert dict(map(tuple, got)) == keys


def test_brand_five_thousand_levels_down():
    brand = '{"@type": "Product", "brand": "Brumelle"}'
    assert brand_from_blocks(['{"a": [' * 2500 + brand + "]}" * 2500]) == "Brumelle"


def test_a_blank_brand_hides_what_its_node_holds():
    node = {"@type": ["Offer"], "brand": " ", "inner": {"@type": "product", "brand": "Hidden"}}
    assert brand_from_blocks([json.dumps(node)]) is None
    assert brand_from_blocks([json.dumps([node, {"@type": "PRODUCT", "manufacturer": {"name": "", "brand": " Shown "}}])]) == "Shown"


@pytest.mark.parametrize(("body", "found"), [
    ('{"status": 1}', True), ('{"status": 1.0}', True), ('{"status": true}', False), ('{"status": "1"}', False),
    ('{"status": 1} more', False), ('{"status": 0, "status": 1}', True), ('{"status": 1', False), ('{"status": NaN}', False), (None, False)])
def test_product_status_is_read_strictly(spark, body, found):
    rows = spark.createDataFrame([("1", None, body)], "ean string, fetched_at timestamp, body string")
    assert [r.found for r in product_records(rows).collect()] == [found]


def test_search_bodies_are_read_strictly(spark):
    good = '{"items": [{"link": 5}, {"link": "https://a.example/"}], "items2": 0}'
    rows = spark.createDataFrame([("1", None, 200, good), ("2", None, 200, good + "x"), ("3", None, 200, good[:-3])],
                                 "ean string, fetched_at timestamp, http_status int, body string")
    assert [tuple(r) for r in search_hits(rows).collect()] == [("1", 2, "https://a.example/")]


def test_large_category_codes_stay_apart(spark):
    codes = spark.createDataFrame([(2**53, "famille", "A"), (2**53 + 1, "famille", "B")], "code long, level string, name string")
    catalog = spark.createDataFrame([(2**53 + 1,)], "family long")
    assert [r.family for r in decode_categories(catalog, codes).collect()] == ["B"]


def test_a_label_newer_than_the_model_is_never_chosen(spark):
    vocab = {"family": ["a"], "subfamily": ["b"], "segment": ["c"]}
    scored = spark.createDataFrame([(1, [0.1], [0.1], [0.1])], "row_id int, family_probs array<double>, subfamily_probs array<double>, segment_probs array<double>")
    assert [tuple(r) for r in consistent_paths(scored, [("A", "b", "c"), ("a", "b", "c")], vocab).collect()] == [(1, "a", "b", "c")]


def test_halves_of_split_characters_fail_no_job(spark):
    half = "Miel \\ud83d"  # half an emoji, as broken JSON writers store it
    product = f'{{"status": 1, "product": {{"product_name": "{half}", "brands": "\\ud83d\\ude00 {half}"}}}}'
    rows = spark.createDataFrame([("1", None, product)], "ean string, fetched_at timestamp, body string")
    assert [tuple(r) for r in product_records(rows).collect()] == [("1", True, "Miel \ufffd", "\U0001f600 Miel \ufffd")]
    rows = spark.createDataFrame([("1", None, 200, f'{{"items": [{{"link": "{half}"}}]}}')], "ean string, fetched_at timestamp, http_status int, body string")
    assert [r.link for r in search_hits(rows).collect()] == ["Miel \ufffd"]
    page = f'<script type="application/ld+json">{{"@type": "Product", "brand": "{half}"}}</script>'
    pages = spark.createDataFrame([("u", 200, page)], "url string, http_status int, html string")
    assert [r.brand for r in page_brands(pages).collect()] == ["Miel \ufffd"]
