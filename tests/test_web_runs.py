"""The web stage of whole runs: what is remembered of earlier ones, and what its plans shuffle."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from conftest import catalog_row, data_dir
from shelfwise.operators import web as W
from shelfwise.plans import web
from shelfwise.sources.tables import Tables

T0 = dt.datetime(2025, 1, 1)


def test_remembered_brand_and_designation_fill_their_own_cells(spark):
    lines = spark.createDataFrame([(i, str(i), None, None) for i in range(1, 5)], "row_id long, ean string, designation string, brand string")
    known = spark.createDataFrame([("1", "Val", "Miel Val 500 g"), ("2", "Val", None), ("3", None, "Miel 1 kg"), ("4", None, None)],
                                  "ean string, brand string, designation string")
    got = {r.row_id: (r.designation, r.brand, r.designation_filled, r.brand_filled) for r in W.web_fill(lines, known).collect()}
    assert got == {1: ("Miel Val 500 g", "Val", True, True), 2: (None, "Val", False, True), 3: ("Miel 1 kg", None, True, False), 4: (None, None, False, False)}


def exchanged(df) -> str:
    """What the exchanges of a plan carry."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return "\n".join(re.findall(r"\) (?:Broadcast)?Exchange\n(?:Input.*\n)?", df._jdf.queryExecution().explainString(mode)))


@pytest.mark.parametrize("keys", ["all", "pending"])
def test_no_html_is_shuffled(spark, keys):
    t = Tables(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = web.all_resolutions(t) if keys == "all" else web.resolved_brands(t, t.search_responses.select("ean").distinct())
        carried = exchanged(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "url" in carried and "html" not in carried


def test_broken_pages_are_listed(spark, tables):
    folder = tables(crawled_pages=[("a", T0, 200, "<title>x</title>"), ("b", T0, 200, "<title>x</title><![foo[x]]>"), ("c", T0, 404, "<![foo[x]]>")])
    assert [r.url for r in web.broken_pages(spark, folder).collect()] == ["b"]
    assert web.page_parse(spark, folder).columns == ["url", "jsonld", "title", "meta_brand", "microdata_brand"]


def test_wanted_pages_are_found_among_many(spark, tables):
    links = [f"https://shop.example/{i}" for i in range(300)]
    search = [(str(i), T0, 200, json.dumps({"items": [{"link": url}]})) for i, url in enumerate(links[:100])]
    folder = tables(search_responses=search, crawled_pages=[(url, T0, 200, "<p>") for url in links], catalog_rows=[catalog_row(1)])
    assert {r.url for r in web.page_scan(spark, folder).collect()} == set(links[:100])
