"""Physical plans: no pair-producing joins, no row-at-a-time Python, columns pruned at the scan."""

from __future__ import annotations

import re

import pytest

from pyspark.sql import functions as F

from conftest import data_dir
from shelfwise.operators.joins import join_known
from shelfwise.plans import classify, ingest, lookup, quality, quantity, web

JOBS = [
    quality.fold_text, quality.title_case, quality.normalize_keys, quality.decode_categories,
    quality.canonicalize_missing, quality.flag_empty_cells, quality.completeness_profile,
    quality.completeness_by_file, ingest.normalize_headers, ingest.header_collisions, ingest.ensure_columns,
    quantity.clean_quantity_text, quantity.parse_pack_format, quantity.convert_to_kg, quantity.extract_quantity,
    quantity.fill_quantity, quantity.quantity_stage_stats, quantity.quantity_recovery_report,
    lookup.product_records, lookup.lookup_candidates, lookup.lookup_fill, lookup.lookup_stage_stats,
    web.search_hits, web.normalize_urls, web.page_scan, web.page_parse, web.page_brands, web.page_brand_sources,
    web.resolve_brand, web.web_candidates, web.pending_keys, web.budget_keys, web.web_fill,
    web.budgeted_web_fill, web.web_stage_stats, classify.training_rows, classify.encode_labels,
    classify.embed_text, classify.stratified_split, classify.classify_candidates,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pairs_and_no_row_at_a_time_python(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


@pytest.mark.parametrize("job, columns", [
    (quality.normalize_keys, {"row_id", "ean"}),
    (quantity.fill_quantity, {"row_id", "designation", "quantity"}),
    (web.web_candidates, {"row_id", "ean", "designation", "brand"}),
])
def test_scan_reads_only_needed_columns(spark, job, columns):
    plan = _plan(job(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    read = {f.split(":")[0] for s in schemas for f in s.split(",")}
    assert read == columns


@pytest.mark.parametrize("job", [web.resolve_brand, web.web_fill, web.budgeted_web_fill], ids=lambda j: j.__name__)
def test_pages_are_parsed_in_one_pass(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert len(re.findall(r"MapInPandas", plan)) == 1
    assert len(re.findall(r"ArrowEvalPython \[_resolve_relative", plan)) <= 1


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_lines_of_one_barcode_in_one_file_are_filled_by_many_tasks(spark, broadcast):
    settings = {"spark.sql.autoBroadcastJoinThreshold": broadcast, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    lines = spark.range(0, 800, 1, 1).select(F.col("id").alias("row_id"), F.lit("3400000000005").alias("ean"),
                                             F.lit("miel").alias("designation"), F.lit(None).cast("string").alias("brand"))
    known = spark.createDataFrame([("3400000000005", "Val")], "ean string, found string")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = [r["count"] for r in join_known(lines, known, F.col("brand").isNull()).where("found = 'Val'")
                 .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 800 and max(sizes) < 200
