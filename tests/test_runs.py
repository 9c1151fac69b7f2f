"""Sink round trip, completeness reports, the whole enrichment run, and partitioning invariance."""

from __future__ import annotations

import os

import pytest

from conftest import catalog_row, data_dir
from shelfwise.plans import ingest, quality, quantity, web
from shelfwise.sources.tables import Tables


def test_sink_round_trip_and_overwrite(spark, tmp_path):
    cat = Tables(spark, data_dir("odd")).catalog_rows
    out = str(tmp_path / "out")
    ingest.catalog_sink(spark, data_dir("sf0.001"), out_dir=out)
    back = ingest.catalog_sink(spark, data_dir("odd"), out_dir=out)
    assert back.schema == cat.schema
    assert back.count() == cat.count()
    assert back.exceptAll(cat).count() == 0 and cat.exceptAll(back).count() == 0


def test_csv_round_trip_is_exact(spark, tmp_path):
    from shelfwise.sources.sink import write_table
    from shelfwise.sources.tables import scan_catalog
    cat = Tables(spark, data_dir("odd")).catalog_rows
    write_table(cat, str(tmp_path / "csv"), fmt="csv")
    back = scan_catalog(spark, str(tmp_path / "csv"), fmt="csv")
    assert back.schema == cat.schema
    assert back.exceptAll(cat).count() == 0 and cat.exceptAll(back).count() == 0


def test_ingest_quarantines_bad_files(spark, tables, tmp_path):
    headers = [("good", 1, "EAN"), ("good", 2, "Désignation"), ("good", 3, "Marque"), ("good", 4, "Famille"),
               ("good", 5, "Sous famille"), ("good", 6, "Segment"),
               ("dup", 1, "EAN"), ("dup", 2, "CodeBarre"), ("dup", 3, "Désignation"), ("dup", 4, "Marque"),
               ("dup", 5, "Famille"), ("dup", 6, "Sous-famille"), ("dup", 7, "Segment"),
               ("plain", 1, "EAN"), ("plain", 2, "Designation"), ("plain", 3, "Marque"), ("plain", 4, "Famille"),
               ("plain", 5, "Sous-famille"), ("plain", 6, "Segment")]
    rows = [catalog_row(1, ean=" 0001.0 ", source_file="good"), catalog_row(2, source_file="dup"),
            catalog_row(3, source_file="plain"), catalog_row(4, source_file="unknown"),
            catalog_row(5, source_file=None)]
    folder = tables(catalog_rows=rows, sheet_headers=headers)
    out = str(tmp_path / "ingest")
    got = ingest.catalog_ingest(spark, folder, out_dir=out).collect()
    assert [(r.row_id, r.ean) for r in got] == [(1, "0001")]
    reasons = {r.row_id: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert set(reasons) == {2, 3, 4, 5}
    assert "EAN" in reasons[2] and "Désignation" in reasons[3]


def test_profile_counts_add_up(spark):
    prof = quality.completeness_profile(spark, data_dir("odd")).collect()
    assert len(prof) == 6
    for r in prof:
        assert r.empty_count + r.filled_count == r.total_rows
        assert abs(r.empty_percentage + r.filled_percentage - 100.0) < 0.011


def test_web_fill_never_changes_present_cells(spark):
    folder = data_dir("odd")
    cat = {r.row_id: r for r in Tables(spark, folder).catalog_rows.collect()}
    for r in web.web_fill(spark, folder).collect():
        if not r.brand_filled:
            assert r.brand == cat[r.row_id].brand
        if not r.designation_filled:
            assert r.designation == cat[r.row_id].designation


def test_command_line_run(tmp_path):
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = str(tmp_path / "cli")
    done = subprocess.run([sys.executable, "-m", "shelfwise", data_dir("sf0.001"), out,
                           "--model-dir", str(tmp_path / "model")],
                          cwd=root, capture_output=True, text=True, timeout=600,
                          env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"})
    assert done.returncode == 0, done.stderr[-2000:]
    assert "quantity" in done.stdout
    assert {"catalog", "report", "resolutions"} <= set(os.listdir(out))
