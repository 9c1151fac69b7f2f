"""Shared fixtures: one local Spark session and the folders of test tables.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from shelfwise.session import build_session
from shelfwise.sources.tables import SCHEMAS


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    ckpt = tmp_path_factory.mktemp("ckpt")
    session = build_session(master="local[4]", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": str(ckpt)})
    yield session
    session.stop()


@pytest.fixture
def tables(spark, tmp_path):
    """Write small hand-built tables into a folder laid out like the real ones; returns a writer."""
    def write(**rows_by_table):
        for name, rows in rows_by_table.items():
            spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(
                os.path.join(tmp_path, f"{name}.parquet"))
        return str(tmp_path)
    return write


def catalog_row(row_id, ean=None, designation=None, brand=None, quantity=None, family=None, subfamily=None,
                segment=None, source_file="r001/catalogue_0000001_20250101.xlsx"):
    """One ``catalog_rows`` tuple with defaults for the columns a test does not care about."""
    return (row_id, source_file, row_id + 1, ean, designation, brand, quantity, family, subfamily, segment,
            1.0, None)
