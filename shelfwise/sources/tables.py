"""Typed readers for the tables an enrichment run consumes.

Schemas are declared, not inferred: a scan over many files then never reads
footers just to agree on types, and a drifted file fails loudly.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()
B = T.BinaryType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One catalogue line as read from a retailer sheet.
    "catalog_rows": _schema(("row_id", L), ("source_file", S), ("sheet_row", I), ("ean", S),
                            ("designation", S), ("brand", S), ("quantity", S), ("family", L),
                            ("subfamily", L), ("segment", L), ("unit_price", D), ("ingested_at", TS)),
    # Raw header cells of each delivered file.
    "sheet_headers": _schema(("source_file", S), ("position", I), ("header", S)),
    # Deliveries as the xlsx files themselves.
    "raw_workbooks": _schema(("source_file", S), ("delivered_at", TS), ("content", B)),
    # Category taxonomy: one name per (level, code).
    "category_codes": _schema(("code", L), ("level", S), ("name", S)),
    # Designations with known categories, for training.
    "labelled_products": _schema(("row_id", L), ("designation", S), ("family", S),
                                 ("subfamily", S), ("segment", S)),
    # Stored product-database answers per barcode.
    "product_responses": _schema(("ean", S), ("fetched_at", TS), ("body", S)),
    # Stored web-search answers per barcode.
    "search_responses": _schema(("ean", S), ("fetched_at", TS), ("http_status", I), ("body", S)),
    # Stored pages for search links.
    "crawled_pages": _schema(("url", S), ("fetched_at", TS), ("http_status", I), ("html", S)),
    # Barcode results of an earlier web resolution run.
    "prior_resolutions": _schema(("ean", S), ("resolved_at", TS), ("brand", S), ("designation", S)),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


# CSV settings under which every catalogue value survives a write and a read:
# white space kept, line breaks inside quoted cells, null written as the
# conventional \N so that it stays distinct from "", timestamps with
# microseconds.  (A cell holding the text \N itself would read back as null.)
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def scan_catalog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of delivered catalogue files (one file or a folder of them).

    Parquet and CSV are read with the declared ``catalog_rows`` schema, so no
    file is sampled to infer types and a drifted file fails loudly.  Parquet
    files are split across tasks; a CSV file is one task, since its cells may
    hold line breaks.
    """
    reader = spark.read.schema(SCHEMAS["catalog_rows"]).format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)
