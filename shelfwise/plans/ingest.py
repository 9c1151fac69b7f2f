"""Jobs of header mapping, catalogue ingest and table output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.headers import (catalog_lines, ensure_columns as ensure_op, header_collisions as collisions_op,
                                         normalize_headers as headers_op, split_by_header_check)
from shelfwise.plans.sql_fragments import key, lower_strip, title
from shelfwise.session import work_path
from shelfwise.sources.sink import write_and_read, write_table
from shelfwise.sources.tables import SCHEMAS, Tables, scan_catalog, table_path
from shelfwise.sources.versions import VersionedTable
from shelfwise.sources.workbooks import workbook_rows

_ALIASES = ("('famille', 'Famille'), ('sous famille', 'Sous-famille'), ('sous-famille', 'Sous-famille'), "
            "('segment', 'Segment'), ('désignation', 'Désignation'), ('marque', 'Marque'), "
            "('contenant', 'Contenant'), ('ean', 'EAN'), ('codebarre', 'EAN')")

# Reference SQL: canonical column name of every header cell.
HEADER_NAMES_SQL = f"""
WITH h AS (SELECT source_file, position, coalesce({lower_strip('header')}, '') AS h FROM sheet_headers),
     a AS (SELECT * FROM (VALUES {_ALIASES}) AS t(alias, name))
SELECT h.source_file, h.position, coalesce(a.name, {title('h.h')}) AS column_name, a.name IS NOT NULL AS recognized
FROM h LEFT JOIN a ON a.alias = h.h
"""

# Reference SQL: column names occurring at least twice in one file.
HEADER_COLLISIONS_SQL = f"""
SELECT source_file, column_name, CAST(count(*) AS BIGINT) AS occurrences, list_sort(list(position)) AS positions
FROM ({HEADER_NAMES_SQL}) n GROUP BY source_file, column_name HAVING count(*) >= 2
"""

# Reference SQL: absent columns replaced by defaults.
ENSURED_COLUMNS_SQL = f"""
WITH n AS ({HEADER_NAMES_SQL}),
     f AS (SELECT source_file,
                  bool_or(recognized AND column_name = 'EAN') AS has_ean,
                  bool_or(recognized AND column_name = 'Désignation') AS has_designation,
                  bool_or(recognized AND column_name = 'Marque') AS has_brand,
                  bool_or(recognized AND column_name = 'Contenant') AS has_quantity
           FROM n GROUP BY source_file)
SELECT c.row_id,
       CASE WHEN coalesce(f.has_ean, false) THEN c.ean ELSE '' END AS ean,
       CASE WHEN coalesce(f.has_designation, false) THEN c.designation ELSE '' END AS designation,
       CASE WHEN coalesce(f.has_brand, false) THEN c.brand ELSE '' END AS brand,
       CASE WHEN coalesce(f.has_quantity, false) THEN c.quantity END AS quantity
FROM catalog_rows c LEFT JOIN f ON f.source_file = c.source_file
"""

_CANONICAL = ("EAN", "Désignation", "Marque", "Contenant", "Famille", "Sous-famille", "Segment")
_REQUIRED = ("EAN", "Désignation", "Marque", "Famille", "Sous-famille", "Segment")

# Reference SQL: lines of files whose headers map each canonical name at most
# once and every required one at least once, with a clean barcode key.
INGESTED_CATALOG_SQL = f"""
WITH n AS ({HEADER_NAMES_SQL}),
     f AS (SELECT source_file, {", ".join(f"count(*) FILTER (WHERE recognized AND column_name = '{h}') AS c{i}"
                                          for i, h in enumerate(_CANONICAL))}
           FROM n GROUP BY source_file),
     ok AS (SELECT source_file FROM f
            WHERE {" AND ".join(f"c{i} <= 1" for i in range(len(_CANONICAL)))}
              AND {" AND ".join(f"c{_CANONICAL.index(h)} >= 1" for h in _REQUIRED)})
SELECT c.row_id, c.source_file, {key('c.ean')} AS ean, c.designation, c.brand, c.quantity, c.family,
       c.subfamily, c.segment, c.unit_price
FROM catalog_rows c JOIN ok ON ok.source_file = c.source_file
"""

# Reference SQL: the catalogue as written and read back.
STORED_CATALOG_SQL = "SELECT * REPLACE (timezone('UTC', ingested_at) AS ingested_at) FROM catalog_rows"


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical column name of every raw header cell."""
    return headers_op(Tables(spark, tables_dir).sheet_headers).select(
        "source_file", "position", "column_name", "recognized")


def header_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in which two header cells map to the same column name."""
    return collisions_op(headers_op(Tables(spark, tables_dir).sheet_headers))


def ensure_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with absent columns replaced by their defaults."""
    t = Tables(spark, tables_dir)
    return ensure_op(t.catalog_rows, headers_op(t.sheet_headers)).select(
        "row_id", "ean", "designation", "brand", "quantity")


def catalog_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate each file's headers, quarantine lines of failed files, write the typed catalogue.

    Both tables are written under ``out_dir`` (default: a fresh folder under
    the session's checkpoint folder); the ingested table is returned as read
    back from storage.
    """
    t = Tables(spark, tables_dir)
    ingested, quarantined = split_by_header_check(t.catalog_rows, headers_op(t.sheet_headers))
    out_dir = out_dir or work_path(spark, "catalog_ingest", unique=True)
    write_table(quarantined, f"{out_dir}/quarantine")
    return write_and_read(ingested, f"{out_dir}/catalog")


def catalog_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalogue table and read it back.

    A named ``out_dir`` is the caller's table location: writing there again
    publishes a new version of the table (see ``VersionedTable``), and a write that
    fails leaves the earlier one.  Without one, a fresh folder under the
    session's checkpoint folder is used.
    """
    if out_dir is None:
        return write_and_read(Tables(spark, tables_dir).catalog_rows,
                              f"{work_path(spark, 'catalog_sink', unique=True)}/catalog")
    table = VersionedTable(spark, f"{out_dir}/catalog", SCHEMAS["catalog_rows"])
    table.replace(Tables(spark, tables_dir).catalog_rows)
    return table.read()


def catalog_scan(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of the delivered catalogue lines (parquet or CSV) with the declared schema."""
    return scan_catalog(spark, table_path(tables_dir, "catalog_rows"), fmt)


def workbook_scan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode delivered workbooks into catalogue lines; unusable files go to a quarantine table with the reason.

    Both tables are written under ``out_dir`` (default: a fresh folder under the session's checkpoint folder).
    """
    return ingest_workbooks(Tables(spark, tables_dir).raw_workbooks, out_dir or work_path(spark, "workbook_scan", unique=True))


def ingest_workbooks(workbooks: DataFrame, out_dir: str) -> DataFrame:
    """Store the lines of ``workbooks`` (source_file, content), for example those of ``workbook_files``, as a table."""
    rows = write_and_read(workbook_rows(workbooks), work_path(workbooks.sparkSession, "workbook_rows", unique=True))
    lines, rejected = catalog_lines(rows)
    write_table(rejected, f"{out_dir}/quarantine")
    return write_and_read(lines, f"{out_dir}/catalog")
