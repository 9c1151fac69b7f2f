"""Jobs of text folding, category decoding and completeness reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key
from shelfwise.functions.text import fold_text as fold_expr, title_case as title_expr
from shelfwise.operators.categories import canonicalize_missing as canonical_op, decode_categories as decode_op
from shelfwise.operators.quality import REPORT_COLUMNS, completeness_profile as profile_op, \
    flag_categories, flag_empty_cells as flags_op
from shelfwise.plans.sql_fragments import canonical, fold, key, pct, report_empty, title
from shelfwise.sources.tables import Tables

# Reference SQL: category names joined per level; unknown codes give null.
DECODED_CATEGORIES_SQL = """
SELECT c.row_id, f.name AS family, s.name AS subfamily, g.name AS segment
FROM catalog_rows c
LEFT JOIN category_codes f ON f.level = 'famille' AND f.code = c.family
LEFT JOIN category_codes s ON s.level = 'sous-famille' AND s.code = c.subfamily
LEFT JOIN category_codes g ON g.level = 'segment' AND g.code = c.segment
"""

# Reference SQL: designation and brand folded (compatibility forms emulated for
# full-width characters, the only ones catalogue text carries).
FOLDED_TEXT_SQL = f"""
SELECT row_id, CASE WHEN designation IS NOT NULL THEN {fold('designation')} END AS designation_folded,
       CASE WHEN brand IS NOT NULL THEN {fold('brand')} END AS brand_folded
FROM catalog_rows
"""

# Reference SQL: clean barcode key per row.
BARCODE_KEYS_SQL = f"SELECT row_id, {key('ean')} AS key FROM catalog_rows"

# Reference SQL: designation and brand title-cased.
TITLE_CASED_SQL = f"SELECT row_id, {title('designation')} AS designation_title, {title('brand')} AS brand_title FROM catalog_rows"

# Reference SQL: canonical lower-case cells with placeholders, categories decoded first.
CANONICAL_CELLS_SQL = f"""
WITH d AS ({DECODED_CATEGORIES_SQL.replace("SELECT c.row_id,", "SELECT c.row_id, c.designation, c.brand,")})
SELECT row_id, {canonical('designation', 'inconnu')} AS designation, {canonical('brand', 'non cree')} AS brand,
       {canonical('family', 'divers famille')} AS family, {canonical('subfamily', 'divers famille')} AS subfamily,
       {canonical('segment', 'divers famille')} AS segment
FROM d
"""

_KINDS = {"designation": "designation", "brand": "brand", "quantity": "quantity", "family": "category",
          "subfamily": "category", "segment": "category"}

# Reference SQL: per-cell emptiness of the six report columns, categories decoded first.
_FLAGGED_SQL = f"""
WITH d AS ({DECODED_CATEGORIES_SQL.replace("SELECT c.row_id,",
                                           "SELECT c.row_id, c.source_file, c.designation, c.brand, c.quantity,")})
SELECT row_id, source_file, {", ".join(f"{report_empty(c, k)} AS {c}_empty" for c, k in _KINDS.items())}
FROM d
"""
EMPTY_FLAGS_SQL = f"SELECT row_id, {', '.join(f'{c}_empty' for c in _KINDS)} FROM ({_FLAGGED_SQL})"


def _profile_sql(group: str) -> str:
    keys = f"{group}, " if group else ""
    parts = []
    for c in _KINDS:
        e = f"CAST(count(*) FILTER (WHERE {c}_empty) AS BIGINT)"
        parts.append(f"""SELECT {keys}'{c}' AS column_name, true AS column_found, CAST(count(*) AS BIGINT) AS total_rows,
       {e} AS empty_count, CAST(count(*) AS BIGINT) - {e} AS filled_count,
       {pct(e, "count(*)")} AS empty_percentage, {pct(f"count(*) - {e}", "count(*)")} AS filled_percentage
FROM ({_FLAGGED_SQL}){f" GROUP BY {group}" if group else ""}""")
    return "\nUNION ALL\n".join(parts)


# Reference SQL: empty and filled counts and shares per report column.
COMPLETENESS_SQL = _profile_sql("")

# Reference SQL: the same per delivered file.
COMPLETENESS_BY_FILE_SQL = _profile_sql("source_file")


def decoded_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return decode_op(t.catalog_rows, t.category_codes)


def fold_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designation and brand folded for emptiness tests (strip, lower, NFKD, ASCII only)."""
    cat = Tables(spark, tables_dir).catalog_rows
    return cat.select("row_id", fold_expr(F.col("designation")).alias("designation_folded"),
                      fold_expr(F.col("brand")).alias("brand_folded"))


def title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designation and brand title-cased run by run of letters."""
    cat = Tables(spark, tables_dir).catalog_rows
    return cat.select("row_id", title_expr(F.col("designation")).alias("designation_title"),
                      title_expr(F.col("brand")).alias("brand_title"))


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean barcode join key per catalogue row."""
    cat = Tables(spark, tables_dir).catalog_rows
    return cat.select("row_id", normalize_key(F.col("ean")).alias("key"))


def decode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category names in place of numeric codes; unknown codes become null."""
    return decoded_catalog(spark, tables_dir).select("row_id", "family", "subfamily", "segment")


def canonicalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case cells with the fill stages' placeholders, categories decoded first."""
    return canonical_op(decoded_catalog(spark, tables_dir)).select(
        "row_id", "designation", "brand", "family", "subfamily", "segment")


def flag_empty_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cell emptiness flags of the six report columns."""
    return flags_op(decoded_catalog(spark, tables_dir)).select(
        "row_id", *[f"{c}_empty" for c in REPORT_COLUMNS])


def completeness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty and filled counts and shares of the six report columns."""
    t = Tables(spark, tables_dir)
    return profile_op(flag_categories(t.catalog_rows, t.category_codes))


def completeness_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness profile per delivered file and column."""
    t = Tables(spark, tables_dir)
    return profile_op(flag_categories(t.catalog_rows, t.category_codes), group_cols=["source_file"]).drop("column_found")
