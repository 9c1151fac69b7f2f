"""Jobs of the pack-size stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.quantity import clean_quantity_text as clean_expr, with_pack_size
from shelfwise.operators.quality import fill_rate_report
from shelfwise.operators.quantity import fill_quantity as fill_op, quantity_stage_stats as stats_op
from shelfwise.plans.sql_fragments import WS, pct, report_empty, strip
from shelfwise.sources.tables import Tables

# Full-width ASCII forms and the ASCII characters NFKC maps them to.
_FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000"
_ASCII = ("".join(chr(c) for c in range(0x21, 0x7F)) + " ").replace("'", "''")
_UNIT = "(kg|g|gr|ml|l|cl|dl)([^\\p{L}\\p{N}_]|$)"
_VAL = "([0-9]+(?:\\.[0-9]+)?)"

# Reference SQL: designations prepared for parsing (NFKC is emulated for
# full-width forms, the only compatibility characters pack sizes use).
CLEANED_DESIGNATIONS_SQL = f"""
SELECT row_id, {strip(f"regexp_replace(replace(replace(lower(translate(designation, '{_FULL_WIDTH}', '{_ASCII}')), '×', 'x'), ',', '.'), '{WS}+', ' ', 'g')")} AS cleaned
FROM catalog_rows WHERE designation IS NOT NULL
"""

# Reference SQL: pack shape, count, value and unit of every designation that has one.
PACK_FORMATS_SQL = f"""
WITH c AS ({CLEANED_DESIGNATIONS_SQL}),
     m AS (SELECT row_id,
                  regexp_extract(cleaned, '([0-9]+)\\s*x\\s*{_VAL}\\s*{_UNIT}', ['q', 'v', 'u']) AS a,
                  regexp_extract(cleaned, '{_VAL}\\s*{_UNIT}\\s*x\\s*([0-9]+)', ['v', 'u', 'b', 'q']) AS b,
                  regexp_extract(cleaned, '(^|[^0-9]){_VAL}\\s*{_UNIT}', ['p', 'v', 'u']) AS s
           FROM c),
     w AS (SELECT row_id,
                  CASE WHEN a.u <> '' THEN 'count_x_value' WHEN b.u <> '' THEN 'value_x_count'
                       WHEN s.u <> '' THEN 'single' END AS shape, a, b, s FROM m)
SELECT row_id, shape,
       CAST(CASE shape WHEN 'count_x_value' THEN a.q WHEN 'value_x_count' THEN b.q ELSE '1' END AS DOUBLE) AS pack_count,
       CAST(CASE shape WHEN 'count_x_value' THEN a.v WHEN 'value_x_count' THEN b.v ELSE s.v END AS DOUBLE) AS value,
       replace(CASE shape WHEN 'count_x_value' THEN a.u WHEN 'value_x_count' THEN b.u ELSE s.u END, 'gr', 'g') AS unit
FROM w WHERE shape IS NOT NULL
"""

# Reference SQL: unit weight in kg of every parsed pack size.
UNIT_WEIGHTS_SQL = f"""
SELECT row_id, CASE WHEN unit IN ('g', 'ml') THEN value / 1000.0 WHEN unit IN ('kg', 'l') THEN value
                    WHEN unit = 'cl' THEN (value * 10) / 1000.0 WHEN unit = 'dl' THEN (value * 100) / 1000.0
               END AS unit_kg, pack_count
FROM ({PACK_FORMATS_SQL})
"""

# Reference SQL: total pack weight per row, rounded half-even on the exact double.
PACK_WEIGHTS_SQL = f"""
SELECT c.row_id, CAST(printf('%.3f', u.pack_count * u.unit_kg) AS DOUBLE) AS kg
FROM catalog_rows c LEFT JOIN ({UNIT_WEIGHTS_SQL}) u ON u.row_id = c.row_id
"""

# Reference SQL: quantities after the pack-size stage.
FILLED_QUANTITIES_SQL = f"""
SELECT c.row_id,
       CASE WHEN c.quantity IS NULL OR {strip('c.quantity')} = '' THEN printf('%.3f', w.kg) ELSE c.quantity END
           AS quantity,
       (c.quantity IS NULL OR {strip('c.quantity')} = '') AND w.kg IS NOT NULL AS quantity_filled
FROM catalog_rows c JOIN ({PACK_WEIGHTS_SQL}) w ON w.row_id = c.row_id
"""

# Reference SQL: pack-size stage counters.
QUANTITY_COUNTERS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(*) FILTER (WHERE quantity_filled) AS BIGINT)
       AS contenants_filled FROM ({FILLED_QUANTITIES_SQL})
"""

# Reference SQL: the fill-rate report row of the quantity column.
QUANTITY_RECOVERY_SQL = f"""
WITH b AS (SELECT row_id, {report_empty('quantity', 'quantity')} AS e FROM catalog_rows),
     a AS (SELECT row_id, {report_empty('quantity', 'quantity')} AS e FROM ({FILLED_QUANTITIES_SQL})),
     n AS (SELECT CAST(count(*) FILTER (WHERE b.e) AS BIGINT) AS eb, CAST(count(*) FILTER (WHERE a.e) AS BIGINT) AS ea,
                  CAST(count(*) AS BIGINT) AS total_rows FROM b JOIN a USING (row_id))
SELECT 'quantity' AS column_name, true AS column_found, eb AS empty_before, ea AS empty_after,
       {pct('eb - ea', 'eb')} AS improvement_pct, eb - ea AS filled, total_rows FROM n
"""


def clean_quantity_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designations prepared for pack-size parsing (non-null designations only)."""
    cat = Tables(spark, tables_dir).catalog_rows
    return (cat.where(F.col("designation").isNotNull())
            .select("row_id", clean_expr(F.col("designation")).alias("cleaned")))


def parse_pack_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack count, size value and unit of every designation that has one."""
    cat = Tables(spark, tables_dir).catalog_rows
    return (with_pack_size(cat.select("row_id", "designation"), "designation", keep=("pack",))
            .where(F.col("pack").isNotNull())
            .select("row_id", "pack.shape", "pack.pack_count", "pack.value", "pack.unit"))


def convert_to_kg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit weight in kg of every parsed pack size (null for no known unit)."""
    cat = Tables(spark, tables_dir).catalog_rows
    return (with_pack_size(cat.select("row_id", "designation"), "designation", keep=("pack", "unit_kg"))
            .where(F.col("pack").isNotNull())
            .select("row_id", "unit_kg"))


def extract_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total pack weight in kg per catalogue row, rounded to 3 places; null if none."""
    cat = Tables(spark, tables_dir).catalog_rows
    return with_pack_size(cat.select("row_id", "designation"), "designation", "kg").select("row_id", "kg")


def fill_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantities after the pack-size stage, with a flag for each written cell."""
    cat = Tables(spark, tables_dir).catalog_rows
    return fill_op(cat.select("row_id", "designation", "quantity")).select("row_id", "quantity", "quantity_filled")


def quantity_stage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the pack-size stage: rows seen and empty quantities filled."""
    cat = Tables(spark, tables_dir).catalog_rows
    return stats_op(fill_op(cat.select("designation", "quantity")))


def quantity_recovery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many missing pack sizes the product names recover: the report row for quantity."""
    cat = Tables(spark, tables_dir).catalog_rows.select("designation", "quantity")
    return fill_rate_report(cat, fill_op(cat), {"quantity": "quantity"})
