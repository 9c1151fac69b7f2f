"""Jobs of the product-lookup stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lookup import (lookup_candidates as candidates_op, lookup_fill as fill_op,
                                        lookup_stage_stats as stats_op)
from shelfwise.sources.responses import product_records as records_op
from shelfwise.plans.sql_fragments import canonical, key, strip, title
from shelfwise.sources.tables import Tables

# Reference SQL: latest stored answer per barcode, decoded by JSON value type.
PRODUCT_RECORDS_SQL = f"""
WITH r AS (SELECT {strip('ean')} AS ean, body,
                  row_number() OVER (PARTITION BY {strip('ean')}
                                     ORDER BY fetched_at DESC NULLS LAST, body DESC NULLS LAST) AS rn
           FROM product_responses),
     v AS (SELECT ean, body, coalesce(json_valid(body), false) AS ok FROM r WHERE rn = 1),
     s AS (SELECT ean, body, ok,
                  ok AND coalesce(CASE WHEN ok THEN
                      (json_type(body, '$.status') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
                       AND CAST(json_extract(body, '$.status') AS DOUBLE) = 1)
                      OR (json_type(body, '$.status') = 'BOOLEAN' AND CAST(json_extract(body, '$.status') AS BOOLEAN))
                  END, false) AS found
           FROM v)
SELECT ean, found,
       CASE WHEN found THEN CASE WHEN json_type(body, '$.product.product_name') = 'VARCHAR'
            THEN json_extract_string(body, '$.product.product_name') END END AS product_name,
       CASE WHEN found THEN CASE WHEN json_type(body, '$.product.brands') = 'VARCHAR'
            THEN json_extract_string(body, '$.product.brands') END END AS brands
FROM s
"""

# Reference SQL: rows with a placeholder designation or brand.
LOOKUP_CANDIDATES_SQL = f"""
SELECT row_id, d = 'inconnu' AS designation_placeholder, b = 'non cree' AS brand_placeholder
FROM (SELECT row_id, {canonical('designation', 'inconnu')} AS d, {canonical('brand', 'non cree')} AS b
      FROM catalog_rows) WHERE d = 'inconnu' OR b = 'non cree'
"""

# Reference SQL: designations and brands after the product lookup.
LOOKUP_FILL_SQL = f"""
WITH c AS (SELECT row_id, {key('ean')} AS k, {canonical('designation', 'inconnu')} AS d,
                  {canonical('brand', 'non cree')} AS b FROM catalog_rows),
     p AS ({PRODUCT_RECORDS_SQL}),
     j AS (SELECT c.*, p.product_name AS n, p.brands AS br FROM c LEFT JOIN p ON p.ean = c.k),
     f AS (SELECT row_id, d, b, n, br,
                  d = 'inconnu' AND n IS NOT NULL AND {strip('n')} <> '' AS designation_filled,
                  b = 'non cree' AND br IS NOT NULL AND {strip('br')} <> '' AS brand_filled FROM j)
SELECT row_id, {title("CASE WHEN designation_filled THEN n ELSE d END")} AS designation,
       {title("CASE WHEN brand_filled THEN br ELSE b END")} AS brand, designation_filled, brand_filled
FROM f
"""

# Reference SQL: lookup-stage counters (api_calls: candidate rows whose key has any stored answer).
LOOKUP_COUNTERS_SQL = f"""
WITH f AS ({LOOKUP_FILL_SQL}),
     c AS (SELECT row_id, {key('ean')} AS k FROM catalog_rows),
     r AS (SELECT DISTINCT {strip('ean')} AS ean FROM product_responses),
     calls AS (SELECT count(*) AS n FROM ({LOOKUP_CANDIDATES_SQL}) l JOIN c USING (row_id)
               WHERE c.k IN (SELECT ean FROM r))
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE designation_filled) AS BIGINT) AS designation_filled,
       CAST(count(*) FILTER (WHERE brand_filled) AS BIGINT) AS brand_filled,
       CAST((SELECT n FROM calls) AS BIGINT) AS api_calls
FROM f
"""


def product_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded product-database record per barcode."""
    return records_op(Tables(spark, tables_dir).product_responses)


def lookup_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with a placeholder designation or brand."""
    cat = Tables(spark, tables_dir).catalog_rows
    return (candidates_op(cat).where(F.col("designation_placeholder") | F.col("brand_placeholder"))
            .select("row_id", "designation_placeholder", "brand_placeholder"))


def _filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fill_op(t.catalog_rows, records_op(t.product_responses))


def lookup_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Designations and brands after the product lookup, with fill flags."""
    return _filled(spark, tables_dir).select("row_id", "designation", "brand", "designation_filled",
                                             "brand_filled")


def lookup_stage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the product-lookup stage."""
    return stats_op(_filled(spark, tables_dir))
