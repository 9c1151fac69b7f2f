"""Jobs on the barcodes themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.barcodes import repair_barcodes as repair_op
from shelfwise.operators.barcodes import typed_barcodes
from shelfwise.plans.sql_fragments import key, strip
from shelfwise.session import work_path
from shelfwise.sources.sink import write_and_read
from shelfwise.sources.tables import Tables

_DIGIT_SUM = " + ".join(f"{3 if i % 2 else 1} * CAST(b[{i + 1}] AS INTEGER)" for i in range(13))

# Reference SQL: every cut barcode is compared with every known one.
REPAIRED_BARCODES_SQL = f"""
WITH every AS (SELECT row_id, ean FROM catalog_rows UNION ALL SELECT NULL, ean FROM product_responses
               UNION ALL SELECT NULL, ean FROM search_responses),
     typed AS (SELECT row_id, {key('ean')} AS k, regexp_matches({strip('ean')}, '^[+-]?[0-9.]+[eE][+-]?[0-9]+$') AS exponent,
                      length(ltrim(replace(regexp_extract({strip('ean')}, '^[+-]?([0-9.]+)[eE]', 1), '.', ''), '0')) AS shown FROM every),
     padded AS (SELECT *, coalesce(exponent AND k <> '0' AND shown < length(k), false) AS cut,
                       CASE WHEN regexp_full_match(k, '[0-9]{{1,13}}') THEN lpad(k, 13, '0') END AS b FROM typed),
     lines AS (SELECT row_id, k, shown, cut,
                      CASE WHEN b <> '0000000000000' AND ({_DIGIT_SUM}) % 10 = 0 THEN b END AS b FROM padded),
     known AS (SELECT DISTINCT b, CAST(b AS BIGINT) AS n, length(CAST(CAST(b AS BIGINT) AS VARCHAR)) AS size
               FROM lines WHERE NOT cut AND b IS NOT NULL),
     wanted AS (SELECT DISTINCT k, shown, CAST(k AS HUGEINT) AS n FROM lines WHERE cut AND length(k) < 15),
     whole AS (SELECT w.k, w.shown, min(known.b) AS b FROM wanted w JOIN known ON size > w.shown
               AND abs(known.n - w.n) * 2 <= CAST(pow(10, size - w.shown) AS BIGINT) AND w.n % CAST(pow(10, size - w.shown) AS BIGINT) = 0
               GROUP BY ALL HAVING count(*) = 1),
     repaired AS (SELECT row_id, k, cut, CASE WHEN cut THEN whole.b ELSE lines.b END AS barcode
                  FROM lines LEFT JOIN whole USING (k, shown) WHERE row_id IS NOT NULL)
SELECT row_id, k AS key, barcode, CASE WHEN k IS NULL THEN 'missing' WHEN barcode IS NULL THEN 'invalid'
                                       WHEN k = barcode AND NOT cut THEN 'intact' ELSE 'restored' END AS state FROM repaired
"""


def repair_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The barcode behind each catalogue line's typed one, also where a spreadsheet dropped zeros or digits."""
    t = Tables(spark, tables_dir)
    lines = write_and_read(typed_barcodes(t.catalog_rows.select("row_id", "ean")), work_path(spark, "typed_barcodes", unique=True))
    answers = t.product_responses.select("ean").unionAll(t.search_responses.select("ean")).distinct()
    return repair_op(lines, write_and_read(typed_barcodes(answers), work_path(spark, "answered_barcodes", unique=True)))
