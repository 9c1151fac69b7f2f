"""Jobs over the lines of all retailers together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import products as O
from shelfwise.operators.categories import decode_categories
from shelfwise.operators.quantity import fill_quantity
from shelfwise.plans.web import all_resolutions
from shelfwise.session import work_path
from shelfwise.sources.responses import product_records
from shelfwise.sources.sink import write_and_read
from shelfwise.sources.tables import Tables


def product_master(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One product record per barcode, written as a table and read back."""
    t = Tables(spark, tables_dir)
    lines = fill_quantity(decode_categories(t.catalog_rows, t.category_codes))
    return write_and_read(O.product_master(lines), out_dir or work_path(spark, "product_master", unique=True))


def brand_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed brands beside those of the product database and the crawled shop pages."""
    t = Tables(spark, tables_dir)
    return O.brand_audit(t.catalog_rows, product_records(t.product_responses), all_resolutions(t))
