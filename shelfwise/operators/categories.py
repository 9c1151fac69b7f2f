"""Category codes to names, and the canonical cell forms the fill stages read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.missing import (BRAND_PLACEHOLDER, CATEGORY_PLACEHOLDER, DESIGNATION_PLACEHOLDER,
                                         canonical_cell)

# Catalogue column -> taxonomy level holding its codes.
CATEGORY_LEVELS = {"family": "famille", "subfamily": "sous-famille", "segment": "segment"}


def check_taxonomy(taxonomy: DataFrame) -> None:
    """Reject a taxonomy that gives two names to one (level, code)."""
    dupes = (taxonomy.groupBy("level", "code").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").limit(5).collect())
    if dupes:
        raise ValueError(f"taxonomy gives several names to one code: {[(r.level, r.code) for r in dupes]}")


def decode_categories(catalog: DataFrame, taxonomy: DataFrame, levels: dict[str, str] | None = None,
                      validate: bool = True) -> DataFrame:
    """Replace numeric category codes by their names.

    For every numeric column of ``levels`` the code is truncated to an integer
    and looked up in the taxonomy rows of its level; an unknown code (9999
    included) becomes null and null stays null.  Text columns are left alone.
    The taxonomy is small, so the optimizer can send it to every task.
    """
    levels = levels or CATEGORY_LEVELS
    if validate:
        check_taxonomy(taxonomy)
    out = catalog
    types = dict(catalog.dtypes)
    for column, level in levels.items():
        if column not in types or not isinstance(catalog.schema[column].dataType, T.NumericType):
            continue
        names = (taxonomy.where(F.col("level") == level)
                 .select(F.col("code").alias("__code"), F.col("name").alias("__name")))
        out = (out.withColumn("__code", F.col(column).cast("long"))
               .join(names, "__code", "left")
               .withColumn(column, F.col("__name"))
               .drop("__code", "__name"))
    return out


def canonicalize_missing(df: DataFrame) -> DataFrame:
    """Stripped, lower-cased designation, brand and categories with placeholders.

    Null, ``nan`` and ``none`` become ``inconnu`` (designation), ``non cree``
    (brand) or ``divers famille`` (categories); blank text stays ``''``.
    """
    placeholders = {"designation": DESIGNATION_PLACEHOLDER, "brand": BRAND_PLACEHOLDER,
                    **{c: CATEGORY_PLACEHOLDER for c in CATEGORY_LEVELS}}
    return df.withColumns({c: canonical_cell(F.col(c), p) for c, p in placeholders.items() if c in df.columns})
