"""Joins that spare large tables a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key


# Size of the table of marks that every task gets (2 MB).
MARK_BITS = 24


def likely_among(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Those of ``rows`` whose ``column`` is among ``keys``, and a few others, found without a shuffle of ``rows``.

    Every task gets a table of ``2**MARK_BITS`` bits that marks the hashes of the wanted keys.  Its size
    is fixed, so it can always be broadcast.  Where very many keys are wanted more other rows come
    through, but none is ever lost.  Null is never wanted.
    """
    place = F.shiftrightunsigned(F.xxhash64(column), 64 - MARK_BITS)
    marks = (keys.where(F.col(column).isNotNull()).select(place.alias("place"))
             .groupBy(F.shiftright("place", 6).alias("__cell")).agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("__marks")))
    return (rows.where(F.col(column).isNotNull()).withColumns({"__place": place, "__cell": F.shiftright(place, 6)})
            .join(F.broadcast(marks), "__cell")
            .where(F.expr("(shiftrightunsigned(__marks, int(__place & 63)) & 1) = 1")).select(*rows.columns))


def join_known(catalog: DataFrame, known: DataFrame, needs: Column, row_id_col: str = "row_id",
               spread: bool = True) -> DataFrame:
    """Left join of ``catalog`` with ``known`` (ean and further columns, one row per barcode) where ``needs`` holds.

    A line that needs nothing or has no usable barcode gets a key of its own, built from its row id,
    that matches nothing.  So the whole table passes through one exchange, and such lines spread
    evenly instead of all going to the partition of a null key.

    With ``spread``, a second exchange deals the joined lines out evenly, for which they need a designation
    and a brand.  Else they may all lie in a few tasks: those that read a few large files, or the one that got
    a barcode of very many lines.
    """
    key = normalize_key(F.col("ean"))
    wanted = F.when(needs & key.isNotNull(), F.concat(F.lit("k"), key)).otherwise(F.concat(F.lit("r"), F.col(row_id_col).cast("string")))
    joined = (catalog.withColumn("__jk", wanted)
              .join(known.select(F.concat(F.lit("k"), F.col("ean")).alias("__jk"), *[c for c in known.columns if c != "ean"]), "__jk", "left")
              .drop("__jk"))
    return joined.repartition(row_id_col, "ean", "designation", "brand") if spread else joined
