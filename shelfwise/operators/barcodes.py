"""Restore barcodes that spreadsheets damaged: lost leading zeros, and digits cut off by the exponent form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.keys import barcode_of, normalize_key, shown_digits


def typed_barcodes(rows: DataFrame) -> DataFrame:
    """``rows`` (ean and others) with the ``key`` and the number of ``shown`` digits in place of ``ean``."""
    return rows.select(*[c for c in rows.columns if c != "ean"], normalize_key(F.col("ean")).alias("key"), shown_digits(F.col("ean")).alias("shown"))


def _with_cut(typed: DataFrame) -> DataFrame:
    """Add ``cut``: whether the typed barcode shows fewer digits than its key has."""
    return typed.withColumn("cut", F.coalesce((F.col("shown") < F.length("key")) & (F.col("key") != "0"), F.lit(False)))


def _roundings(barcode: Column) -> Column:
    """What a spreadsheet may show of a barcode: (shown, key) for each number of digits; an exact half gives two keys."""
    number = barcode.cast("long")
    size = F.length(number.cast("string"))

    def rounded(shown: Column) -> Column:
        unit = F.rpad(F.lit("1"), size - shown + 1, "0").cast("long")
        rest = number % unit
        keys = F.array(F.when(rest * 2 <= unit, number - rest), F.when(rest * 2 >= unit, number - rest + unit))
        return F.transform(F.array_compact(keys), lambda k: F.struct(shown.alias("shown"), k.cast("string").alias("key")))

    # A barcode of one digit, after leading zeros, can't be cut.
    return F.when(size > 1, F.flatten(F.transform(F.sequence(F.lit(1), size - 1), rounded)))


def repair_barcodes(lines: DataFrame, others: DataFrame) -> DataFrame:
    """Per line (row_id and the columns of ``typed_barcodes``) its ``key``, the 13-digit ``barcode`` behind it, and a ``state``.

    A barcode cut by the exponent form is restored if exactly one known barcode is shown like that.  Known are
    those of the other lines and of ``others`` (``typed_barcodes``).  States: ``missing`` (no key), ``invalid`` (no
    barcode), ``intact`` and ``restored``.

    Only distinct known barcodes are rounded, to at most 12 sizes, and only those that a cut line shows are kept.
    Lines that aren't cut aren't shuffled, except for the list of their distinct barcodes.  Both tables are read
    more than once, so pass stored ones.
    """
    lines = _with_cut(lines)
    known = (lines.select("key", "cut").unionAll(_with_cut(others).select("key", "cut")).where("not cut").select("key").distinct()
             .select(barcode_of(F.col("key")).alias("barcode")).where("barcode is not null").distinct())
    wanted = lines.where("cut").select("shown", "key").distinct()
    whole = (known.select("barcode", F.explode(_roundings(F.col("barcode"))).alias("as")).select("barcode", "as.*")
             .join(wanted, ["shown", "key"], "left_semi").groupBy("shown", "key")
             .agg(F.min("barcode").alias("least"), F.max("barcode").alias("most"))
             .where("least = most").select("shown", "key", F.col("least").alias("barcode")))
    repaired = (lines.where("cut").join(whole, ["shown", "key"], "left").select("row_id", "key", "barcode", "cut")
                .unionAll(lines.where("not cut").select("row_id", "key", barcode_of(F.col("key")).alias("barcode"), "cut")))
    state = (F.when(F.col("key").isNull(), "missing").when(F.col("barcode").isNull(), "invalid")
             .when((F.col("key") == F.col("barcode")) & ~F.col("cut"), "intact").otherwise("restored"))
    return repaired.select("row_id", "key", "barcode", state.alias("state"))
