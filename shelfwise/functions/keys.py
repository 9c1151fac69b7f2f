"""Barcode join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_ws

_EXPONENT = r"^([+-]?)(\d*)\.?(\d*)[eE]([+-]?)(?=\d)0*(\d*)$"
# Spreadsheets store numbers up to 1.8E308, so a greater exponent is no rendering of a barcode.
LARGEST_EXPONENT = 308


def _integer(s: Column) -> Column:
    """Digits of the integer that a number in exponent form denotes; null for others and beyond ``LARGEST_EXPONENT``.

    The parts are bound to a name by ``transform``: written out wherever they are used, they would make more code
    than Spark can compile.
    """
    parts = F.struct(*[F.regexp_extract(s, _EXPONENT, i).alias(name) for i, name in enumerate(("sign", "whole", "decimals", "way", "power"), 1)])

    def numbers(p: Column) -> Column:
        decimals = F.regexp_replace(p["decimals"], "0+$", "")
        power = F.when(p["power"] == "", 0).when(F.length(p["power"]) < 10, p["power"].try_cast("int")).otherwise(10**9)
        return F.struct(p["sign"].alias("sign"), F.concat(p["whole"], decimals).alias("digits"),
                        ((p["way"] != "-") & (power > LARGEST_EXPONENT)).alias("beyond"),
                        (F.when(p["way"] == "-", -power).otherwise(power) - F.length(decimals)).alias("shift"))

    def moved(n: Column) -> Column:
        digits, shift = n["digits"], n["shift"]
        kept = F.greatest(F.length(digits) + shift, F.lit(0))
        whole = (F.when(digits.rlike("^0*$"), "0").when(n["beyond"], F.lit(None))
                 .when(shift >= 0, F.concat(digits, F.repeat(F.lit("0"), F.least(shift, F.lit(LARGEST_EXPONENT)))))
                 .when(F.substring(digits, kept + 1, F.length(digits)).rlike("^0*$"), F.substring(digits, F.lit(1), kept)))
        plain = F.regexp_replace(whole, "^0+", "")
        return F.when(plain == "", "0").when(n["sign"] != "-", plain)

    return F.transform(F.transform(F.array(parts), numbers), moved)[0]


def normalize_key(col: Column) -> Column:
    """Clean string key from a barcode as typed.

    Surrounding white space is removed; a number in exponent form such as
    ``3.01234567890E12`` is rewritten as the integer it denotes (null when it
    is not an integer or its exponent is above 308); otherwise one trailing ``.0`` (a spreadsheet float
    rendering) is removed.  Blank or null gives null, so it never joins.
    Leading zeros still present are kept.
    """
    s = strip_ws(col)
    plain = F.regexp_replace(s, r"\.0$", "")
    key = F.when(s.rlike(_EXPONENT) & s.rlike(r"^[+-]?\.?\d"), _integer(s)).otherwise(plain)
    return F.when(key == "", F.lit(None).cast("string")).otherwise(key)


def shown_digits(col: Column) -> Column:
    """How many digits of its integer a barcode typed in exponent form shows; null for other forms.

    ``3.0123E12`` shows 5 of 13 digits.  Leading zeros don't count.
    """
    s = strip_ws(col)
    digits = F.regexp_replace(F.concat(F.regexp_extract(s, _EXPONENT, 2), F.regexp_extract(s, _EXPONENT, 3)), "^0+", "")
    return F.when(s.rlike(_EXPONENT), F.length(digits))


def barcode_of(key: Column) -> Column:
    """The 13-digit barcode that a key stands for once leading zeros are restored; null if its check digit is wrong.

    The digits, weighted 1, 3, 1, 3 and so on, must add up to a multiple of 10, and not all be zero.
    """
    code = F.when(key.rlike(r"\A[0-9]{1,13}\z"), F.lpad(key, 13, "0"))
    total = F.aggregate(F.sequence(F.lit(1), F.lit(13)), F.lit(0),
                        lambda so_far, i: so_far + F.substring(code, i, F.lit(1)).try_cast("int") * F.when(i % 2 == 0, 3).otherwise(1))
    return F.when((total % 10 == 0) & (code != "0" * 13), code)
