"""Text expressions: white-space stripping, Unicode folding, title case.

Everything is built-in Spark SQL except Unicode normalisation forms, which the
JVM functions lack; those run as Arrow-batched pandas UDFs over whole columns.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x{1c}-\x{1f}]"
_WHITE_SPACE = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())
_WS_RUN = rf"(?U){WS_CLASS}+"

# Letters that have case (upper, lower or title); a run of them is one word
# for title casing.  Anything else (digits, apostrophes, uncased scripts)
# ends a run.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


_HALF_CHARACTER = re.compile("[\ud800-\udfff]")


@F.pandas_udf(T.StringType())
def _nfkc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKC")


@F.pandas_udf(T.StringType())
def _nfkd(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFKD")


def storable(text: str) -> str:
    """``text`` with halves of split characters, which JSON can hold but no table can, replaced by U+FFFD."""
    return text if text.isascii() else _HALF_CHARACTER.sub("\ufffd", text)


def unicode_normalize(col: Column, form: str) -> Column:
    """Unicode normal form ``NFKC`` or ``NFKD`` of a string column."""
    if form == "NFKC":
        return _nfkc(col)
    if form == "NFKD":
        return _nfkd(col)
    raise ValueError(f"unsupported normal form {form!r}")


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def collapse_ws(col: Column) -> Column:
    """Replace every run of Unicode white space by one ASCII space."""
    return F.regexp_replace(col, _WS_RUN, " ")


def lower_strip(col: Column) -> Column:
    """Stripped, lower-cased text: the form every placeholder test starts from."""
    return F.lower(strip_ws(col))


def fold_text(col: Column) -> Column:
    """Strip, lower-case, NFKD-decompose and keep only ASCII code points.

    ``'Non Créé '`` gives ``'non cree'``; text in a script without an ASCII
    decomposition folds to ``''``.  Null stays null.
    """
    decomposed = unicode_normalize(F.lower(strip_ws(col)), "NFKD")
    return F.regexp_replace(decomposed, r"[^\x{00}-\x{7f}]", "")


def title_case(col: Column) -> Column:
    """Title case run by run of cased letters.

    Each maximal run of cased letters gets an upper-case first letter and a
    lower-case rest; other characters are kept, so ``"l'huile 75g"`` gives
    ``"L'Huile 75G"``.  This is not ``initcap``, which only looks at spaces.
    """
    # With a space before the text, every second run has case, so none has to be looked at again.
    runs = F.regexp_extract_all(F.concat(F.lit(" "), col), F.lit(rf"[{_CASED}]+|[^{_CASED}]+"), 0)
    cased = F.transform(
        runs,
        lambda r, i: F.when(i % 2 == 1, F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.substring(F.array_join(cased, ""), 2, 1 << 30)
