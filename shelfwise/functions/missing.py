"""What "missing" means, per consumer.

The stages of an enrichment run do not share one definition of an empty
cell; each rule below is the one its stage applies.  Every rule strips
surrounding white space and ignores case; only the completeness report also
ignores accents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.exprs import let
from shelfwise.functions.text import fold_text, lower_strip, strip_ws

# Tokens the completeness report treats as empty in any column (after folding).
REPORT_EMPTY_TOKENS = ("", "nan", "none", "null", "?")
# Extra empty tokens per kind of column, for the completeness report.
REPORT_EMPTY_BY_KIND = {
    "designation": ("inconnu",),
    "brand": ("non cree", "non creee"),
    "category": ("divers", "9999", "divers famille"),
    "quantity": (),
}
# The integer code that means "unknown category".
UNKNOWN_CATEGORY_CODE = 9999

# Placeholders the fill stages write into and look for.
DESIGNATION_PLACEHOLDER = "inconnu"
BRAND_PLACEHOLDER = "non cree"
CATEGORY_PLACEHOLDER = "divers famille"
# Cell texts that the fill stages read as null.
NULL_TEXTS = ("nan", "none")

# Cell texts (stripped, lower-cased, accents kept) the web stage treats as missing.
WEB_MISSING_MARKERS = ("", "non cree", "non créé", "inconnu", "?", "nan", "none", "null")


def report_empty(col: Column, kind: str) -> Column:
    """Emptiness as the completeness report sees it, blind to case and accents.

    ``kind`` is ``designation``, ``brand``, ``quantity`` or ``category``.
    Text that folds to nothing (for example only non-Latin letters) is empty;
    for categories an integer text equal to 9999 (``09999`` too) is empty.
    """
    folded = fold_text(col.cast("string"))
    return let(folded, lambda f: folded_empty(f, kind))


def folded_empty(folded: Column, kind: str) -> Column:
    """``report_empty`` for text that is already folded."""
    empty = folded.isNull() | folded.isin(*REPORT_EMPTY_TOKENS)
    extra = REPORT_EMPTY_BY_KIND[kind]
    if extra:
        empty = empty | folded.isin(*extra)
    if kind == "category":
        integer_text = folded.rlike(r"^\+?[0-9](_?[0-9])*$")
        as_int = F.regexp_replace(folded, "_", "").try_cast("decimal(38,0)")
        empty = empty | (integer_text & (as_int == UNKNOWN_CATEGORY_CODE))
    return F.coalesce(empty, F.lit(True))


def canonical_cell(col: Column, placeholder: str) -> Column:
    """Stripped, lower-cased cell; null, ``nan`` and ``none`` become the placeholder."""
    v = lower_strip(col.cast("string"))
    return F.when(col.isNull() | v.isin(*NULL_TEXTS), F.lit(placeholder)).otherwise(v)


def web_missing(col: Column) -> Column:
    """Missing as the web stage sees it: null or one of the marker texts (accents matter)."""
    return col.isNull() | lower_strip(col.cast("string")).isin(*WEB_MISSING_MARKERS)


def blank(col: Column) -> Column:
    """Null or only white space: the pack-size stage's notion of an empty cell."""
    return col.isNull() | (strip_ws(col.cast("string")) == "")
