"""Generated inputs: Spark text expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import re
import unicodedata
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key
from shelfwise.functions.text import fold_text, title_case

# Letters with and without accents, digits, full-width forms, an uncased
# script, and the separators catalogue text carries.
ALPHABET = ("abcxyzABCXYZéèàçôÉÈÀÇÔœŒ0123456789５０ＡＢ豆腐 '-\t×,.? 　")
TEXT = st.text(alphabet=ALPHABET, max_size=30)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_title_case_is_python_title(spark, values):
    assert _apply(spark, values, title_case) == [v.title() for v in values]


def _fold(v: str) -> str:
    return unicodedata.normalize("NFKD", v.strip().lower()).encode("ascii", "ignore").decode()


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_fold_text_is_strip_lower_nfkd_ascii(spark, values):
    assert _apply(spark, values, fold_text) == [_fold(v) for v in values]


def _clean(v: str) -> str:
    s = unicodedata.normalize("NFKC", v).lower().replace("×", "x").replace(",", ".")
    return re.sub(r"\s+", " ", s).strip(" ")


def _key(v):
    if v is None:
        return None
    s = v.strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+", s):
        try:
            d = Decimal(s)
        except InvalidOperation:
            return None
        return str(int(d)) if d == d.to_integral_value() else None
    s = re.sub(r"\.0$", "", s)
    return s or None


KEYS = st.one_of(
    st.none(),
    st.from_regex(r"\A[ \t]{0,2}[0-9]{1,13}(\.0)?[ \t]{0,2}\Z"),
    st.from_regex(r"\A[0-9]\.[0-9]{1,12}E1[0-2]\Z"),
    st.text(alphabet="0123456789 .", max_size=6),
)


@SETTINGS
@given(st.lists(KEYS, min_size=1, max_size=60))
def test_normalize_key(spark, values):
    assert _apply(spark, values, normalize_key) == [_key(v) for v in values]


GRAMS = {"g": 1, "gr": 1, "kg": 1000, "ml": 1, "cl": 10, "dl": 100, "l": 1000}
SHAPES = ("{n} x {size}{unit}", "{n}x{size} {unit}", "{size} {unit} x {n}", "{size}{unit.upper} X {n}", "{n}×{size}{unit}")


@st.composite
def known_packs(draw):
    """A designation written from a known pack, with its weight in grams."""
    n, unit = draw(st.integers(1, 48)), draw(st.sampled_from(sorted(GRAMS)))
    tenths = draw(st.integers(1, 9999))
    size = f"{tenths // 10}{draw(st.sampled_from('.,'))}{tenths % 10}"
    text = draw(st.sampled_from(SHAPES)).replace("{unit.upper}", unit.upper()).format(n=n, size=size, unit=unit)
    return f"{draw(st.sampled_from(['LAIT', 'Biscuits bio', '']))} {text}", Decimal(n * tenths * GRAMS[unit]) / 10


def _url(link):
    from urllib.parse import urljoin
    if link is None:
        return None
    if link == "":
        return ""
    if re.match(r"[A-Za-z][A-Za-z0-9+.\-]*:", link):
        return link
    if link.startswith("//"):
        return "https:" + link
    return urljoin("https://", link)


LINKS = st.one_of(
    st.none(), st.just(""),
    st.from_regex(r"\A(https?|ftp|mailto):[a-z/.?=&]{0,12}\Z"),
    st.from_regex(r"\A//[a-z]{1,6}\.example/[a-z0-9/]{0,8}\Z"),
    st.from_regex(r"\A(/|\?|#|\./|\.\./)?[a-z0-9/._?=#-]{0,12}\Z"),
)
