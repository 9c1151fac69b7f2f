"""Text folding, title case, barcode keys and header names on hand-built values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.keys import normalize_key
from shelfwise.functions.missing import report_empty
from shelfwise.functions.text import fold_text, strip_ws, title_case


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_fold_text(spark):
    values = [" Non Créé ", "\tINCONNU\n", "５００ ｇ", "豆腐", "a  b", None, "Œuf"]
    assert _one_column(spark, values, fold_text) == ["non cree", "inconnu", "500 g", "", "a  b", None, "uf"]


def test_title_case_runs_of_letters(spark):
    values = ["l'huile 75g", "NON CREE", "x3", "crème brûlée", "  padded  ", None, "éCLAIR"]
    assert _one_column(spark, values, title_case) == [
        "L'Huile 75G", "Non Cree", "X3", "Crème Brûlée", "  Padded  ", None, "Éclair"]


@pytest.mark.parametrize("raw, key", [
    ("3012345678905", "3012345678905"),
    (" 0012345678905 ", "0012345678905"),
    ("3012345678905.0", "3012345678905"),
    ("3.01234567890E12", "3012345678900"),
    ("3.0123456789055E12", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("\t2000000000015\t", "2000000000015"),
])
def test_normalize_key(spark, raw, key):
    assert _one_column(spark, [raw], normalize_key) == [key]


@pytest.mark.parametrize("kind, value, empty", [
    ("designation", None, True), ("designation", "  ", True), ("designation", "Inconnu", True),
    ("designation", "NaN", True), ("designation", "?", True), ("designation", "豆腐", True),
    ("designation", "Lait 1 l", False), ("brand", "Non Créé", True), ("brand", "non créée", True),
    ("brand", "NON CREE ", True), ("brand", "Lulu", False), ("quantity", "inconnu", False),
    ("quantity", "null", True), ("category", "Divers Famille", True), ("category", "divers", True),
    ("category", "9999", True), ("category", "09999", True), ("category", "9999.0", False),
    ("category", "Crèmerie", False),
])
def test_report_emptiness(spark, kind, value, empty):
    assert _one_column(spark, [value], lambda c: report_empty(c, kind)) == [empty]


def test_strip_all_white_space_without_patterns(spark):
    """Most steps strip their cells, and a pattern would be tried at every character."""
    spaces = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
    texts = [f"{spaces}a{spaces}b{spaces}", spaces, "", "a\n", "\u200ba\u180e", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", strip_ws(F.col("t")).alias("s"))
    assert all(r.s == (r.t and r.t.strip()) for r in df.collect())
    assert "regexp" not in df._jdf.queryExecution().toString()
