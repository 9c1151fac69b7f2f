"""Delivered workbooks (xlsx): the cells of each file's first sheet, read inside tasks.

A workbook is a zip of XML files.  Every file is decoded by one task, row by row, and many files are
decoded side by side.  A file that cannot be read to its end never fails a job: it leaves a reason.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One row of a sheet; ``failure`` says why the rest of a file could not be read, and then has no cells.
ROW_SCHEMA = "source_file string, sheet_row int, cells array<struct<position: int, value: string>>, failure string"
ROWS_AT_ONCE = 10_000

# Cell texts that stand for a missing value.
MISSING_TEXTS = ("", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "N/A", "n/a", "NA", "<NA>", "#N/A", "#NA", "#N/A N/A",
                 "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN")

_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# What a damaged, encrypted or foreign file raises on its way through the zip and XML readers.
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError, ValueError, OSError,
              NotImplementedError, RuntimeError)


def _tag(element: ElementTree.Element) -> str:
    """Name without its namespace, as writers choose their own prefixes."""
    return element.tag.rpartition("}")[2]


def _text(element: ElementTree.Element) -> str:
    """Text of a string item: its pieces in order, without reading aids for other scripts."""
    if _tag(element) == "t":
        return element.text or ""
    return "".join(_text(part) for part in element if _tag(part) in ("t", "r"))


def _elements(book: zipfile.ZipFile, name: str, tag: str) -> Iterator[ElementTree.Element]:
    """The complete ``tag`` elements of one part of the workbook, each forgotten once it was used."""
    with book.open(name) as part:
        parents = []
        for event, element in ElementTree.iterparse(part, ("start", "end")):
            if event == "start":
                parents.append(element)
                continue
            parents.pop()
            if _tag(element) == tag:
                yield element
                if parents:
                    parents[-1].remove(element)


def first_sheet(book: zipfile.ZipFile) -> str:
    """Name of the part that holds the first sheet in workbook order, wherever it is stored."""
    wanted = next(_elements(book, "xl/workbook.xml", "sheet")).get(_RELATION_ID)
    for relation in _elements(book, "xl/_rels/workbook.xml.rels", "Relationship"):
        if relation.get("Id") == wanted:
            return posixpath.normpath(posixpath.join("/xl", relation.get("Target"))).lstrip("/")
    raise KeyError("the first sheet is not stored")


def plain_number(text: str) -> str:
    """Shortest decimal text of a stored number, without exponent: ``3.0E3`` gives ``3000``."""
    number = float(text)
    if number != number or number in (float("inf"), float("-inf")):
        raise ValueError(f"{text} is no number")
    digits = format(Decimal(repr(number)), "f")
    return (digits.rstrip("0").rstrip(".") if "." in digits else digits) if number else "0"


def cell_value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    """Value of a cell as text; None if it is empty.  An error is the text ``#N/A``, a formula its stored result."""
    kind, parts = cell.get("t", "n"), {_tag(part): part for part in cell}
    if kind == "inlineStr":
        return _text(parts["is"]) if "is" in parts else None
    stored = parts["v"].text if "v" in parts else None
    if stored is None:
        return None
    if kind == "s":
        return shared[int(stored)]
    if kind == "e":
        return "#N/A"
    if kind == "b":
        return "TRUE" if stored.strip() == "1" else "FALSE"
    return plain_number(stored) if kind == "n" else stored


def column_number(reference: str) -> int:
    """1-based column of a cell reference such as ``AB12``."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter.upper()) - 64
    return number


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(row number, values by column) of each row of the first sheet, from 1 up to the last one with a value.

    Rows that are not stored or hold no value have no columns.  Rows and cells without a reference
    follow the one before.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        strings = "xl/sharedStrings.xml"
        shared = [_text(item) for item in _elements(book, strings, "si")] if strings in book.namelist() else []
        number = done = 0
        for row in _elements(book, first_sheet(book), "row"):
            number, column, values = int(row.get("r", number + 1)), 0, {}
            for cell in row:
                if _tag(cell) == "c":
                    column = column_number(cell.get("r")) if cell.get("r") else column + 1
                    if value := cell_value(cell, shared):
                        values[column] = value
            if values:
                yield from ((empty, {}) for empty in range(done + 1, number))
                yield number, values
                done = number
        if not done:
            yield 1, {}


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []

    def frame() -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["source_file", "sheet_row", "cells", "failure"], dtype=object)
        rows.clear()
        return found

    for batch in batches:
        for source_file, content in zip(batch["source_file"], batch["content"], strict=True):
            try:
                if content is None:
                    raise ValueError("no content")
                for number, values in sheet_rows(content):
                    rows.append((source_file, number, [{"position": p, "value": v} for p, v in sorted(values.items())], None))
                    if len(rows) >= ROWS_AT_ONCE:
                        yield frame()
            except UNREADABLE as error:
                rows.append((source_file, None, None, f"unreadable file: {error}"))
        yield frame()


def workbook_rows(workbooks: DataFrame) -> DataFrame:
    """Rows of the first sheet of each of ``workbooks`` (source_file, content), as ``ROW_SCHEMA``.

    A file that breaks off may have rows besides its failure.
    """
    return workbooks.select("source_file", "content").mapInPandas(_decode, ROW_SCHEMA)


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, content) of all xlsx files in a folder and the folders below it; source_file is the whole path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("source_file"), "content")
