"""Workbooks: hand-made xlsx files of several writers, and files that can't be used."""

from __future__ import annotations

import io
import zipfile

import pytest
from shelfwise.plans.ingest import ingest_workbooks, workbook_scan
from shelfwise.sources.workbooks import column_number, plain_number, workbook_files

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
HEADERS = ["EAN ", "Désignation", "MARQUE", "famille", "Sous Famille", "segment"]


def inline(*values):
    """Cells without references; None leaves a formatted, empty one."""
    return "".join('<c s="1"/>' if v is None else f'<c t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>' for v in values)


def workbook(rows, shared=None, sheets=(("First", "rId1", "worksheets/sheet1.xml"),), prefix="", other=None) -> bytes:
    """An xlsx file whose first sheet holds ``rows``, given as XML."""
    data = f"<sheetData>{''.join(rows)}</sheetData>"
    sheet = f"<worksheet {MAIN}>{data}</worksheet>"
    if prefix:
        sheet = sheet.replace("</", f"</{prefix}:").replace("<", f"<{prefix}:").replace(f"<{prefix}:/", "</").replace("xmlns=", f"xmlns:{prefix}=")
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{REL}"><sheets>' + "".join(f'<sheet name="{n}" r:id="{i}"/>' for n, i, _ in sheets) + "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": "<Relationships>" + "".join(f'<Relationship Id="{i}" Target="{t}"/>' for _, i, t in sheets) + "</Relationships>",
        **({"xl/worksheets/sheet1.xml": f"<worksheet {MAIN}>{other}</worksheet>"} if other else {}),
        ("xl/worksheets/sheet2.xml" if other else "xl/worksheets/sheet1.xml"): sheet,
    }
    if shared:
        parts["xl/sharedStrings.xml"] = f"<sst {MAIN}>{''.join(shared)}</sst>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()


@pytest.fixture
def scan(spark, tables):
    def run(**files):
        folder = tables(raw_workbooks=[(name, None, content) for name, content in files.items()])
        out = f"{folder}/out"
        lines = {}
        for r in workbook_scan(spark, folder, out).collect():
            lines.setdefault(r.source_file, {})[r.sheet_row] = tuple(r)[2:]
        return lines, {r.source_file: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    return run


def test_cells_of_every_kind(scan):
    shared = ["<si><t>EAN</t></si>", '<si><r><t>MIEL</t></r><r><t xml:space="preserve"> 500 g </t></r><rPh><t>no</t></rPh></si>']
    rows = [
        f'<row r="1"><c r="A1" t="s"><v>0</v></c>{inline(*HEADERS[1:], "Contenant", "prix ttc", "", "Rayon")}</row>',
        '<row r="2"><c r="A2"><v>3.012345678905E12</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="str"><f>A1</f><v>Val</v></c>'
        '<c r="D2"><v>10</v></c><c r="E2" t="inlineStr"><is><t> 1001 </t></is></c><c r="F2"><v>100101.5</v></c>'
        '<c r="G2"><f>1/2</f><v>0.5</v></c><c r="H2"><v>0.28999999999999998</v></c><c r="I2"><v>12345678901234567</v></c><c r="J2" t="e"><v>#REF!</v></c></row>',
        f'<row r="5">{inline("0301", "a&#10;b", "NULL", "?", "9999", "N/A", " ", "n/a", None, "None")}</row>',
        '<row r="6"><c r="J6" t="e"><v>#N/A</v></c></row>',
        '<row r="7"><c r="A7" s="0"/></row>',
    ]
    lines, rejected = scan(book=workbook(rows, shared))
    empty = (None,) * 7
    assert not rejected and lines == {"book": {
        2: ("3012345678905", "MIEL 500 g ", "Val", "0.5", 10, 1001, None, [("Prix Ttc", "0.29"), ("", "12345678901234568")]),
        3: (*empty, []), 4: (*empty, []), 5: ("0301", "a\nb", None, " ", None, 9999, None, []), 6: (*empty, [])}}


def test_first_sheet_in_workbook_order_with_prefixed_names(scan):
    sheets = (("Catalogue", "rId2", "/xl/worksheets/sheet2.xml"), ("Notes", "rId1", "worksheets/sheet1.xml"))
    rows = [f"<row>{inline(*HEADERS)}</row>", f"<row>{inline('1', 'Sel')}</row>"]
    notes = f"<sheetData><row>{inline('note')}</row></sheetData>"
    lines, rejected = scan(book=workbook(rows, sheets=sheets, prefix="x", other=notes))
    assert not rejected and lines == {"book": {2: ("1", "Sel", *(None,) * 5, [])}}  # a file may lack the pack size


def test_unusable_files_are_set_aside(scan):
    line = f"<row>{inline('1', 'Sel', 'Val', '1', '2', '3')}</row>"
    good = workbook([f"<row>{inline(*HEADERS)}</row>", line])
    broken = workbook([f"<row>{inline(*HEADERS)}</row>", line, "<row><c>"])
    lines, rejected = scan(good=good, cut=good[:len(good) // 2], html=b"<html><table></table></html>", none=None, broken=broken,
                           unknown=workbook([f"<row>{inline('Code EAN', *HEADERS[1:])}</row>", line]),
                           twice=workbook([f"<row>{inline(*HEADERS, 'marque')}</row>", line]),
                           late=workbook([f'<row r="3">{inline(*HEADERS)}</row>', line]), blank=workbook([]))
    assert lines == {"good": {2: ("1", "Sel", "Val", None, 1, 2, 3, [])}}
    assert {k: v.split(":")[0] for k, v in rejected.items()} == {
        **dict.fromkeys(("cut", "html", "none", "broken"), "unreadable file"), "unknown": "missing header EAN",
        "twice": "duplicate header Marque", "late": "no header row", "blank": "no header row"}


def test_workbooks_of_a_folder(spark, tmp_path):
    (tmp_path / "r1").mkdir()
    (tmp_path / "r1" / "a.xlsx").write_bytes(workbook([f"<row>{inline(*HEADERS)}</row>", f"<row>{inline('1')}</row>"]))
    (tmp_path / "r1" / "a.txt").write_text("no workbook")
    got = ingest_workbooks(workbook_files(spark, str(tmp_path)), f"{tmp_path}/out").collect()
    assert [(r.source_file.rsplit("/", 1)[1], r.ean) for r in got] == [("a.xlsx", "1")]


def test_numbers_and_references():
    assert [plain_number(x) for x in ("1.0", "-0", "3.0E3", "1E22", "0.1", "1e-7")] == ["1", "0", "3000", "1" + "0" * 22, "0.1", "0.0000001"]
    assert [column_number(x) for x in ("A1", "Z9", "AB12")] == [1, 26, 28]
