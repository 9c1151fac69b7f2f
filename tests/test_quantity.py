"""Pack sizes parsed from designations: shapes, units, rounding and the fill rule."""

from __future__ import annotations

import pytest

from conftest import catalog_row
from shelfwise.plans import quantity as Q


@pytest.mark.parametrize("designation, kg", [
    ("BISCUITS CARAMEL BIO 6x250 g", 1.5),
    ("Lait 1 l", 1.0),
    ("1 000 g", 0.0),
    ("1/2 l", 2.0),
    ("7,5 g", 0.007),
    ("0,5 g", 0.001),
    ("100 g + 20 g", 0.1),
    ("2x3x100g", 0.3),
    ("500 mg", None),
    ("５００ ｇ", 0.5),
    ("1 kg (4x125 g)", 0.5),
    ("20gx3", None),
    ("1 litre", None),
    ("yaourt 125 g x 4", 0.5),
    ("soupe 33 cl", 0.33),
    ("sirop 2 dl", 0.2),
    ("EAU 6 × 1,5 L", 9.0),
    (None, None),
])
def test_extract_quantity(spark, tables, designation, kg):
    folder = tables(catalog_rows=[catalog_row(1, designation=designation)])
    assert Q.extract_quantity(spark, folder).collect()[0]["kg"] == kg


def test_shapes(spark, tables):
    folder = tables(catalog_rows=[catalog_row(1, designation="1 kg (4x125 g)"),
                                  catalog_row(2, designation="yaourt 125 gr x 4"),
                                  catalog_row(3, designation="pâtes 500 GR"),
                                  catalog_row(4, designation="20gx3")])
    got = {r.row_id: (r.shape, r.pack_count, r.value, r.unit) for r in Q.parse_pack_format(spark, folder).collect()}
    assert got == {1: ("count_x_value", 4.0, 125.0, "g"), 2: ("value_x_count", 4.0, 125.0, "g"),
                   3: ("single", 1.0, 500.0, "g")}


def test_fill_writes_only_empty_cells(spark, tables):
    rows = [catalog_row(1, designation="riz 500 g", quantity=None),
            catalog_row(2, designation="riz 500 g", quantity="  "),
            catalog_row(3, designation="riz 500 g", quantity="?"),
            catalog_row(4, designation="riz 500 g", quantity="1 kg"),
            catalog_row(5, designation="riz", quantity=None),
            catalog_row(6, designation=None, quantity=""),
            catalog_row(7, designation="thé 75 g", quantity=None)]
    got = {r.row_id: (r.quantity, r.quantity_filled) for r in Q.fill_quantity(spark, tables(catalog_rows=rows)).collect()}
    assert got == {1: ("0.500", True), 2: ("0.500", True), 3: ("?", False), 4: ("1 kg", False),
                   5: (None, False), 6: (None, False), 7: ("0.075", True)}


def test_recovery_report_counts(spark, tables):
    rows = [catalog_row(1, designation="riz 500 g"), catalog_row(2, designation="riz", quantity=""),
            catalog_row(3, designation="riz 1 kg", quantity="?"), catalog_row(4, designation="x", quantity="1.0")]
    r = Q.quantity_recovery_report(spark, tables(catalog_rows=rows)).collect()[0].asDict()
    assert r == {"column_name": "quantity", "column_found": True, "empty_before": 3, "empty_after": 2,
                 "improvement_pct": 33.33, "filled": 1, "total_rows": 4}
