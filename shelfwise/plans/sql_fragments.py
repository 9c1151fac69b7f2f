"""Pieces of DuckDB SQL shared by the reference queries kept beside each job.

Each job that SQL can state exactly carries a ``*_SQL`` constant: DuckDB SQL
over the input tables registered as views under their table names.  Tests
run it and compare the result with the Spark job's.
"""

# Unicode white space as Python's str.isspace() sees it, as an RE2 class.
WS = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip(expr: str) -> str:
    """SQL: ``expr`` without leading or trailing Unicode white space."""
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def lower_strip(expr: str) -> str:
    return f"lower({strip(expr)})"


def canonical(expr: str, placeholder: str) -> str:
    """SQL: stripped lower-cased cell, null/'nan'/'none' read as ``placeholder``."""
    v = lower_strip(expr)
    return f"(CASE WHEN {expr} IS NULL OR {v} IN ('nan', 'none') THEN '{placeholder}' ELSE {v} END)"


def key(expr: str) -> str:
    """SQL: barcode join key (stripped, exponent form as digits, one trailing .0 removed, blank -> null)."""
    s = strip(expr)
    d = f"TRY_CAST({s} AS DECIMAL(28,8))"
    return (f"nullif(CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)[eE][+-]?[0-9]+$') "
            f"THEN CASE WHEN {d} = floor({d}) THEN CAST(CAST({d} AS DECIMAL(20,0)) AS VARCHAR) END "
            f"ELSE regexp_replace({s}, '\\.0$', '') END, '')")


def title(expr: str) -> str:
    """SQL: title case run by run of cased letters."""
    cased = r"\p{Lu}\p{Ll}\p{Lt}"
    return (f"CASE WHEN {expr} IS NOT NULL THEN array_to_string(list_transform("
            f"regexp_extract_all({expr}, '([{cased}]+|[^{cased}]+)'), "
            f"lambda x: CASE WHEN regexp_matches(x, '^[{cased}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') END")


# Markers the web stage reads as a missing cell (stripped, lower-cased, accents kept).
WEB_MISSING = "('', 'non cree', 'non créé', 'inconnu', '?', 'nan', 'none', 'null')"


def web_missing(expr: str) -> str:
    return f"({expr} IS NULL OR {lower_strip(expr)} IN {WEB_MISSING})"


# Full-width ASCII forms (and the ideographic space) with the ASCII characters
# their compatibility decomposition gives, for emulating NFKC/NFKD in SQL.
FULL_WIDTH = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + "\u3000"
ASCII_FORMS = ("".join(chr(c) for c in range(0x21, 0x7F)) + " ").replace("'", "''")


def fold(expr: str) -> str:
    """SQL: strip, lower-case, decompose accents, keep only ASCII (full-width forms mapped first)."""
    mapped = f"translate({expr}, '{FULL_WIDTH}', '{ASCII_FORMS}')"
    return f"regexp_replace(strip_accents(lower({strip(mapped)})), '[^\\x00-\\x7F]', '', 'g')"


# Folded texts the completeness report reads as empty, per kind of column.
REPORT_EMPTY = "('', 'nan', 'none', 'null', '?')"
REPORT_EMPTY_EXTRA = {"designation": "('inconnu')", "brand": "('non cree', 'non creee')",
                      "category": "('divers famille', 'divers')", "quantity": None}


def report_empty(expr: str, kind: str) -> str:
    """SQL: the completeness report's emptiness test of one cell."""
    f = fold(expr)
    test = f"({f} IS NULL OR {f} IN {REPORT_EMPTY}"
    if REPORT_EMPTY_EXTRA[kind]:
        test += f" OR {f} IN {REPORT_EMPTY_EXTRA[kind]}"
    if kind == "category":
        test += f" OR (regexp_full_match({f}, '\\+?[0-9]+') AND TRY_CAST({f} AS HUGEINT) = 9999)"
    return test + ")"


def pct(part: str, total: str, digits: int = 2) -> str:
    """SQL: ``part / total * 100`` rounded half-even on the double, 0.0 when ``total`` is 0."""
    return (f"CASE WHEN {total} = 0 THEN 0.0 ELSE "
            f"CAST(printf('%.{digits}f', CAST({part} AS DOUBLE) / {total} * 100.0) AS DOUBLE) END")
