"""License notices, collocations and filter audits against plain-Python versions, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from shelfwise.llm import collocations, filter_audit, licenses

LINES = ["Released under the MIT License.", "released\nUNDER THE\tMIT   license", "Apache License, Version 2.0; apache license version 2",
         "CC BY-NC 4.0", "the mit license under", "under the é mit license", "cc by cc by nc", "mit " * 300, None, "", " \n", "nc"]
NOTICE = dict(licenses.NOTICES)["mit"]


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_license_blocks(spark):
    rng = random.Random(5)
    notice = NOTICE.split()
    texts = [*LINES, *LINES, NOTICE, " ".join([*notice[:5], "x", *notice[6:]]), " ".join(notice[:9]), " ".join(rng.choices([*notice, "x", "mit", "the"], k=4000))]
    docs = spark.createDataFrame([(i // 2, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, label string, blocks string")
    templates = (*licenses.PHRASES, *licenses.NOTICES)
    order = licenses.word_order(docs, templates)
    found = docs.coalesce(1).select("text", licenses.notices(docs.text, templates, order).alias("f")).collect()
    assert [r.text for r in found] == texts
    for text, row in zip(texts, found, strict=True):
        words, expected = license_words(text), set()
        for k, (label, template) in enumerate(templates):
            wanted = template.split()
            for start in range(max(len(words) - len(wanted) + 1, 1)):
                block = words[start:start + len(wanted)]
                share = len({*block} & {*wanted}) / len({*wanted})
                if share >= licenses.SHARE:
                    expected.add((k, label, start, share, block == wanted))
        assert row.f.n_words == len(words) and {tuple(b) for b in row.f.blocks} == expected


def test_license_labels(spark):
    docs = spark.createDataFrame([(1, "a\nReleased under the MIT License. Apache License, Version 2, under the mit license"), (None, None), (2, NOTICE)],
                                 "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in licenses.licenses(docs).collect()}
    assert got == {1: (14, 3, 2, 10, "apache-2,mit", "apache-2,mit", 1.0), None: (0, 0, None, None, "", "", 0.0),
                   2: (20, 0, None, None, "", "mit", 1.0)}
    assert licenses.licenses(docs.limit(0)).count() == 0


def plain_collocations(rows, least, top):
    counts, total, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in often.items():
            if not any(len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return found


@pytest.mark.parametrize("top", [4, 2000])
def test_collocations(spark, top):
    rng = random.Random(3)
    word = ["new", "york", "The", "é", "of", "x\x1fy", "\x00", "city"]
    rows = [(" ".join(rng.choices(word, k=40)) + ". " + "in New York City, " * rng.randrange(3) + "a b c d e f\n", lang) for lang in ("en", "fr", None) for _ in range(12)]
    rows += [(None, "en"), ("", None), ("solo", "de"), ("ha " * 3000, "de"), rows[0]]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "text string, lang string, n string, words string").repartition(3)
    got = [tuple(r) for r in collocations.collocations(docs, least=5, top=top).collect()]
    assert sorted(got) == sorted(plain_collocations(rows, 5, top))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_collocation_scores_are_exact_beyond_64_bits(spark):
    row = spark.sql("SELECT cast(1000 AS decimal(4,0)) * cast(9007199254740993 AS decimal(19,0)) * cast(9007199254740991 AS decimal(19,0)) "
                    "div (cast(3000000007 AS decimal(19,0)) * cast(7000000001 AS decimal(19,0))) AS score").first()
    assert row.score == 1000 * 9007199254740993 * 9007199254740991 // (3000000007 * 7000000001)


def test_filter_interactions(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["en", "fr", "", None]), rng.randrange(16), rng.choice([True, False, None]), rng.random() < 0.2) for _ in range(300)]
    got = {tuple(r) for r in filter_audit.interactions(spark.createDataFrame(rows, "part string, fails int, good boolean, toxic boolean"), "WXYZ").collect()}
    expected = set()
    for part in ("en", "fr", ""):
        own = [({f for i, f in enumerate("WXYZ") if r[1] >> i & 1}, r[2] or False, r[3]) for r in rows if (r[0] or "") == part]
        steps, shares = [], Counter()
        for order in permutations("WXYZ"):
            left = own
            for step, f in enumerate(order, 1):
                out, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                shares[f] += len(out)
                steps.append((f, (part, "".join(order), step, len(left), len(out), sum(f in r[0] for r in own) - len(out),
                                  sum(r[0] == {f} for r in own), sum(r[1] for r in out), sum(r[2] for r in out))))
        expected |= {(*s, shares[f]) for f, s in steps}
    assert got == expected


def test_document_failures(spark):
    plain, many = " ".join(f"w{i}" for i in range(100)), " ".join(f"w{i % 79}" for i in range(100))
    rows = [(1, plain, 0), (2, plain, 16), (2, plain, 16), (None, plain, 0), (3, many, 2), (4, plain[:-4], 1), (5, plain + " a|b", 8),
            (6, plain.upper(), 4), (7, None, 1), (8, "", 17), (9, "é A", 1 + 4), (10, "ABC " * 5000, 2 + 4)]
    docs = spark.createDataFrame([(i, t, "en") for i, t, _ in rows], "doc_id long, text string, lang string")
    got = Counter((r.doc_id, r.fails) for r in filter_audit.document_failures(docs).collect())
    assert got == Counter((i, f) for i, _, f in rows)
    assert filter_audit.interactions(filter_audit.document_failures(docs.limit(0)).selectExpr("*", "true good", "true toxic"), "ABCDE").count() == 0
