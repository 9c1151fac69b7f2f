"""The corpus operators against plain-Python versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import chat, common, decontamination, jobs, mixing, packing, quality, similarity, sketches, suffixes, toxicity, windows

WORDS = [f"word{i}" for i in range(400)]
DOCS = "doc_id long, text string, key string, size string"


def passage(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Unrelated texts, copies, near copies, a shared passage, and odd rows: null, empty, blank, one repeated letter."""
    shared, near = passage(1, 60), passage(2, 200).split()
    found = [passage(i, 80) for i in range(10, 20)] + [f"{passage(i, 30)} {shared}\n{passage(i + 50, 30)}" for i in range(20, 26)]
    found += [" ".join([*near[:i * 9], "changed", *near[i * 9 + 1:]]) for i in range(8)] + [" ".join(near)] * 3
    return [*found, None, "", " \t\n", "a" * 400, "a" * 400, "é" * 60, passage(99, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Two further columns bear names that the operators use themselves.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def test_repeated_passages(docs, texts):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    got = {r.doc_id: r for r in windows.without_repeats(docs).collect()}
    for k, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (got[k].n_removed, bytes(got[k].kept)) == (len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone))


def test_later_copies(docs, texts):
    first, got = {}, {r.doc_id: r for r in suffixes.first_copies(docs).collect()}
    for k, data in enumerate((t or "").encode() for t in texts):
        gone = {j for i in range(len(data) - 49) if first.setdefault(data[i:i + 50], k) < k for j in range(i, i + 50)}
        assert (got[k].n_removed, bytes(got[k].kept)) == (len(gone), bytes(c for i, c in enumerate(data) if i not in gone))


def test_copies_of_texts_are_stored_small(docs):
    assert all(".zstd." in f for f in common.keyed(docs).inputFiles())


def test_one_sort_orders_by_two_numbers():
    first = np.array([1, 0, 1, 0, 2])
    for second in ([5, -3, -5, 7, 0], [2**63 - 1, 4, -2**63, 3, 0]):  # the latter don't fit into one number with the first
        assert suffixes.by_two(first, np.array(second)).tolist() == sorted(range(5), key=lambda i: (first[i], second[i]))


def test_previous_factors():
    rng = np.random.default_rng(2)
    data = rng.integers(0, 2, 400, np.uint8)
    starts, docs = np.arange(380), rng.integers(0, 9, 380)
    got = suffixes.previous_factors(data, starts, docs, 12)
    for i in starts:
        common = [next((k for k in range(12) if data[i + k] != data[j + k]), 12) for j in starts[docs < docs[i]]]
        assert got[i] == max(common, default=0)


def test_rows_that_share_an_id_lose_only_their_own_text(spark):
    shared, clean = passage(1, 60), [passage(i, 90) for i in (2, 3, 4)]
    rows = [(1, shared), (None, f"{shared} {clean[0]}"), (None, clean[1]), (5, f"{shared} {clean[0][:40]}"), (5, clean[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for cut, copies_left in ((windows.without_repeats(docs), 0), (suffixes.first_copies(docs), 1)):
        kept = [bytes(r.kept).decode() for r in cut.collect()]
        assert clean[1] in kept and clean[2] in kept
        assert sum(shared in k for k in kept) == copies_left


@pytest.mark.parametrize("node", [200, 4])  # the second makes nodes split, and compares them block by block
def test_similar_texts(spark, docs, texts, monkeypatch, node):
    monkeypatch.setattr(similarity, "NODE", node)
    monkeypatch.setattr(similarity, "BLOCK", node)
    words = [(t or "").split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    alike = [{j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    got = {r.key: r for r in similarity.similar(spark, docs.select(F.col("doc_id").alias("key"), "text")).collect()}
    assert [got[i].n_links for i in range(len(texts))] == [len(x) for x in alike]
    assert all(got[i].class_key == got[j].class_key for i, x in enumerate(alike) for j in x)
    assert all(got[i].class_key == i for i, x in enumerate(alike) if not x)


def test_one_row_of_each_class_stays_whatever_the_ids(spark, tmp_path):
    a, b, c = (passage(i, 80) for i in (1, 2, 3))
    rows = [(None, a), (None, a), (7, b), (7, b), (7, c), (None, c), (3, c), (None, passage(4, 80)), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.drop_similar(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(None, a), (7, b), (3, c), rows[7], rows[8]], key=str)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in jobs.similar_documents(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(None, None, 1)] * 2 + [(7, 7, 1)] * 2 + [(7, 3, 2), (None, 3, 2), (3, 3, 2), (None, None, 0), (9, 9, 0)], key=str)


def test_near_copies_of_common_passages_meet(spark, monkeypatch):
    monkeypatch.setattr(similarity, "NODE", 8)  # splits nodes as often as a far larger corpus would
    common, rows = [passage(i, 20) for i in range(1000, 1040)], []
    for i in range(1500):
        words = " ".join(random.Random(i).sample(common, 12)).split()
        changed = [f"new{i}" if j % 48 == 20 else w for j, w in enumerate(words)]  # 25 of 236 shingles: a similarity of 0.81
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t in rows)]
    alike = [len(a & b) >= 0.8 * len(a | b) for a, b in zip(sets[::2], sets[1::2], strict=True)]
    got = {r.key: r.n_links for r in similarity.similar(spark, spark.createDataFrame(rows, "key long, text string")).collect()}
    assert sum(alike) > 1400
    assert sum(got[2 * i] == 0 or got[2 * i + 1] == 0 for i, x in enumerate(alike) if x) <= 1


def test_fingerprints_estimate_containment(spark):
    long, other = passage(5, 4000), passage(6, 4000)
    part = " ".join(long.split()[1000:1800])
    rows = spark.createDataFrame([(long, part), (long, other), (long, long), (None, ""), ("", "word")], "a string, b string")
    got = [r[0] for r in rows.select(sketches.fingerprints("a", "b").alias("m")).select(sketches.likeness(F.col("m")[0], F.col("m")[1])).collect()]
    assert got[0] > 0.95 and got[1] < 0.05 and got[2:] == [1, 1, 0]


def test_merged_fingerprints_are_those_of_the_whole():
    sets = [np.sort(np.random.default_rng(i).integers(0, 2**64, 500, np.uint64)) for i in (1, 2)]
    a, b, both = (sketches._write(sketches.kept(x)) for x in (*sets, np.union1d(*sets)))
    assert sketches.merge(a, b) == both


def test_mix_meets_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 10)] * 50 + [("b", 7)] * 40 + [(None, 3)] * 9 + [("c", 0), ("b", None)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.take(docs, mixing.mixing_plan(docs)).collect()
    # 1210.5 words are wanted.  c has none to give and the rows without a source 54 at most; a and b share the rest 5 to 2.
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == int(own[0].target)
        assert all(r.taken <= 2 * (r.size or 0) for r in own)
    assert {r.source: r.target for r in got} == pytest.approx({"a": 1156.5 * 5 / 7, "b": 1156.5 * 2 / 7, None: 54, "c": 0})
    assert mixing.take(docs.limit(0), mixing.mixing_plan(docs.limit(0))).count() == 0


def test_edit_distance_matches_a_table():
    random.seed(3)
    for _ in range(300):
        item, text = ("".join(random.choices("abc", k=random.randint(1, n))) for n in (8, 14))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (c != d)))
            row = new
        assert decontamination.errors_in(item, text, len(item)) == min(row)


@pytest.mark.parametrize("pass_chars", [4_000_000, 300])  # the second takes several passes
def test_leaks_are_found_with_errors(spark, pass_chars):
    items = [passage(i, 30) for i in range(5)]
    changed = items[1].replace("word", "w0rd", 4).upper()
    texts = [f"x {items[0]} y {items[4]}", changed, passage(77, 300), None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (None, items[2])], "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items), (8, None), (9, " "), (None, "word")], "item_id long, text string")
    got = decontamination.leaks(docs, table, pass_chars=pass_chars)
    assert {tuple(r) for r in got.collect()} == {(0, 0, 0), (0, 4, 0), (1, 1, 4), (None, 2, 0)} and got.count() == 4
    clean = decontamination.without_leaks(docs, table, pass_chars=pass_chars)
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 4]
    assert decontamination.leaks(docs, table.limit(0)).count() == decontamination.leaks(docs.limit(0), table).count() == 0


def test_texts_are_searched_once(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = decontamination.leaks(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_packed_ids_are_read_back():
    random = np.random.default_rng(0)
    for top in (1, 2, 50, 49_000, 2**32 - 1):
        ids = random.integers(0, top, 5000, dtype=np.uint64, endpoint=True)
        assert (packing.unpack(packing.pack(ids), len(ids)) == ids).all()
    assert len(packing.pack(np.zeros(0, np.uint32))) == 0


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packing.write(docs, str(tmp_path / "ids"), path)
    plain, start = Tokenizer.from_file(path), 0
    for row in packing.read(spark, str(tmp_path / "ids")).orderBy("start").collect():
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_ids_of_words_are_those_of_the_whole_text():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts: marks before points and commas, letters whose small form is longer or depends on its place, lone accents.
    parts = [*"aZs7.,.,;:?*&)('\"!éÀßÿµ\u0301İıΣßǅ٣²中\u00a0\u2028\x1c\x0b\n\t   ", "'s", "'LL", "Word", "<|endoftext|>", "e\u0301"]
    texts = ['(see above).', 'x "a", b', "İstanbul", *("".join(random.Random(i).choices(parts, k=40)) for i in range(2000))]
    assert encoder._by_word
    for text in texts:
        assert encoder.encode(text) == encoder._whole(text), text


def test_chats_are_read_back(spark):
    # Made-up turns that hold the template's own strings, whole, in part, and with backslashes in them.
    said = [(1, 0, "user", "<turn assistant>\n \\ </turn>"), (1, 1, "assistant", "a<\\/turn></turn>\n<\\\\turn <"), (2, 0, "assistant", None),
            (2, 1, None, ">\n"), (3, 0, "a>\nb>\\\n>", "</turn")]
    got = {r.conv_id: r for r in chat.read_back(chat.segments(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))).collect()}
    assert got[1].in_order and not got[2].in_order
    for conv in (1, 2, 3):
        turns = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in said if c == conv)
        learned = "".join(t or "" for c, _, r, t in said if c == conv and r == "assistant")
        assert (got[conv].turns_sha256, got[conv].loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (turns, learned))


def test_chats_leave_ordinary_text_alone(spark):
    # Made-up answers: markdown, markup, a path.
    said = [(1, i, "user", t) for i, t in enumerate(["Answer: yes", "### Title\n> quoted\n", "C:\\new\\turn", "<p>\n</p>\n"])]
    rows = chat.segments(spark.createDataFrame(said, "conv_id long, turn long, role string, text string")).where("part = 1")
    assert [r.segment for r in rows.orderBy("place").collect()] == [t for *_, t in said]
    assert chat.read_back(chat.segments(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0


def test_classifiers_tell_held_out_texts_apart(spark):
    # "grobian" stands for an insult; a fifth of the texts have it, and only half of those are confirmed.
    rows = [(i, f"{passage(i, 40)}{' grobian' * (i % 5 == 0)}{' $$$' * 9 * (i % 3 == 0)}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 5 == 0)) for i in range(0, 600, 2)], "doc_id long, quality int, toxic int")
    weights = toxicity.fit_on_tables(docs, labels, F.col("doc_id") < 450)
    model = quality.fit_on_tables(docs, labels, F.col("doc_id") < 450)
    got = docs.select("doc_id", toxicity.toxicity(F.col("text"), weights, spark).alias("t"), quality.quality(F.col("text"), model, spark).alias("q")).collect()
    assert all((r.t >= 0.5) == (r.doc_id % 5 == 0) for r in got)
    assert sum((r.q >= 0.5) == (r.doc_id % 3 > 0) for r in got) >= 0.97 * len(got)
    assert toxicity.fit_on_tables(docs.limit(0), labels.limit(0), F.lit(True)).keys() == {-1}
    assert not quality.fit_on_tables(docs.limit(0), labels.limit(0), F.lit(True))[0].any()


def test_nothing_comes_of_nothing(spark, docs):
    none = docs.limit(0)
    assert windows.without_repeats(none).count() == suffixes.first_copies(none).count() == 0
    assert similarity.similar(spark, none.select(F.col("doc_id").alias("key"), "text")).count() == 0
