"""Classifiers: features, split, training, save/reload, and the fill jobs built on predictions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from conftest import data_dir
from shelfwise.operators import classify as C
from shelfwise.operators.categories import decode_categories
from shelfwise.sources.tables import Tables


@pytest.fixture(scope="module")
def small(spark):
    return Tables(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def model(spark, small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "m")
    trained = C.load_or_train(path, C.training_rows(small.labelled_products))
    return path, trained


def test_embed_text_unit_length_and_deterministic(spark, small):
    rows = C.training_rows(small.labelled_products).select("row_id", "designation")
    a = {r.row_id: r.features for r in C.embed_text(rows).collect()}
    b = {r.row_id: r.features for r in C.embed_text(rows.repartition(5)).collect()}
    assert a == b
    dims = {len(v) for v in a.values()}
    assert dims == {C.NUM_FEATURES}
    for v in a.values():
        norm = math.sqrt(sum(x * x for x in v))
        assert abs(norm - 1.0) < 1e-5 or norm == 0.0


def test_stratified_split_counts_and_stability(spark, small):
    tr = C.training_rows(small.labelled_products)
    split = C.stratified_split(tr)
    n = tr.count()
    assert split.where(F.col("split") == "test").count() == math.ceil(0.2 * n)
    per_family = split.groupBy("family").agg(F.count(F.lit(1)).alias("n"),
                                             F.count_if(F.col("split") == "test").alias("t")).collect()
    for r in per_family:
        assert abs(r.t - 0.2 * r.n) <= 1
    again = C.stratified_split(tr.repartition(7).orderBy(F.rand(3)))
    assert {(r.row_id, r.split) for r in split.collect()} == {(r.row_id, r.split) for r in again.collect()}


def test_saved_model_reloads_with_same_predictions(spark, small, model):
    path, trained = model
    assert C.model_exists(path)
    reloaded = C.load_or_train(path, None)
    cands = C.classify_candidates(decode_categories(small.catalog_rows, small.category_codes))
    cols = [f"{lvl}_label" for lvl in C.LEVELS]
    a = {tuple(r) for r in C.predict(trained, cands).select("row_id", *cols).collect()}
    b = {tuple(r) for r in C.predict(reloaded, cands).select("row_id", *cols).collect()}
    assert a == b and len(a) == cands.count()
    vocab = C.label_vocabularies(C.training_rows(small.labelled_products))
    for row in a:
        for lvl, label in zip(C.LEVELS, row[1:]):
            assert label in vocab[lvl]


def test_no_model_without_training_data(spark, tmp_path):
    assert C.load_or_train(str(tmp_path / "none"), None) is None


def test_classify_fill_only_candidates_change(spark, small, model):
    decoded = decode_categories(small.catalog_rows, small.category_codes)
    filled = C.classify_fill(decoded, model[1])
    before = {r.row_id: r for r in C.canonical_categories(decoded).collect()}
    for r in filled.collect():
        if not r.predicted:
            assert before[r.row_id].family != C.CATEGORY_PLACEHOLDER
        assert r.family is not None and r.family[:1] == r.family[:1].upper()
    assert filled.count() == decoded.count()


def test_confidence_threshold_is_monotone(spark, small, model):
    cands = C.classify_candidates(decode_categories(small.catalog_rows, small.category_codes))
    scored = C.predict(model[1], cands).cache()
    zero = C.confident_labels(scored, 0.0)
    assert zero.where(F.col("label").isNull()).count() == 0
    counts = [C.confident_labels(scored, t).where(F.col("label").isNotNull()).count() for t in (0.0, 0.5, 0.9, 1.0)]
    assert counts == sorted(counts, reverse=True)


def test_consistent_paths_are_training_paths(spark, small, model):
    tr = C.training_rows(small.labelled_products)
    paths = C.distinct_paths(tr)
    cands = C.classify_candidates(decode_categories(small.catalog_rows, small.category_codes))
    out = C.consistent_paths(C.predict(model[1], cands), paths, C.model_vocabularies(model[1]))
    seen = set(paths)
    rows = out.collect()
    assert len(rows) == cands.count()
    assert all((r.family, r.subfamily, r.segment) in seen for r in rows)
    # Brute force: score every path of every row in plain Python.
    vocab = C.model_vocabularies(model[1])
    pos = {lvl: {label: i for i, label in enumerate(vocab[lvl])} for lvl in C.LEVELS}
    chosen = {r.row_id: (r.family, r.subfamily, r.segment) for r in rows}
    for r in C.predict(model[1], cands).collect():
        def score(p):
            return (r.family_probs[pos["family"][p[0]]] * r.subfamily_probs[pos["subfamily"][p[1]]]
                    * r.segment_probs[pos["segment"][p[2]]])
        best = max(score(p) for p in paths)
        expected = min(p for p in paths if score(p) == best)
        assert chosen[r.row_id] == expected


def test_probabilities_sum_to_one(spark, small, model):
    cands = C.classify_candidates(decode_categories(small.catalog_rows, small.category_codes)).limit(20)
    for r in C.predict(model[1], cands).collect():
        for lvl in C.LEVELS:
            assert abs(float(np.sum(r[f"{lvl}_probs"])) - 1.0) < 1e-6


def test_held_out_accuracy_beats_majority_class(spark, small):
    from shelfwise.plans import classify as PC
    got = {r.level: r for r in PC.evaluate_accuracy(spark, data_dir("sf0.001")).collect()}
    tr = C.training_rows(small.labelled_products)
    test = C.stratified_split(tr).where(F.col("split") == "test")
    n = test.count()
    assert n == math.ceil(0.2 * tr.count())
    for lvl in C.LEVELS:
        majority = test.groupBy(lvl).count().agg(F.max("count")).first()[0] / n
        assert got[lvl].test_rows == n
        assert got[lvl].accuracy > majority


def test_interrupted_save_is_no_model(spark, small, tmp_path):
    path = str(tmp_path / "m")
    # What a job leaves that is killed while it saves: metadata without all stages.
    (tmp_path / "m" / "versions" / "half" / "metadata").mkdir(parents=True)
    assert not C.model_exists(path) and C.load_or_train(path, None) is None
    assert C.load_or_train(path, C.training_rows(small.labelled_products).limit(50), max_iter=2) is not None


def test_training_takes_another_encoder(spark, small):
    def letters(df, text_col):
        """Counts of five letters."""
        counts = [F.length(F.regexp_replace(F.coalesce(F.lower(text_col), F.lit("")), f"[^{c}]", "")).cast("double")
                  for c in "aeiou"]
        return df.withColumn("features", array_to_vector(F.array(*counts)))

    training = C.training_rows(small.labelled_products)
    assert {len(r.features) for r in C.embed_text(training, encoder=letters).collect()} == {5}
    split = C.stratified_split(training)
    rows = C.compare_encoders(split, {"letters": letters, "words": C.hashed_words}, max_iter=30).collect()
    assert {(r.encoder, r.level) for r in rows} == {(e, lvl) for e in ("letters", "words") for lvl in C.LEVELS}
    accuracy = {(r.encoder, r.level): r.accuracy for r in rows}
    assert accuracy["words", "family"] > accuracy["letters", "family"]


def test_split_of_few_and_uneven_families(spark):
    sizes = {"a": 1, "b": 4, "c": 7, "d": 500, "e": 1, "f": 2}
    rows = spark.createDataFrame([(i, f) for i, f in enumerate(f for f, n in sizes.items() for _ in range(n))], "row_id long, family string")
    tested = {r.family: r.t for r in C.stratified_split(rows).groupBy("family").agg(F.count_if(F.col("split") == "test").alias("t")).collect()}
    assert sum(tested.values()) == math.ceil(0.2 * sum(sizes.values())) and all(abs(tested[f] - 0.2 * n) <= 1 for f, n in sizes.items())
    assert C.stratified_split(rows.limit(0)).count() == 0


@pytest.fixture
def length_and_vowels():
    """A tiny text model, made up for the tests; workers get it by value, as it has no module of theirs."""
    def load():
        return lambda texts: np.array([[len(t), sum(c in "aeiou" for c in t), 1] for t in texts], np.float32)
    return load


def test_training_on_a_model_passed_by_the_caller(spark, length_and_vowels):
    encoder = C.batch_encoder(length_and_vowels, batch_size=3)
    rows = spark.createDataFrame([(t, t[0], t[0], t[0]) for t in ("aaaa", "aaaaa", "aaa", "bbbb", "bbbbb", "bbb")], "designation string, family string, subfamily string, segment string")
    model = C.train_models(rows, encoder=encoder, tasks=2)
    asked = spark.createDataFrame([("aaaa",), ("bbbb",), (None,)], "designation string")
    got = {r.designation: r.family_label for r in C.predict(model, asked, encoder=encoder).collect()}
    assert got["aaaa"] == "a" and got["bbbb"] == "b" and got[None] in ("a", "b")


def test_vector_store_encodes_each_text_once(spark, tables, tmp_path, length_and_vowels):
    from conftest import catalog_row
    from shelfwise.plans.classify import vector_store

    def fails():
        raise RuntimeError("nothing is left to encode")

    folder = tables(catalog_rows=[catalog_row(1, designation="Sel"), catalog_row(2, designation="Sel "), catalog_row(3), catalog_row(4, designation="")],
                    labelled_products=[(1, "Sel", None, None, None), (2, "Riz", "f", "s", "g")])
    encoder, out = C.batch_encoder(length_and_vowels), str(tmp_path / "vectors")
    first = {r.designation: r.features for r in vector_store(spark, folder, encoder, "tiny", out).collect()}
    assert set(first) == {"Sel", "Sel ", "", "Riz"} and first["Sel"] == pytest.approx([3 / 11**0.5, 1 / 11**0.5, 1 / 11**0.5])
    again = {r.designation: r.features for r in vector_store(spark, folder, C.batch_encoder(fails), "tiny", out).collect()}
    assert again == first
    other = vector_store(spark, folder, name="trigrams", store_dir=out).collect()
    assert {(r.encoder, r.designation) for r in other} == {("trigrams", d) for d in first} and {len(r.features) for r in other} == {256}
    assert vector_store(spark, folder, C.batch_encoder(fails), "tiny", out).count() == 4


def test_training_takes_few_jobs_and_finds_the_weights(spark):
    """A job per optimiser step would send far too much to the driver once there are many labels and tasks."""
    def last_job():
        return max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)

    words = ["pommes", "poires", "lait", "beurre", "savon", "lessive"]
    rows = spark.createDataFrame([(f"{w} {i % 7} kg", "ab"[k % 2], "abc"[k % 3], w) for k, w in enumerate(words) for i in range(60)],
                                 "designation string, family string, subfamily string, segment string")
    before = last_job()
    model = C.train_models(rows, tasks=3)
    assert last_job() - before < 30
    got = C.predict(model, rows).collect()
    assert all((r.family_label, r.subfamily_label, r.segment_label) == (r.family, r.subfamily, r.segment) for r in got)
