"""Jobs of the classification stage."""

from __future__ import annotations

import hashlib
import os

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.missing import CATEGORY_PLACEHOLDER
from shelfwise.functions.text import lower_strip, strip_ws
from shelfwise.operators import classify as C
from shelfwise.operators.categories import decode_categories
from shelfwise.plans.sql_fragments import strip
from shelfwise.session import work_path
from shelfwise.sources.sink import write_and_read
from shelfwise.sources.tables import Tables, table_path
from shelfwise.sources.versions import VersionedTable

# Reference SQL: labelled rows with text and all labels, labels stripped.
TRAINING_ROWS_SQL = f"""
SELECT row_id, designation, {strip('family')} AS family, {strip('subfamily')} AS subfamily,
       {strip('segment')} AS segment
FROM labelled_products
WHERE designation IS NOT NULL AND family IS NOT NULL AND subfamily IS NOT NULL AND segment IS NOT NULL
"""

# Reference SQL: label vocabularies numbered in code-point order.
LABEL_VOCABULARY_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
     p AS (SELECT DISTINCT 'family' AS level, family AS label FROM t
           UNION SELECT DISTINCT 'subfamily', subfamily FROM t
           UNION SELECT DISTINCT 'segment', segment FROM t)
SELECT level, label, CAST(row_number() OVER (PARTITION BY level ORDER BY label) - 1 AS INTEGER) AS label_index FROM p
"""

# Probability a prediction needs before it is used, for the confidence-gated jobs.
CONFIDENCE_THRESHOLD = 0.5
# Probability the model needs before it contradicts a present family.
DISAGREEMENT_THRESHOLD = 0.9


def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the models trained on ``tables_dir``'s labelled products are kept."""
    source = table_path(os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir, "labelled_products")
    key = hashlib.sha1(f"{source}|{C.NUM_FEATURES}".encode()).hexdigest()[:16]
    return work_path(spark, "models", key)


def _training(t: Tables) -> DataFrame:
    return C.training_rows(t.labelled_products)


def _model(spark: SparkSession, tables_dir: str, path: str | None = None):
    t = Tables(spark, tables_dir)
    return C.load_or_train(path or model_path(spark, tables_dir), _training(t))


def _decoded(t: Tables) -> DataFrame:
    return decode_categories(t.catalog_rows, t.category_codes)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled products usable for training."""
    return _training(Tables(spark, tables_dir)).select("row_id", "designation", *C.LEVELS)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label vocabulary of each level, numbered in code-point order."""
    tr = _training(Tables(spark, tables_dir))
    pairs = tr.select(F.explode(F.array(*[F.struct(F.lit(lvl).alias("level"), F.col(lvl).alias("label"))
                                          for lvl in C.LEVELS])).alias("p")).select("p.*").distinct()
    return pairs.withColumn("label_index", (F.row_number().over(Window.partitionBy("level").orderBy("label")) - 1)
                            .cast("int"))


def embed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-length text features of each training designation."""
    return C.embed_text(_training(Tables(spark, tables_dir)).select("row_id", "designation")).select(
        "row_id", "features")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 train/test split of the training rows, stratified by family, seed 42."""
    return C.stratified_split(_training(Tables(spark, tables_dir))).select("row_id", "split")


def train_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train (unless saved models exist) and save the three classifiers; report classes and rows per level."""
    t = Tables(spark, tables_dir)
    _model(spark, tables_dir)
    tr = _training(t)
    counts = tr.agg(F.count(F.lit(1)).alias("n"), *[F.count_distinct(lvl).alias(lvl) for lvl in C.LEVELS])
    entries = [F.struct(F.lit(lvl).alias("level"), F.col(lvl).alias("classes")) for lvl in C.LEVELS]
    return counts.select(F.explode(F.array(*entries)).alias("e"), "n").select(
        "e.level", "e.classes", F.col("n").alias("training_rows"))


def evaluate_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy per level after retraining on the stratified 80% part."""
    return C.evaluate_accuracy(_split(spark, tables_dir))


# Encoders that compare_encoders judges unless the caller names others.
ENCODERS = {"words": C.hashed_words, "trigrams": C.hashed_trigrams}


def compare_encoders(spark: SparkSession, tables_dir: str, encoders: dict[str, C.Encoder] | None = None) -> DataFrame:
    """Hold-out accuracy per text encoder and level, all trained and judged on the same split."""
    return C.compare_encoders(_split(spark, tables_dir), encoders or ENCODERS)


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The split of the training rows as stored, since training reads it many times."""
    split = C.stratified_split(_training(Tables(spark, tables_dir)))
    return write_and_read(split, work_path(spark, "split", unique=True))


# Columns of the lasting table of text vectors.
VECTOR_SCHEMA = T.StructType().add("encoder", "string").add("designation", "string").add("features", T.ArrayType(T.FloatType()))


def vector_store(spark: SparkSession, tables_dir: str, encoder: C.Encoder | None = None, name: str = "trigrams",
                 store_dir: str | None = None) -> DataFrame:
    """Vectors of all designations by the encoder called ``name``, from a lasting table at ``store_dir``.

    Only texts that the table lacks for this encoder are encoded, so a costly model reads each
    distinct text once.  Vectors have length 1, or are all zero.  Without ``store_dir`` this run starts
    its own table.
    """
    t = Tables(spark, tables_dir)
    store = VersionedTable(spark, store_dir or work_path(spark, "text_vectors", unique=True), VECTOR_SCHEMA)
    texts = t.catalog_rows.select("designation").unionByName(t.labelled_products.select("designation")).na.drop().distinct()
    texts = write_and_read(texts, work_path(spark, "designations", unique=True))
    known = store.read().where(F.col("encoder") == name)
    lacking = texts.join(known, "designation", "left_anti")
    if not lacking.isEmpty():
        encoded = (encoder or C.batch_encoder(C.trigram_model()))(lacking, "designation")
        unit = Normalizer(inputCol="features", outputCol="unit", p=2.0).transform(encoded)
        vectors = unit.select(F.lit(name).alias("encoder"), "designation", vector_to_array("unit", "float32").alias("features"))
        store.add_new(write_and_read(vectors, work_path(spark, "new_vectors", unique=True)), ["encoder", "designation"])
    return store.read().where(F.col("encoder") == name).join(texts, "designation", "left_semi").select(*VECTOR_SCHEMA.names)


def classify_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows whose family is missing, with the designation the model reads."""
    return C.classify_candidates(_decoded(Tables(spark, tables_dir))).select(
        "row_id", strip_ws(F.col("designation")).alias("designation"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of the saved (trained only if absent) and reloaded models for the rows that need them."""
    path = model_path(spark, tables_dir)
    model = _model(spark, tables_dir, path)
    if model is not None:
        model = C.load_model(path, fresh=True)
    cands = C.classify_candidates(_decoded(Tables(spark, tables_dir))).select("row_id", "designation")
    if model is None:
        return cands.select("row_id", *[F.lit(None).cast("string").alias(lvl) for lvl in C.LEVELS]).limit(0)
    return C.predict(model, cands).select("row_id", *[F.col(f"{lvl}_label").alias(lvl) for lvl in C.LEVELS])


def classify_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories after the classify stage, with a flag on predicted rows."""
    model = _model(spark, tables_dir)
    return C.classify_fill(_decoded(Tables(spark, tables_dir)), model).select("row_id", *C.LEVELS, "predicted")


def classify_stage_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counters of the classify stage."""
    model = _model(spark, tables_dir)
    return C.classify_stage_stats(C.classify_fill(_decoded(Tables(spark, tables_dir)), model), model is not None)


def _scored_candidates(spark: SparkSession, tables_dir: str):
    model = _model(spark, tables_dir)
    if model is None:
        raise ValueError("no classifier could be loaded or trained")
    cands = C.classify_candidates(_decoded(Tables(spark, tables_dir))).select("row_id", "designation")
    return model, C.predict(model, cands)


def confident_fill(spark: SparkSession, tables_dir: str, threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Per candidate row and level, the prediction when it is confident enough, else null."""
    return C.confident_labels(_scored_candidates(spark, tables_dir)[1], threshold)


def consistent_category_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per candidate row, the most probable family/sub-family/segment path seen in training."""
    model, scored = _scored_candidates(spark, tables_dir)
    paths = C.distinct_paths(_training(Tables(spark, tables_dir)))
    return C.consistent_paths(scored, paths, C.model_vocabularies(model))


def category_inconsistencies(spark: SparkSession, tables_dir: str,
                             threshold: float = DISAGREEMENT_THRESHOLD) -> DataFrame:
    """Rows whose present family the classifier confidently contradicts."""
    model = _model(spark, tables_dir)
    if model is None:
        raise ValueError("no classifier could be loaded or trained")
    decoded = _decoded(Tables(spark, tables_dir)).select("row_id", "designation", "family")
    present = decoded.where(F.col("family").isNotNull()
                            & ~lower_strip(F.col("family")).isin(CATEGORY_PLACEHOLDER, "nan", "none"))
    scored = C.predict(model, present)
    return (scored.where((lower_strip(F.col("family_label")) != lower_strip(F.col("family")))
                         & (F.col("family_confidence") >= threshold))
            .select("row_id", "family", F.col("family_label").alias("predicted_family"),
                    F.col("family_confidence").alias("confidence")))
