"""Category classifiers: family, sub-family and segment predicted from the designation.

Three independent multinomial logistic regressions share one set of text
features.  Features are computed on executors; tasks train on their own rows and
their weights are averaged; prediction is a map-only pass over the rows that
need it.  Models and their label vocabularies are saved together as
one ``PipelineModel``.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Callable
from functools import reduce

import numpy as np
import pandas as pd

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.missing import CATEGORY_PLACEHOLDER, canonical_cell
from shelfwise.functions.numbers import round_half_even
from shelfwise.functions.text import lower_strip, strip_ws, title_case
from shelfwise.operators import softmax
from shelfwise.sources.sink import table_exists, write_table

# Output level name -> catalogue / training column holding it.
LEVELS = ("family", "subfamily", "segment")
# Size of the hashed text-feature space.
NUM_FEATURES = 4096
# Accented Latin letters and the plain letters they fold to, for tokens.
_ACCENTED = "àâäáãåçéèêëíìîïñóòôöõúùûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"
# Training rows that one task holds; every task sends a whole set of weights to be averaged.
ROWS_PER_TASK = 100_000
# Fraction of each family held out for evaluation, and the split seed.
TEST_FRACTION = 0.2
SPLIT_SEED = 42
# Hash buckets used to rank rows within a family without one task per family.
SPLIT_BUCKETS = 1024
# Category paths that a row is scored against at once.
PATHS_AT_ONCE = 256


def text_terms(designation) -> F.Column:
    """Word unigrams and bigrams of a designation, lower-cased with Latin accents folded."""
    folded = F.translate(F.lower(F.coalesce(designation, F.lit(""))), _ACCENTED, _PLAIN)
    tokens = F.regexp_extract_all(folded, F.lit(r"[\p{L}\p{N}]+"), 0)
    n = F.size(tokens)
    bigrams = F.zip_with(F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))), F.slice(tokens, 2, n),
                         lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(tokens, F.filter(bigrams, lambda b: b.isNotNull()))


def text_trigrams(designation) -> F.Column:
    """Runs of three characters of a designation, lower-cased with Latin accents folded."""
    folded = F.translate(F.lower(F.coalesce(designation, F.lit(""))), _ACCENTED, _PLAIN)
    starts = F.sequence(F.lit(1), F.greatest(F.length(folded) - 2, F.lit(1)))
    return F.filter(F.transform(starts, lambda i: F.substring(folded, i, F.lit(3))), lambda g: g != "")


def _hashed(df: DataFrame, terms: F.Column, num_features: int) -> DataFrame:
    """Hashed term counts scaled to unit Euclidean length (all-zero for text without terms)."""
    stages = [HashingTF(inputCol="terms", outputCol="tf", numFeatures=num_features),
              Normalizer(inputCol="tf", outputCol="features", p=2.0)]
    return PipelineModel(stages=stages).transform(df.withColumn("terms", terms)).drop("terms", "tf")


def hashed_words(df: DataFrame, text_col: str) -> DataFrame:
    """Encoder over words and word pairs."""
    return _hashed(df, text_terms(F.col(text_col)), NUM_FEATURES)


def hashed_trigrams(df: DataFrame, text_col: str) -> DataFrame:
    """Encoder over runs of three characters."""
    return _hashed(df, text_trigrams(F.col(text_col)), NUM_FEATURES)


# An encoder adds the vector column ``features`` to a table, made from the text column that it is
# given and nothing else.  Null text must give a vector too.
Encoder = Callable[[DataFrame, str], DataFrame]
# A text model turns an array of texts into an array with one vector each.
BatchModel = Callable[[np.ndarray], np.ndarray]


def trigram_model(dimensions: int = 256) -> Callable[[], BatchModel]:
    """A light text model: signed counts of runs of three bytes, hashed to few dimensions, scaled to length 1."""
    def load() -> BatchModel:
        def vectors(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dimensions), np.float32)
            for row, text in zip(out, texts, strict=True):
                data = f" {text.lower()} ".encode()
                for i in range(len(data) - 2):
                    code = zlib.crc32(data[i:i + 3])
                    row[code % dimensions] += 1 if code >> 31 else -1
            return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-12)
        return vectors
    return load


def batch_encoder(load: Callable[[], BatchModel], batch_size: int = 256) -> Encoder:
    """Encoder that runs a text model, for example a neural one, on ``batch_size`` texts at a time.

    ``load`` is called once in each worker process and returns the model.  Null is read as the empty text.
    """
    vectors = predict_batch_udf(load, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size)

    def encode(df: DataFrame, text_col: str) -> DataFrame:
        return df.withColumn("features", array_to_vector(vectors(F.coalesce(F.col(text_col), F.lit("")))))
    return encode


def embed_text(df: DataFrame, text_col: str = "designation", encoder: Encoder = hashed_words) -> DataFrame:
    """Dense float ``features`` of ``text_col`` by the chosen encoder (same dimension for every row)."""
    return encoder(df, text_col).withColumn("features", vector_to_array("features", "float32"))


def training_rows(labelled: DataFrame) -> DataFrame:
    """Labelled rows with text and all three labels present; labels stripped, case kept."""
    return (labelled.na.drop(subset=["designation", *LEVELS])
            .withColumns({lvl: strip_ws(F.col(lvl)) for lvl in LEVELS}))


def label_vocabularies(training: DataFrame) -> dict[str, list[str]]:
    """Distinct labels per level in ascending code-point order (index = position)."""
    indexer = StringIndexer(inputCols=list(LEVELS), outputCols=[f"{lvl}_idx" for lvl in LEVELS],
                            stringOrderType="alphabetAsc")
    labels = indexer.fit(training.select(*LEVELS)).labelsArray
    return {lvl: list(labels[i]) for i, lvl in enumerate(LEVELS)}


def _index_labels(df: DataFrame, vocab: dict[str, list[str]]) -> DataFrame:
    from pyspark.ml.feature import StringIndexerModel
    for lvl in LEVELS:
        model = StringIndexerModel.from_labels(vocab[lvl], inputCol=lvl, outputCol=f"{lvl}_idx")
        df = model.transform(df)
    return df


def train_models(training: DataFrame, max_iter: int = 1000, encoder: Encoder = hashed_words,
                 tasks: int | None = None) -> PipelineModel:
    """Fit the three classifiers on shared features; returns one model holding labels and weights.

    The rows are dealt out to ``tasks`` tasks, by default one for each ``ROWS_PER_TASK`` rows, however the
    input was stored.  Each task takes at least ``max_iter`` steps in all, and reads all its rows in every round.

    The penalty of ``1/n`` on the mean log-loss matches an L2 penalty of ``C = 1`` on the summed one.
    """
    vocab = label_vocabularies(training)
    n = training.count()
    numbers = [f"{lvl}_idx" for lvl in LEVELS]
    # Rows are sorted so that training doesn't depend on the order in which tasks receive them.
    features = (encoder(_index_labels(training.select("designation", *LEVELS), vocab), "designation")
                .select("features", *numbers, F.xxhash64("designation", *numbers).alias("place"))
                .repartition(tasks or -(-n // ROWS_PER_TASK)).sortWithinPartitions("place").drop("place").persist())
    weights = softmax.fit(features, numbers, [len(vocab[lvl]) for lvl in LEVELS], 1.0 / n, max_iter)
    features.unpersist()
    stages = [softmax.as_model(training.sparkSession, w, predictionCol=f"{lvl}_pred", probabilityCol=f"{lvl}_prob",
                               rawPredictionCol=f"{lvl}_raw") for lvl, w in zip(LEVELS, weights, strict=True)]
    for lvl in LEVELS:
        stages.append(IndexToString(inputCol=f"{lvl}_pred", outputCol=f"{lvl}_label", labels=vocab[lvl]))
    return PipelineModel(stages=stages)


def model_vocabularies(model: PipelineModel) -> dict[str, list[str]]:
    return {s.getInputCol()[:-len("_pred")]: list(s.getLabels()) for s in model.stages
            if isinstance(s, IndexToString)}


def save_model(model: PipelineModel, path: str) -> None:
    """Save ``model`` as a new version under ``path``.

    A version counts only once it is listed as complete, which happens last,
    so an interrupted save is never taken for a model.
    """
    version = uuid.uuid4().hex
    model.write().save(f"{path}/versions/{version}")
    listed = SparkSession.getActiveSession().range(1).select(F.lit(version).alias("version"))
    write_table(listed, f"{path}/complete", append=True)


def model_exists(path: str) -> bool:
    """Whether a completely saved model is at ``path``."""
    return table_exists(SparkSession.getActiveSession(), f"{path}/complete")


# Models loaded by this process, by path.  A saved version is never rewritten,
# so a loaded copy stays valid.
_LOADED: dict[str, PipelineModel] = {}


def load_model(path: str, fresh: bool = False) -> PipelineModel:
    """The saved model at ``path``; ``fresh`` always reads it from storage."""
    if fresh or path not in _LOADED:
        versions = SparkSession.getActiveSession().read.schema("version string").parquet(f"{path}/complete")
        _LOADED[path] = PipelineModel.load(f"{path}/versions/{versions.agg(F.min('version')).first()[0]}")
    return _LOADED[path]


def load_or_train(path: str, training: DataFrame | None, max_iter: int = 1000,
                  encoder: Encoder = hashed_words) -> PipelineModel | None:
    """The saved model at ``path``; trained and saved first only if none exists.

    Without a saved model and without training data there is no model (None).
    Predictions need the encoder that the model was trained with.
    """
    if model_exists(path):
        return load_model(path)
    if training is None or training.limit(1).count() == 0:
        return None
    save_model(train_models(training, max_iter, encoder), path)
    return load_model(path, fresh=True)


def predict(model: PipelineModel, df: DataFrame, text_col: str = "designation", probabilities: bool = True,
            only: F.Column | None = None, encoder: Encoder = hashed_words) -> DataFrame:
    """Add ``<level>_label`` (top prediction); with ``probabilities`` also ``<level>_confidence``
    (its probability) and ``<level>_probs`` (all class probabilities, in label-index order).

    With ``only``, rows outside that condition are scored on no text; their
    labels are meaningless and must be ignored by the caller.
    """
    text = F.col(text_col) if only is None else F.when(only, F.col(text_col))
    scored = model.transform(encoder(df.withColumn("__text", text), "__text"))
    drops = ["__text", "features"] + [f"{lvl}_{s}" for lvl in LEVELS for s in ("raw", "pred", "prob")]
    if probabilities:
        scored = (scored.withColumns({f"{lvl}_probs": vector_to_array(f"{lvl}_prob") for lvl in LEVELS})
                  .withColumns({f"{lvl}_confidence": F.array_max(F.col(f"{lvl}_probs")) for lvl in LEVELS}))
    return scored.drop(*drops)


def canonical_categories(catalog: DataFrame) -> DataFrame:
    """Categories stripped and lower-cased, null/``nan``/``none`` read as ``divers famille``."""
    return catalog.withColumns({lvl: canonical_cell(F.col(lvl), CATEGORY_PLACEHOLDER) for lvl in LEVELS})


def classify_candidates(decoded: DataFrame) -> DataFrame:
    """Rows whose family is missing (canonically ``divers famille``), which the model classifies."""
    return canonical_categories(decoded).where(F.col("family") == CATEGORY_PLACEHOLDER)


def classify_fill(decoded: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Overwrite all three levels of missing-family rows with the top predictions, then title-case.

    Scoring is a map-only pass in which only candidates carry text: the
    other rows pass through the models with no terms, which costs only the
    intercepts, so no branch re-reads the input and no work is spent on
    rows that keep their categories.  With no model the input is returned
    unchanged (``predicted`` false).  Adds ``predicted``.
    """
    if model is None:
        return decoded.withColumn("predicted", F.lit(False))
    canon = canonical_categories(decoded).withColumn("predicted", F.col("family") == CATEGORY_PLACEHOLDER)
    scored = predict(model, canon, probabilities=False, only=F.col("predicted"))
    return (scored.withColumns({lvl: title_case(F.when(F.col("predicted"), F.col(f"{lvl}_label"))
                                                .otherwise(F.col(lvl))) for lvl in LEVELS})
            .select(*canon.columns))


def classify_stage_stats(filled: DataFrame, model_available: bool) -> DataFrame:
    """Status, and predictions per level that are not the placeholder."""
    def not_placeholder(lvl):
        return F.col("predicted") & (lower_strip(F.col(lvl)) != CATEGORY_PLACEHOLDER)
    return filled.agg(
        F.lit("success" if model_available else "not run").alias("status"),
        F.count_if(not_placeholder("family")).alias("famille_filled"),
        F.count_if(not_placeholder("subfamily")).alias("sous_famille_filled"),
        F.count_if(not_placeholder("segment")).alias("segment_filled"))


def confident_labels(scored: DataFrame, threshold: float) -> DataFrame:
    """One row per (row, level): the top label when its probability reaches ``threshold``, else null."""
    entries = [F.struct(F.lit(lvl).alias("level"),
                        F.when(F.col(f"{lvl}_confidence") >= threshold, F.col(f"{lvl}_label")).alias("label"),
                        F.col(f"{lvl}_confidence").alias("confidence")) for lvl in LEVELS]
    return scored.select("row_id", F.explode(F.array(*entries)).alias("e")).select("row_id", "e.*")


def distinct_paths(training: DataFrame) -> list[tuple[str, str, str]]:
    """Distinct (family, subfamily, segment) label triples of the training rows, in code-point order."""
    return sorted((r.family, r.subfamily, r.segment) for r in training.select(*LEVELS).distinct().toLocalIterator())


def consistent_paths(scored: DataFrame, paths: list[tuple[str, str, str]],
                     vocab: dict[str, list[str]]) -> DataFrame:
    """Per row, the training path with the highest product of its three level probabilities.

    Every row scores the same list of paths, ``PATHS_AT_ONCE`` at a time with the
    best so far kept, so memory doesn't grow with the list; no row is paired with
    paths through a join.  A label that the model doesn't know has probability 0.
    Ties go to the first path in code-point order.
    """
    pos = {lvl: {label: i for i, label in enumerate(vocab[lvl])} for lvl in LEVELS}
    index = [np.array([pos[lvl].get(p[k], -1) for p in paths], dtype=np.int64) for k, lvl in enumerate(LEVELS)]
    names = [np.array([p[k] for p in paths], dtype=object) for k in range(len(LEVELS))]
    out_type = T.StructType([T.StructField(lvl, T.StringType()) for lvl in LEVELS])

    @F.pandas_udf(out_type)
    def best_path(pf: pd.Series, ps: pd.Series, pg: pd.Series) -> pd.DataFrame:
        if len(pf) == 0:
            return pd.DataFrame({lvl: pd.Series([], dtype=object) for lvl in LEVELS})
        # The last column stands for labels that the model doesn't know.
        f, s_, g = (np.pad(np.stack(col.to_numpy()), ((0, 0), (0, 1))) for col in (pf, ps, pg))
        best, top, rows = np.zeros(len(f), np.int64), np.full(len(f), -1.0), np.arange(len(f))
        for start in range(0, len(paths), PATHS_AT_ONCE):
            a, b, c = (x[start:start + PATHS_AT_ONCE] for x in index)
            scores = f[:, a] * s_[:, b] * g[:, c]
            here = scores.argmax(axis=1)
            better = scores[rows, here] > top
            best[better], top[better] = here[better] + start, scores[rows, here][better]
        return pd.DataFrame({lvl: names[k][best] for k, lvl in enumerate(LEVELS)})

    return (scored.withColumn("__best", best_path("family_probs", "subfamily_probs", "segment_probs"))
            .select("row_id", *[F.col(f"__best.{lvl}").alias(lvl) for lvl in LEVELS]))


def stratified_split(training: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED,
                     strata: str = "family") -> DataFrame:
    """Deterministic split into ``train``/``test``, stratified by ``strata``.

    The test part holds ``ceil(fraction * N)`` rows; each stratum of ``n``
    rows gives ``floor(fraction * n)`` plus at most one more (largest
    remainders first).  Within a stratum the rows with the smallest seeded
    hash of ``row_id`` are chosen, so the split ignores partitioning and row
    order.  That choice is one cut in the order of hashes: counts per hash
    bucket tell in which bucket it lies, and only that bucket's rows are
    ranked.  Every row is then compared with the cut of its stratum.
    """
    h = F.xxhash64(F.lit(seed), F.col("row_id"))
    place = F.struct(F.shiftrightunsigned(h, 64 - int(math.log2(SPLIT_BUCKETS))).alias("bucket"), h.alias("hash"), F.col("row_id").alias("row_id"))
    places = training.select(strata, place.alias("place"))
    counts = places.groupBy(strata, F.col("place.bucket").alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    # One row per stratum: how many of its rows are tested.
    sizes = counts.groupBy(strata).agg(F.sum("n").alias("size")).withColumn("least", F.floor(fraction * F.col("size") + 1e-9))
    every = Window.partitionBy(F.lit(0))
    spare = F.ceil(fraction * F.sum("size").over(every) - 1e-9) - F.sum("least").over(every)
    turn = F.row_number().over(every.orderBy(F.desc(fraction * F.col("size") - F.col("least")), strata))
    quotas = sizes.select(strata, (F.col("least") + (turn <= spare).cast("int")).alias("quota"))

    before = F.coalesce(F.sum("n").over(Window.partitionBy(strata).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut_bucket = (counts.withColumn("before", before).join(quotas, strata)
                  .where((F.col("before") < F.col("quota")) & (F.col("quota") <= F.col("before") + F.col("n")))
                  .select(strata, "bucket", (F.col("quota") - F.col("before")).alias("left")))
    cuts = (places.withColumn("bucket", F.col("place.bucket")).join(cut_bucket, [strata, "bucket"])
            .withColumn("rank", F.row_number().over(Window.partitionBy(strata).orderBy("place")))
            .where("rank = left").select(strata, F.col("place").alias("__cut")))
    return (training.join(cuts, strata, "left")
            .withColumn("split", F.when(place <= F.col("__cut"), F.lit("test")).otherwise(F.lit("train"))).drop("__cut"))


def evaluate_accuracy(split: DataFrame, max_iter: int = 1000, encoder: Encoder = hashed_words) -> DataFrame:
    """Accuracy per level on the ``test`` rows of ``split`` after training on its ``train`` rows."""
    model = train_models(split.where(F.col("split") == "train"), max_iter, encoder)
    test = predict(model, split.where(F.col("split") == "test"), encoder=encoder)
    aggs = [F.avg((F.col(f"{lvl}_label") == F.col(lvl)).cast("double")).alias(lvl) for lvl in LEVELS]
    acc = test.agg(F.count(F.lit(1)).alias("test_rows"), *aggs)
    entries = [F.struct(F.lit(lvl).alias("level"), round_half_even(F.col(lvl), 4).alias("accuracy"))
               for lvl in LEVELS]
    return acc.select(F.explode(F.array(*entries)).alias("e"), "test_rows").select("e.*", "test_rows")


def compare_encoders(split: DataFrame, encoders: dict[str, Encoder], max_iter: int = 1000) -> DataFrame:
    """``evaluate_accuracy`` of each named encoder on the same split."""
    parts = [evaluate_accuracy(split, max_iter, encoder).select(F.lit(name).alias("encoder"), "*")
             for name, encoder in encoders.items()]
    return reduce(DataFrame.unionByName, parts)
