"""Text quality as the probability of a logistic regression over hashed word n-grams.

The weights are learned by follow-the-regularised-leader steps: each keeps, per feature, the sum of
adjusted gradients and of their squares, from which the weight follows; features without enough
evidence stay at exactly zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import TOKEN, Remembered, token_code

BITS = 20
LEARNERS = 4
MAX_EXAMPLES = 16_000
# Value of the constant feature: high, so that texts of few known words get the usual score.
BIAS = 4.0


def hashed_ngrams(text: str | None, codes: Remembered, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Sparse unit vector of a text's token and token pair counts: feature numbers below 2**bits, and values.

    A token that also stands one or two places before counts once more as a repetition, whatever it
    is.  Null counts as empty; an empty text has no features.
    """
    tokens = TOKEN.findall((text or "").lower())
    single = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]
    repeated = np.full((single[1:] == single[:-1]).sum() + (single[2:] == single[:-2]).sum(), 1, np.uint64)
    mixed = np.concatenate([single, pairs, repeated]) * np.uint64(0xD6E8FEB86659FD93)
    at, counts = np.unique(mixed >> np.uint64(64 - bits), return_counts=True)
    return at.astype(np.int64), counts / np.linalg.norm(counts) if len(counts) else counts.astype(float)


def follow_the_leader(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, bits: int = BITS, passes: int = 3, alpha: float = 0.5,
                      beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights by feature number, and the bias, after ``passes`` over the texts in random order."""
    z, n = np.zeros(2**bits + 1), np.zeros(2**bits + 1)
    random = np.random.default_rng(seed)

    def weight(at):
        return np.where(np.abs(z[at]) <= l1, 0.0, (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(passes):
        for i in random.permutation(len(texts)):
            at, value = np.append(texts[i][0], 2**bits), np.append(texts[i][1], BIAS)
            w = weight(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - labels[i]) * value
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    w = weight(np.arange(2**bits + 1))
    return w[:-1], float(w[-1] * BIAS)


def train(examples: DataFrame, learners: int = LEARNERS, bits: int = BITS) -> tuple[np.ndarray, float]:
    """Mean weights and bias of ``learners`` models, each fitted in a task of its own.

    ``examples`` has ``text``, ``label`` (0 or 1) and ``draw``, an integer that deals them out; the
    caller bounds their number.  Without examples all weights are zero, so every score is 0.5.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        codes = Remembered(token_code)
        w, bias = follow_the_leader([hashed_ngrams(t, codes, bits) for t in rows["text"]], rows["label"].to_numpy(float), bits)
        at = np.flatnonzero(w)
        return pd.DataFrame({"feature": np.append(at, -1), "weight": np.append(w[at], bias)})

    rows = (examples.select("text", "label", F.pmod("draw", F.lit(learners)).alias("learner"))
            .groupBy("learner").applyInPandas(fit, "feature long, weight double").toPandas())
    bias = rows["feature"] == -1
    n = max(bias.sum(), 1)
    weights = np.bincount(rows["feature"][~bias].astype(int), rows["weight"][~bias], 2**bits) / n
    return weights.astype(np.float32), float(rows["weight"][bias].sum() / n)


def quality(text: Column, model: tuple[np.ndarray, float], spark) -> Column:
    """Probability of 0 to 1 that each whole text is good; null is scored as the empty text."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = shared.value
        bits, codes = len(weights).bit_length() - 1, Remembered(token_code)
        for texts in batches:
            found = (hashed_ngrams(t, codes, bits) for t in texts)
            sums = np.array([weights[at] @ value for at, value in found], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

    return score(text)


def fit_on_tables(docs: DataFrame, labels: DataFrame, learn: Column, max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, float]:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality), both limited to ids for which ``learn`` holds.

    At most ``max_examples`` labelled texts are drawn, by a hash of their id.
    """
    # Bounded by max_examples rows of 16 bytes, so the labels can be sent to every task.
    drawn = F.broadcast(labels.where(learn & F.col("quality").isNotNull())
                        .groupBy("doc_id").agg(F.max("quality").alias("label"))
                        .orderBy(F.xxhash64("doc_id")).limit(max_examples))
    return train(docs.select("doc_id", "text").join(drawn, "doc_id")
                 .select("text", "label", F.shiftright(F.xxhash64("doc_id"), 32).alias("draw")))
