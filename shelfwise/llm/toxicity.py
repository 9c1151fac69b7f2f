"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so the unlabelled side holds toxic texts too.  The
classifiers minimise the non-negative positive-unlabelled risk: the loss that the unlabelled texts
would have as harmless ones, less the share of it that toxic texts among them cause (known from the
class prior), and never below zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import TOKEN, Remembered, token_code

CLASSIFIERS = 4
MAX_TOXIC = 6_000
MAX_UNLABELLED = 16_000


@F.pandas_udf(T.ArrayType(T.LongType()))
def distinct_token_codes(texts: pd.Series) -> pd.Series:
    """Sorted codes of the distinct lower-case tokens of each text; none for null."""
    return texts.map(lambda t: sorted({token_code(w) for w in TOKEN.findall((t or "").lower())}))


def fit_non_negative(toxic: list[np.ndarray], unlabelled: list[np.ndarray], features: int, prior: float,
                     steps: int = 400, rate: float = 0.05, decay: float = 1e-6) -> np.ndarray:
    """Weights of a linear classifier over feature numbers below ``features``; the last one is the bias.

    ``toxic`` and ``unlabelled`` hold the feature numbers of each text, ``prior`` is the share of
    toxic texts among the unlabelled.  The loss of a text is the score of the side that it isn't on,
    which is bounded, so that no single text outweighs the others.  Features only ever speak for
    toxicity: their weights stay at zero or above.
    """
    rows = [np.append(x, features) for x in (*toxic, *unlabelled)]
    sizes, at = np.array([len(r) for r in rows]), np.concatenate(rows)
    starts, is_toxic = np.cumsum(sizes) - sizes, np.arange(len(rows)) < len(toxic)
    # What a text adds to the estimated risk of harmless texts, if it is scored as toxic.
    share = np.where(is_toxic, -prior / len(toxic), 1 / len(unlabelled))
    # Any feature decides at first; the bounded loss hardly moves a text from the side where it starts.
    weights, squares = np.append(np.full(features, 2.0), -1.0), np.full(features + 1, 1e-12)
    for _ in range(steps):
        likely = 1 / (1 + np.exp(-np.clip(np.add.reduceat(weights[at], starts), -30, 30)))
        if share @ likely < 0:  # less than a risk can be: the sample is overfitted, so step back
            pull = -share
        else:
            pull = share + np.where(is_toxic, -prior / len(toxic), 0)
        step = np.bincount(at, np.repeat(pull * likely * (1 - likely), sizes), features + 1) + decay * weights
        squares += 0.05 * (step**2 - squares)
        weights -= rate * step / np.sqrt(squares)
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def telling_codes(toxic: list[np.ndarray], unlabelled: list[np.ndarray], errors: float = 3.5) -> np.ndarray:
    """Sorted codes that over ``errors`` standard errors more of the toxic texts have than of the others.

    Codes that are rarer in toxic texts are left out: they mostly mark texts with many copies.
    """
    codes = np.unique(np.concatenate([*toxic, *unlabelled]))
    there, others = (np.bincount(np.searchsorted(codes, np.concatenate(side)), minlength=len(codes)) for side in (toxic, unlabelled))
    share = (there + others + 1) / (len(toxic) + len(unlabelled) + 2)
    error = np.sqrt(share * (1 - share) * (1 / len(toxic) + 1 / len(unlabelled)))
    return codes[there / len(toxic) - others / len(unlabelled) > errors * error]


def train(examples: DataFrame, prior: float, classifiers: int = CLASSIFIERS) -> dict[int, float]:
    """Mean weights, by token code, of several classifiers; the bias stands at -1.

    ``examples`` has ``text``, ``toxic`` (confirmed), ``drawn`` (belongs to the sample of all texts,
    whose toxic share is ``prior``; a confirmed text can be both) and ``draw``, an integer that splits
    the sample: each classifier leaves out a part of its own.  The caller bounds the number of
    examples.  Without toxic texts or without a sample every score is the prior.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        sides = [[np.asarray(x, np.int64) for x in rows["codes"][rows[side]]] for side in ("toxic", "drawn")]
        if not all(sides):
            return pd.DataFrame({"code": [-1], "weight": [float(np.log(prior / (1 - prior)))]})
        codes = telling_codes(*sides)
        sides = [[np.searchsorted(codes, x[np.isin(x, codes, assume_unique=True)]) for x in side] for side in sides]
        weights = fit_non_negative(*sides, len(codes), prior)
        return pd.DataFrame({"code": np.append(codes, -1), "weight": weights})

    own = F.pmod("draw", F.lit(classifiers))
    fitted = (examples.select("toxic", "drawn", own.alias("own"), distinct_token_codes("text").alias("codes"))
              .select("toxic", "codes", "drawn", "own", F.explode(F.sequence(F.lit(0), F.lit(classifiers - 1))).alias("part"))
              .select("part", "toxic", "codes", (F.col("drawn") & (F.col("own") != F.col("part"))).alias("drawn"))
              .where("toxic or drawn").groupBy("part").applyInPandas(fit, "code long, weight double"))
    rows = fitted.toPandas()
    if rows.empty:
        return {-1: float(np.log(prior / (1 - prior)))}
    n = (rows["code"] == -1).sum()
    return (rows.groupby("code")["weight"].sum() / n).to_dict()


def toxicity(text: Column, weights: dict[int, float], spark) -> Column:
    """Score of 0 to 1 for each whole text; null is scored as the empty text."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shared.value
        bias, of = known[-1], Remembered(lambda token: known.get(token_code(token), 0.0))
        for texts in batches:
            sums = np.array([sum(map(of.__getitem__, set(TOKEN.findall((t or "").lower())))) for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums + bias, -30, 30))))

    return score(text)


def fit_on_tables(docs: DataFrame, labels: DataFrame, learn: Column, max_toxic: int = MAX_TOXIC,
                  max_unlabelled: int = MAX_UNLABELLED) -> dict[int, float]:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic), both limited to ids for which ``learn`` holds.

    At most ``max_toxic`` confirmed texts and about ``max_unlabelled`` others are drawn, by a hash of
    their id; rows that share an id are drawn together.  The class prior is the toxic share among the labels of
    those ids, with one label of each kind added so that it is never 0 or 1, taken a fifth lower: too high a prior
    makes toxic texts harmless, while one of over half the true share sorts them right.
    """
    draw = F.xxhash64("doc_id")
    labels = labels.where(learn & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    counts = labels.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    prior = 0.8 * ((counts.toxic or 0) + 1) / (counts.n + 2)
    # The ids are at most max_toxic rows of 8 bytes, so they can be sent to every task.
    confirmed = F.broadcast(labels.where("toxic = 1").select("doc_id").distinct().orderBy(draw).limit(max_toxic)
                            .select("doc_id", F.lit(True).alias("confirmed")))
    keep = int(2**32 * min(1.0, max_unlabelled / max(docs.count(), 1)))
    examples = (docs.where(learn).select("doc_id", "text").join(confirmed, "doc_id", "left")
                .select("text", F.coalesce("confirmed", F.lit(False)).alias("toxic"), F.shiftright(draw, 32).alias("draw"),
                        (F.pmod(draw, F.lit(2**32)) < keep).alias("drawn")).where("toxic or drawn"))
    return train(examples, prior)
