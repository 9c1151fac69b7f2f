"""Document fingerprints that tell how much of one text is in another, however unequal their lengths.

A fingerprint keeps each five-word shingle whose hash is below a fixed share of all hashes, so two
fingerprints have sampled the same shingles.  Those of parts can be merged into that of the whole,
and a short text can be found in a long one.  The least hash is always kept, so that only texts
without words have an empty fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.common import Remembered, shingles, word_code

#: One in so many hashes is kept.
EVERY = 8
_BELOW = 2**64 // EVERY


def kept(hashes: np.ndarray) -> np.ndarray:
    """Of sorted hashes, those below the threshold, or else the least one."""
    return hashes[:max(1, int(np.searchsorted(hashes, np.uint64(_BELOW))))]


def merge(a: str, b: str) -> str:
    """Fingerprint of two texts taken together, apart from shingles across their border."""
    return _write(kept(np.union1d(_read(a), _read(b))))


def containment(a: str, b: str) -> float:
    """Estimated share, 0 to 1, of the shingles of the shorter text that are in the other one.

    Two texts without words are alike (1), one without words is unlike any other (0).
    """
    if a == b:
        return 1.0
    x, y = _read(a), _read(b)
    if not len(x) or not len(y):
        return 0.0
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y))


def _write(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype(">u8").tobytes()).decode()


def _read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u8").astype(np.uint64)


@F.pandas_udf(T.ArrayType(T.StringType()))
def fingerprints(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    """Fingerprints of the whole texts in one or more columns: the kept hashes in ascending order; null counts as empty."""
    codes = Remembered(word_code, 200_000)
    for columns in batches:
        yield pd.Series([[_write(kept(shingles(t, codes))) for t in row] for row in zip(*columns, strict=True)], dtype=object)


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``containment`` of each pair of fingerprints."""
    return pd.Series([containment(x or "", y or "") for x, y in zip(a, b, strict=True)], dtype=float)
