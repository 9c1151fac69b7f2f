"""Gather what tasks found out about places in documents, and cut those places out of the texts.

Places travel in compressed columns, many to a row: a row for each place would cost more than the
place itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of text whose places one group of rows holds, on average.
GROUP_CHARS = 1 << 22
PLACES = "part int, docs binary, starts binary, sizes binary"


def squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers, first bytes first: those of neighbours are alike."""
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes(), 1)


def expand(packed: list[bytes], kind: type) -> np.ndarray:
    import zstandard

    size = np.dtype(kind).itemsize
    return np.concatenate([np.empty(0, kind)] + [
        np.ascontiguousarray(np.frombuffer(zstandard.decompress(x), np.uint8).reshape(size, -1).T).view(kind).ravel() for x in packed])


def groups_for(docs: DataFrame, group_chars: int = GROUP_CHARS) -> int:
    """A power of two that grows with the amount of text, so that a group has about ``group_chars`` characters."""
    chars = docs.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    return 1 << max(4, (chars // group_chars).bit_length())


def places(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, parts: int) -> pd.DataFrame:
    """Rows of ``PLACES``, each with places of documents that are dealt to the same part."""
    part = ((docs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - (parts - 1).bit_length())).astype(np.int32)
    order = np.lexsort((starts, docs, part))
    there, first = np.unique(part[order], return_index=True)
    cut = [np.split(x[order], first[1:]) for x in (docs, starts.astype(np.int32), sizes.astype(np.int32))] if len(there) else [[]] * 3
    return pd.DataFrame({"part": there, **{n: [squeeze(x) for x in c] for n, c in zip(("docs", "starts", "sizes"), cut, strict=True)}})


def united(found: DataFrame) -> DataFrame:
    """Per document ``key`` the places of ``found`` (``PLACES``) as ``starts`` and ``ends``, ascending, none touching another."""
    def unite(rows: pd.DataFrame) -> pd.DataFrame:
        docs, starts, sizes = (expand(list(rows[n]), k) for n, k in (("docs", np.int64), ("starts", np.int32), ("sizes", np.int32)))
        keys, doc = np.unique(docs, return_inverse=True)
        start = (doc.astype(np.int64) << 32) + starts
        order = np.argsort(start)
        start, end = start[order], np.maximum.accumulate((start + sizes)[order])
        first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
        start, end = start[first], end[np.append(first[1:], len(end)) - 1]
        cuts = np.flatnonzero(np.diff(start >> 32)) + 1
        low = np.int64(0xFFFFFFFF)
        return pd.DataFrame({"key": keys, "starts": np.split((start & low).astype(np.int32), cuts), "ends": np.split((end & low).astype(np.int32), cuts)})

    return found.groupBy("part").applyInPandas(unite, "key long, starts array<int>, ends array<int>")


def cut_out(docs: DataFrame, spans: DataFrame, words: bool) -> DataFrame:
    """Add ``n_units``, ``n_removed``, ``n_spans`` and ``kept`` to the doc_id of ``docs`` (key, doc_id, text).

    The spans count words between ASCII white space, of which the kept ones are joined by one space,
    or else UTF-8 bytes.  ``kept`` is binary, as bytes may be cut within a character.
    """
    @F.pandas_udf("n_units long, n_removed long, n_spans long, kept binary")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, ends in batches:
            rows = []
            for text, a, b in zip(texts, starts, ends, strict=True):
                units = (text or "").encode("utf-8", "replace")
                units = units.split() if words else units
                a, b = ([], []) if a is None else (a.tolist(), b.tolist())
                kept = [units[x:y] for x, y in zip([0, *b], [*a, len(units)], strict=True)]
                rows.append((len(units), sum(b) - sum(a), len(a), b" ".join(w for k in kept for w in k) if words else b"".join(kept)))
            yield pd.DataFrame(rows, columns=["n_units", "n_removed", "n_spans", "kept"])

    return (docs.join(spans, "key", "left")
            .select("doc_id", cut("text", "starts", "ends").alias("cut")).select("doc_id", "cut.*"))
