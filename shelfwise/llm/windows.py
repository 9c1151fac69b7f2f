"""Remove passages that stand more than once in a corpus, found by hashes of all windows of words.

Every window of consecutive words gets a Rabin-Karp hash, computed from prefix sums; equal hashes are
counted over the whole corpus, and the windows seen more than once are merged into the longest
stretches to remove.  All copies of a passage go, the first as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shelfwise.llm import spans
from shelfwise.llm.common import Remembered, keyed, stored, word_code

WINDOW = 35
BLOCK_WORDS = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def window_hashes(codes: np.ndarray, window: int) -> np.ndarray:
    """Hash of each run of ``window`` codes: their polynomial in an odd base, modulo 2**64, then mixed."""
    n = len(codes)
    powers, inverse = (np.cumprod(np.append(np.uint64(1), np.full(n, b, np.uint64))) for b in (_BASE, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[:n]))
    mixed = (sums[window:] - sums[:n - window + 1]) * inverse[:n - window + 1]
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Spans of words (key, starts, ends) covered by windows that occur more than once in ``docs`` (key, text).

    Two windows count as equal if their 64-bit hashes are.  Each block of texts sends every hash only once,
    so a passage of very many documents is no heavier than another.  No two rows share a key.
    """
    groups = spans.groups_for(docs)
    shift = np.uint64(64 - (groups - 1).bit_length())

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, block, held = Remembered(word_code), [], 0

        def rows(block):
            sizes = np.array([len(c) for _, _, c in block])
            ends = np.cumsum(sizes)
            whole = np.ones(ends[-1], bool)  # windows that don't run into the next text
            for k in range(1, window):
                whole[ends - k] = False
            starts = np.flatnonzero(whole[:ends[-1] - window + 1])
            found = window_hashes(np.concatenate([c for _, _, c in block]), window)[starts]
            of = np.repeat(np.arange(len(block)), sizes)[starts]
            doc = np.array([k for k, _, _ in block], np.int64)[of]
            place = (starts - (ends - sizes)[of] + np.array([b for _, b, _ in block])[of]).astype(np.int32)
            order = np.argsort(found)
            first = np.append(True, found[order][1:] != found[order][:-1])
            counts = np.diff(np.append(np.flatnonzero(first), len(order)))
            again = np.zeros(len(found), bool)
            again[order] = np.repeat(counts > 1, counts)
            known = spans.places(doc[again], place[again], np.full(again.sum(), window), groups)
            place[again] = -1  # already known to be repeated: others only have to hear of the hash
            sent = np.sort(order[first])
            group = (found[sent] >> shift).astype(np.int32)
            sent = sent[np.argsort(group, kind="stable")]
            there, cut = np.unique(found[sent] >> shift, return_index=True)
            columns = {n: [spans.squeeze(x) for x in np.split(v[sent], cut[1:])] for n, v in (("hashes", found), ("docs", doc), ("starts", place))}
            yield pd.DataFrame({"part": there.astype(np.int32), **columns, "sizes": None})
            yield known.assign(hashes=None)

        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                words = (text or "").encode("utf-8", "replace").split()
                for base in range(0, len(words) - window + 1, BLOCK_WORDS):
                    part = words[base:base + BLOCK_WORDS + window - 1]
                    block.append((key, base, np.fromiter(map(codes.__getitem__, part), np.uint64, len(part))))
                    held += len(part)
                    if held >= BLOCK_WORDS:
                        yield from rows(block)
                        block, held = [], 0
        if block:
            yield from rows(block)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        new = rows["hashes"].notna()
        found, doc, place = (expand(rows[n][new]) for n, expand in (
            ("hashes", lambda x: spans.expand(list(x), np.uint64)), ("docs", lambda x: spans.expand(list(x), np.int64)),
            ("starts", lambda x: spans.expand(list(x), np.int32))))
        order = np.argsort(found)
        same = found[order][1:] == found[order][:-1]
        again = np.zeros(len(found), bool)
        again[order] = np.append(same, False) | np.append(False, same)
        again &= place >= 0
        return pd.concat([spans.places(doc[again], place[again], np.full(again.sum(), window), groups),
                          rows.loc[~new, ["part", "docs", "starts", "sizes"]]])

    sent = docs.select("key", "text").mapInPandas(hashes, f"{spans.PLACES}, hashes binary")
    return spans.united(sent.groupBy("part").applyInPandas(count, spans.PLACES))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text) without their repeated passages: n_units (words), n_removed, n_spans, kept.

    Words are runs of characters other than ASCII white space.  Null texts have none, and texts shorter
    than the window lose none.  Repeated rows are copies of each other, whatever their ids.
    """
    rows = keyed(docs.select("doc_id", "text")).select("key", "row.*")
    found = stored(docs.sparkSession, repeated(rows.select("key", "text"), window), "repeated")
    return spans.cut_out(rows, found, words=True)
