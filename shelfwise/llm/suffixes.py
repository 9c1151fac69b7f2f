"""Remove later copies of long strings, found by the order of suffixes; the first copy stays.

In the sorted order of all suffixes of a corpus, the longest earlier match of a place starts at the
nearest suffix before or after it that belongs to an earlier document.  These lengths are the
longest-previous-factor array; places where it reaches the given length are removed.  Only that much
matters, so suffixes are compared up to that length, and equal ones stand in the order of their documents.

A corpus is too large to sort at once.  Each place is sent to the group that the least hash of any
short string in its stretch names; equal stretches name the same group.  Neighbouring places mostly
name the same one, so they travel as one piece of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import spans
from shelfwise.llm.common import keyed, stored

LENGTH = 50
#: Bytes of the short strings whose least hash names the group.
SEED = 16
BLOCK_BYTES = 1 << 21
#: Characters of text whose pieces one group gets: pieces that travel together compress better.
GROUP_CHARS = 1 << 23
#: Places that are compared at once.
SLICE = 1 << 18
_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, the position of the nearest smaller one before it, or -1.

    All values between a place and the one that it points to are no smaller, so pointers can jump along pointers.
    """
    values, to = np.append(np.iinfo(np.int64).min, values), np.arange(-1, len(values))
    to[0] = 0
    while len(open_ := np.flatnonzero(values[to] >= values)[1:]):
        to[open_] = to[to[open_]]
    return to[1:] - 1


def previous_factors(data: np.ndarray, starts: np.ndarray, docs: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """How many bytes from each start, up to ``length``, also begin at one of the starts of a smaller document.

    In the order of suffixes, the longest earlier match of a place is the nearest suffix of a smaller
    document before or after it.
    """
    if not len(starts):
        return np.zeros(0, np.int64)
    texts = words_at(data, starts, length)
    # Equal strings mostly come one after the other, so only the first of each run is sorted by its text.
    new = np.append(True, changes(texts))
    distinct = [x[new] for x in texts]
    order = np.lexsort(distinct[::-1])
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.append(False, changes([x[order] for x in distinct])))
    rank = rank[np.cumsum(new) - 1]
    order = by_two(rank, docs)
    rank, docs = rank[order], docs[order]
    nearest = previous_smaller(docs), len(docs) - 1 - previous_smaller(docs[::-1])[::-1]
    longest = np.zeros(len(starts), np.int64)
    for near in nearest:
        longest[(near >= 0) & (near < len(docs)) & (rank[near % len(docs)] == rank)] = length
    for near in nearest:
        there = np.flatnonzero((longest < length) & (near >= 0) & (near < len(docs)))
        longest[there] = np.maximum(longest[there], common_bytes(texts, order[there], order[near[there]], length))
    found = np.empty_like(longest)
    found[order] = longest
    return found


def by_two(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The order by two numbers, of which the first are not negative; one sort is enough where both fit into 63 bits."""
    least, most = int(second.min()), int(second.max())
    bits = (most - least).bit_length()
    if int(first.max()).bit_length() + bits > 63:
        return np.lexsort((second, first))
    return np.argsort((first << bits) + (second - least))


def words_at(data: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """The ``length`` bytes from each start as numbers of 8 bytes that sort as they do; the last one may overlap the one before."""
    if length < 8:
        data = np.append(data, np.zeros(8, np.uint8))
    every = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    words = [every[starts + at].astype(np.uint64) for at in word_offsets(length)]
    return words if length >= 8 else [words[0] >> np.uint64(64 - 8 * length)]


def word_offsets(length: int) -> list[int]:
    return [min(at, max(length - 8, 0)) for at in range(0, length, 8)]


def changes(texts: list[np.ndarray]) -> np.ndarray:
    """Whether each text but the first differs from the one before it."""
    return np.logical_or.reduce([x[1:] != x[:-1] for x in texts])


def common_bytes(texts: list[np.ndarray], a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many first bytes the texts numbered ``a`` and ``b`` share; no two are equal."""
    common, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for x, at in zip(texts, word_offsets(length), strict=True):
        differ = x[a[left]] ^ x[b[left]]
        here = np.flatnonzero(differ)
        unlike = differ[here].astype(">u8").view(np.uint8).reshape(-1, 8) != 0
        common[left[here]] = at + unlike.argmax(axis=1) - max(8 - length, 0)
        left = left[differ == 0]
    return common


@lru_cache(maxsize=8)
def powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, modulo 2**64."""
    return np.cumprod(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


def rolling(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """64-bit hashes of the strings of ``sizes`` bytes at ``starts``."""
    size = 1 << len(data).bit_length()
    powers, inverse = (powers_of(b, size)[:len(data) + 1] for b in (int(_A), pow(int(_A), -1, 2**64)))
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _B * powers[:-1]))
    mixed = (sums[starts + sizes] - sums[starts]) * inverse[starts]
    return (mixed ^ mixed >> np.uint64(32)) * _C


def least_seeds(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each place, the least hash of the short strings within the ``length`` bytes from there."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] << np.uint64(8 * step) | x[step:]
    x = x[:-8] * _A ^ (x[8:] + _B) * _C
    x = (x ^ x >> np.uint64(31)) * _B
    width, reached = length - SEED + 1, 1
    while reached < width:
        step = min(reached, width - reached)
        x, reached = np.minimum(x[:-step], x[step:]), reached + step
    return x


def stretches(places: np.ndarray, texts: np.ndarray, length: int, seeds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where ascending ``places`` stop following each other in one text with one seed: first of each stretch, bytes it covers."""
    new = (places[1:] != places[:-1] + 1) | (texts[1:] != texts[:-1])
    if seeds is not None:
        new |= seeds[1:] != seeds[:-1]
    first = np.flatnonzero(np.append(True, new)[:len(places)])
    return first, np.diff(np.append(first, len(places))) + length - 1


def maybe_repeated(hashes: np.ndarray, bits: int = 23) -> np.ndarray:
    """Places of hashes whose first bits another one has too: all repeated ones, and few of the others."""
    slots = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    return np.flatnonzero(np.bincount(slots, minlength=1 << bits)[slots] > 1)


def in_earlier(data: np.ndarray, places: np.ndarray, docs: np.ndarray, hashes: np.ndarray, length: int) -> np.ndarray:
    """Ascending numbers of the ``places`` whose next ``length`` bytes also start at a place of a smaller document.

    Most places match nothing: their ``hashes`` rule those out before any text is sorted.
    """
    order = maybe_repeated(hashes)
    order = order[np.argsort(hashes[order])]
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])[:len(order)])
    sizes = np.diff(np.append(first, len(order)))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
    # Equal strings have equal hashes, so each slice of hashes can be sorted alone.
    found = [x[previous_factors(data, places[x], docs[x], length) >= length]
             for x in (order[a:b] for _, a, b in slices(np.cumsum(sizes) - sizes, len(order)))]
    return np.sort(np.concatenate([np.empty(0, np.int64), *found]))


def matches(data: np.ndarray, doc: np.ndarray, start: np.ndarray, at: np.ndarray, size: np.ndarray,
            length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Piece, start and size of each stretch of the pieces ``data[at:at + size]`` that an earlier document has."""
    n = size - length + 1
    of = np.repeat(np.arange(len(doc)), n)
    place = np.arange(len(of)) + np.repeat(at - (np.cumsum(n) - n), n)
    hashes = np.concatenate([rolling(data[at[x[0]]:at[x[-1]] + size[x[-1]]], place[a:b] - at[x[0]], length)
                             for x, a, b in slices(np.cumsum(n) - n, len(of))])
    covered = in_earlier(data, place, doc[of], hashes, length)
    begin, sizes = stretches(place[covered], of[covered], length)
    begin = covered[begin]
    return of[begin], start[of[begin]] + place[begin] - at[of[begin]], sizes


def slices(starts: np.ndarray, end: int) -> list[tuple[np.ndarray, int, int]]:
    """Cut groups that begin at ``starts`` into slices of about ``SLICE`` members: the groups, first member, end."""
    cuts = np.flatnonzero(np.diff(starts // SLICE)) + 1
    groups = [x for x in np.split(np.arange(len(starts)), cuts) if len(x)]
    return [(x, int(starts[x[0]]), int(starts[x[-1] + 1]) if x[-1] + 1 < len(starts) else end) for x in groups]


def later_copies(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Spans of bytes (key, starts, ends) covered by strings of ``length`` bytes that also start in an earlier document.

    ``docs`` has key, place (where the document stands among all; equal places are not earlier) and text.  What a block of texts has more than once is sent for its first document only,
    so a passage of very many documents is no heavier than another.
    """
    groups = spans.groups_for(docs, GROUP_CHARS)
    shift = np.uint64(64 - (groups - 1).bit_length())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        block, held = [], 0

        def rows(block):
            data = b"".join(t for *_, t in block)
            text, ends = np.frombuffer(data, np.uint8), np.cumsum([len(t) for *_, t in block])
            whole = np.ones(len(text), bool)  # strings that don't run into the next text
            for k in range(1, length):
                whole[ends - k] = False
            places = np.flatnonzero(whole[:len(text) - length + 1])
            of = np.searchsorted(ends, places, side="right")
            keys, docs = (np.array([b[i] for b in block], np.int64) for i in (0, 1))
            offsets = np.array([b[2] for b in block]) - np.append(0, ends[:-1])
            later = np.zeros(len(places), bool)
            later[in_earlier(text, places, docs[of], rolling(text, places, length), length)] = True
            first, sizes = stretches(places[later], of[later], length)
            at, by = places[later][first], of[later][first]
            yield spans.places(keys[by], at + offsets[by], sizes, groups).assign(ranks=None, seeds=None, texts=None)
            places, of = places[~later], of[~later]
            seed = least_seeds(text, length)[places]
            first, size = stretches(places, of, length, seed)
            at, by, seed = places[first], of[first], seed[first] * _C
            start, sent = at + offsets[by], np.arange(len(at))
            sent = sent[np.argsort((seed[sent] >> shift).astype(np.int32), kind="stable")]
            there, first = np.unique(seed[sent] >> shift, return_index=True)
            # With the group's own bits, three more bytes of the seed tell the few seeds of a group apart.
            rest = ((seed << np.uint64(64 - int(shift))) >> np.uint64(40)).astype(np.uint32)
            columns = {n: [spans.squeeze(x) for x in np.split(v[sent], first[1:])] for n, v in (
                ("docs", keys[by]), ("starts", start.astype(np.int32)), ("sizes", size.astype(np.int32)), ("ranks", docs[by]), ("seeds", rest))}
            texts = [zstandard.compress(b"".join([data[a:a + s] for a, s in zip(at[x].tolist(), size[x].tolist(), strict=True)]), 3)
                     for x in np.split(sent, first[1:])]
            yield pd.DataFrame({"part": there.astype(np.int32), **columns, "texts": texts})

        for batch in batches:
            for key, place, text in zip(batch["key"], batch["place"], batch["text"], strict=True):
                text = (text or "").encode("utf-8", "replace")
                for offset in range(0, len(text) - length + 1, BLOCK_BYTES):
                    block.append((key, place, offset, text[offset:offset + BLOCK_BYTES + length - 1]))
                    held += len(block[-1][3])
                    if held >= BLOCK_BYTES:
                        yield from rows(block)
                        block, held = [], 0
        if block:
            yield from rows(block)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        import zstandard

        new = rows["texts"].notna()
        known = rows.loc[~new, ["part", "docs", "starts", "sizes"]]
        if not new.any():
            return known
        key, start, size, doc, seed = (spans.expand(list(rows[n][new]), k) for n, k in (
            ("docs", np.int64), ("starts", np.int32), ("sizes", np.int32), ("ranks", np.int64), ("seeds", np.uint32)))
        data = np.frombuffer(b"".join(zstandard.decompress(x) for x in rows["texts"][new]), np.uint8)
        size = size.astype(np.int64)
        at = np.cumsum(size) - size
        # Only pieces whose seed another document has too can hold a match.
        order = np.lexsort((doc, seed))
        first = np.append(True, seed[order][1:] != seed[order][:-1])
        last = np.append(np.flatnonzero(first)[1:], len(order)) - 1
        shared = np.sort(order[(doc[order][first] != doc[order][last])[np.cumsum(first) - 1]])
        if not len(shared):
            return known
        piece, starts, sizes = matches(data, *(x[shared] for x in (doc, start, at, size)), length)
        return pd.concat([spans.places(key[shared][piece], starts, sizes, groups), known])

    sent = docs.select("key", "place", "text").mapInPandas(cut, f"{spans.PLACES}, ranks binary, seeds binary, texts binary")
    return spans.united(sent.groupBy("part").applyInPandas(compare, spans.PLACES))


def first_copies(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) without what an earlier document has: n_units (bytes), n_removed, n_spans, kept.

    Texts are taken as UTF-8; null ones are empty, and texts shorter than ``length`` bytes lose nothing.
    Null ids count as the last.  Rows that share an id, or have none, stand at one place and lose nothing to each other.
    """
    rows = keyed(docs.select("doc_id", "text")).select("key", "row.*")
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("place")
    found = stored(docs.sparkSession, later_copies(rows.select("key", place, "text"), length), "copies")
    return spans.cut_out(rows, found, words=False)
