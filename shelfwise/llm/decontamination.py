"""Find test items inside documents, allowing for a few changed characters.

If an item occurs with at most k errors and is cut into k + 1 pieces, one piece occurs unchanged.  So
all pieces of all items are looked up in one pass over a text, and only around hits is the whole item
compared, by a bit-parallel edit distance.  Case and white space are ignored on both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

#: Errors allowed for each character of an item.
ERROR_RATE = 0.05
#: Characters of test items that are looked up in one pass, to bound what each task holds.
PASS_CHARS = 4_000_000
FOUND = "array<struct<item_id: bigint, errors: int>>"


def plain(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def errors_in(item: str, text: str, most: int) -> int | None:
    """Least edit distance between ``item`` and any part of ``text``, or None above ``most``.

    The differences down a column of the distance table are kept as the bits of two numbers.
    """
    if item in text:
        return 0
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, here, least = full, 0, len(item), len(item)
    for c in text:
        same = places.get(c, 0)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        more, fewer = (down | ~(level | up)) & full, up & level
        here += bool(more & top) - bool(fewer & top)
        least = min(least, here)
        more, fewer = more << 1 & full, fewer << 1 & full
        up, down = (fewer | ~(vertical | more)) & full, more & vertical
    return least if least <= most else None


class Finder:
    """Looks for ``items`` (id, text) in texts; items without visible characters are never found."""

    def __init__(self, items: list[tuple[int, str]], rate: float = ERROR_RATE):
        import ahocorasick

        self._ids: dict[str, list[int]] = {}
        for item_id, text in items:
            if item := plain(text):
                self._ids.setdefault(item, []).append(item_id)
        pieces: dict[str, list[tuple[str, int, int]]] = {}
        for item in self._ids:
            most = int(len(item) * rate)
            cuts = [len(item) * i // (most + 1) for i in range(most + 2)]
            for a, b in pairwise(cuts):
                pieces.setdefault(item[a:b], []).append((item, a, most))
        self._pieces = ahocorasick.Automaton()
        for piece, of in pieces.items():
            self._pieces.add_word(piece, (len(piece), of))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, errors) for each item that occurs in ``text``, with the errors of its best place."""
        text, found, seen = plain(text), {}, set()
        if not self._ids or not text:
            return []
        for end, (length, of) in self._pieces.iter(text):
            for item, offset, most in of:
                start = end + 1 - length - offset
                if found.get(item) == 0 or (item, start) in seen:
                    continue
                seen.add((item, start))
                errors = errors_in(item, text[max(0, start - most):start + len(item) + most], most)
                if errors is not None:
                    found[item] = min(errors, found.get(item, errors))
        return sorted((i, errors) for item, errors in found.items() for i in self._ids[item])


def item_passes(spark: SparkSession, text: Column, items: DataFrame, rate: float = ERROR_RATE, pass_chars: int = PASS_CHARS) -> list[Column]:
    """Arrays of (item_id, errors) for the ``items`` (item_id, text) that occur in each whole text, one array for each pass.

    A pass looks for items of about ``pass_chars`` characters.  Evaluate each in tasks of its own, so that no task holds the
    items of two.  Null and empty texts hold no items; an item without an id or text is left out; items with
    the same text are all reported.  There is always one pass, even without items.
    """
    def look_up(part: list[tuple[int, str]]) -> Column:
        shared = spark.sparkContext.broadcast(part)

        @F.pandas_udf(FOUND)
        def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = Finder(shared.value, rate)
            for texts in batches:
                yield pd.Series([[{"item_id": i, "errors": e} for i, e in finder.find(t)] for t in texts], dtype=object)

        # The result never varies, but Spark would search texts again for each filter on it that it moves down.
        return found.asNondeterministic()(text)

    passes, part, held = [], [], 0
    for row in items.where("item_id is not null and text is not null").select("item_id", "text").distinct().toLocalIterator():
        part.append((row.item_id, row.text))
        held += len(row.text)
        if held >= pass_chars:
            passes, part, held = [*passes, look_up(part)], [], 0
    return [*passes, look_up(part)] if part or not passes else passes


def leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, pass_chars: int = PASS_CHARS) -> DataFrame:
    """(doc_id, item_id, errors) for each of the ``items`` (item_id, text) in each of ``docs`` (doc_id, text).

    Repeated documents are all reported.
    """
    found = [docs.select("doc_id", found.alias("found")).select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.item_id", "f.errors")
             for found in item_passes(docs.sparkSession, F.col("text"), items, rate, pass_chars)]
    return reduce(DataFrame.unionAll, found)


def without_leaks(docs: DataFrame, items: DataFrame, rate: float = ERROR_RATE, pass_chars: int = PASS_CHARS) -> DataFrame:
    """The ``docs`` (text and any other columns) that hold none of the ``items``; null and empty texts stay."""
    for i, found in enumerate(item_passes(docs.sparkSession, F.col("text"), items, rate, pass_chars)):
        docs = (stored(docs.sparkSession, docs, "clean") if i else docs).where(F.size(found) == 0)
    return docs
