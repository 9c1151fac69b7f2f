"""Show what each filter of a cleaning run removes, in every order in which the filters can run.

Documents are counted by the set of filters that they fail.  The counts of one part of the corpus form
a decision diagram that tests one filter at each level.  Along the path on which every filter is
passed, the branches that leave it hold what each step removes.  Other orders come from the same
diagram by swapping neighbouring levels, so no document is looked at again.
"""

from __future__ import annotations

from itertools import count, permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")
# What is counted of the documents: all, the good and the toxic ones.
COUNTS = ("n", "good", "toxic")


class Diagram:
    """Documents by the filters that they fail, as a decision diagram with a count at each node.

    ``counts`` has a row for each set of failed filters, numbered by its bits (filter i fails at bit
    i), and a column for each thing counted.  Nodes over equal counts are one node.
    """

    def __init__(self, filters: str, counts: np.ndarray):
        self.order, self._new, self.count = list(filters), count(), {}
        seen: dict = {}
        nodes = [self._node(seen, tuple(row), np.asarray(row)) for row in counts]
        self.levels: list[dict[int, tuple[int, int]]] = []
        for i in reversed(range(len(filters))):
            # Rows differ in their highest bit between the two halves, so that the last filter is joined first.
            seen, half = {}, 2**i
            nodes = [self._node(seen, (a, b), self.count[a] + self.count[b]) for a, b in zip(nodes[:half], nodes[half:], strict=True)]
            self.levels.insert(0, {node: pair for pair, node in seen.items()})
        self.root = nodes[0]

    def _node(self, seen: dict, key: tuple, total: np.ndarray) -> int:
        if key not in seen:
            seen[key] = next(self._new)
            self.count[seen[key]] = total
        return seen[key]

    def swap(self, i: int) -> None:
        """Test filters ``i`` and ``i + 1`` in the other order; no other level changes."""
        below, seen = self.levels[i + 1], {}
        for node, (passed, failed) in self.levels[i].items():
            (pp, pf), (fp, ff) = below[passed], below[failed]
            self.levels[i][node] = tuple(self._node(seen, pair, self.count[pair[0]] + self.count[pair[1]])
                                         for pair in ((pp, fp), (pf, ff)))
        self.levels[i + 1] = {node: pair for pair, node in seen.items()}
        for node in below:
            self.count.pop(node)
        self.order[i:i + 2] = self.order[i + 1], self.order[i]

    def reorder(self, order: tuple[str, ...]) -> None:
        """Bring the filters into ``order``."""
        for to, name in enumerate(order):
            for i in reversed(range(to, self.order.index(name))):
                self.swap(i)

    def steps(self) -> list[tuple[str, np.ndarray, np.ndarray]]:
        """(filter, counts kept after it, counts removed by it) along the path on which all filters are passed."""
        found, node = [], self.root
        for name, level in zip(self.order, self.levels, strict=True):
            node, failed = level[node]
            found.append((name, self.count[node], self.count[failed]))
        return found


def all_orders(filters: str, counts: np.ndarray) -> pd.DataFrame:
    """Each step of each order of ``filters``, as the columns of ``STEPS`` after the part."""
    failed = np.arange(2**len(filters))
    total = {f: int(counts[failed >> i & 1 == 1, 0].sum()) for i, f in enumerate(filters)}
    alone = {f: int(counts[1 << i, 0]) for i, f in enumerate(filters)}
    diagram, rows = Diagram(filters, counts), []
    for order in permutations(sorted(filters)):
        diagram.reorder(order)
        rows += [("".join(order), step, name, int(kept[0]), int(out[0]), total[name] - int(out[0]), alone[name], int(out[1]), int(out[2]))
                 for step, (name, kept, out) in enumerate(diagram.steps(), 1)]
    steps = pd.DataFrame(rows, columns=["filter_order", "step", "name", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    return steps.assign(shapley=steps.groupby("name")["removed"].transform("sum")).drop(columns="name")


def interactions(docs: DataFrame, filters: str) -> DataFrame:
    """What each step removes, for every order of ``filters`` (one letter each) and every ``part`` of ``docs``.

    ``docs`` has ``part`` (null counts as the empty text), ``fails`` (the bits of the filters that a row
    fails, in the order of ``filters``), ``good`` and ``toxic`` (booleans, null is false).  Besides what
    is ``kept`` and ``removed``: ``redundant`` fail the step's filter but went before, ``unique_fails``
    fail no other filter, ``shapley`` is what the filter removes summed over all orders.  Parts without
    rows don't appear.  The work per part grows with the factorial of the number of filters.
    """
    flags = {c: F.count_if(F.coalesce(c, F.lit(False))) for c in COUNTS[1:]}
    counted = (docs.groupBy(F.coalesce("part", F.lit("")).alias("part"), "fails")
               .agg(F.count("*").alias("n"), *[n.alias(c) for c, n in flags.items()]))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2**len(filters), len(COUNTS)), np.int64)
        counts[rows["fails"]] = rows[list(COUNTS)]
        return all_orders(filters, counts).assign(part=rows["part"].iloc[0])

    # A part has at most one row for each set of failed filters.
    return counted.groupBy("part").applyInPandas(audit, STEPS)


def text_failures(text: Column) -> dict[str, Column]:
    """Common filters on one text, true where it fails; null is the empty text.

    A: under 100 words; B: under 80% of its words are different; C: over a tenth of its characters are
    capitals A to Z; D: it holds one of ``#$%&*|``.  Words are runs of characters other than ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    n = F.size(words)
    return {
        "A": n < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * n,
        "C": 100 * (F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) of ``docs`` (doc_id, text, lang) by the filters A to D and, as E, being a later copy.

    A later copy has the same text as a row with a smaller id.  Rows without an id are no copies and
    have none; rows that share an id are no copies of each other.
    """
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values())), F.lit(0))
    narrow = docs.select("doc_id", F.col("lang").alias("part"), bits.alias("fails"),
                         F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    narrow = stored(docs.sparkSession, narrow, "failures")
    # Joined by text and id, so that a text with very many copies is spread over all tasks.
    first = narrow.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (narrow.join(first, ["digest", "doc_id"], "left")
            .select("doc_id", "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails")))
