"""Join of similar texts: all pairs whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Each set is given sampled tokens: the shingle that comes first under one of several random orders.  Two
sets share such a token as often as they are similar.  A run sends every set down the path that its
tokens name; nodes with many sets are split again by further tokens, and the sets that meet in a small
node, or in one too alike to be split, are compared exactly.  Each node draws its own two tokens, and a
pair has to share only one of them, so splits part few pairs, and other ones in each run.  Runs are
repeated until a pair at the threshold is found with the target recall, however often its nodes are split.

Where sets meet, their sampled tokens are compared first, which are far smaller.  Whole sets are only
made of texts that share enough of these with another, and sent where those two meet first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import Remembered, connected_components, shingles, stored, word_code
from shelfwise.operators.joins import likely_among

THRESHOLD = 0.8
RECALL = 0.9999
#: Sampled tokens of a set, and how often a node may be split.  A split at least halves a node, so only nodes of
#: over ``NODE * 2**SPLITS`` sets can reach the end; what is left then is compared as it is.
TOKENS, SPLITS = 96, 16
#: Sets that a node may hold without being split, and that are compared as one block.
NODE, BLOCK = 200, 1000


def least_shared(threshold: float, recall: float) -> int:
    """Sampled tokens that a pair at the threshold shares at least, but for half of what ``recall`` lets slip."""
    lost = 0.0
    for shared in range(TOKENS + 1):
        lost += chance_to_share(shared, threshold)
        if lost > (1 - recall) / 2:
            return shared
    return TOKENS


def chance_to_share(shared: int, similarity: float) -> float:
    return math.comb(TOKENS, shared) * similarity**shared * (1 - similarity)**(TOKENS - shared)


def runs_needed(threshold: float, recall: float) -> int:
    """Runs in which a pair at the threshold meets at least once with the chance ``recall``, even if all its nodes are split.

    All runs draw from the same tokens, so the chance is averaged over how many of them the pair shares.
    """
    cases, least = [], least_shared(threshold, recall)
    for shared in range(TOKENS + 1):
        meets = float(shared >= least)
        for used in range(SPLITS, 0, -1):
            meets = 1 - (1 - max(shared - used, 0) / (TOKENS - used) * meets) ** 2
        cases.append((chance_to_share(shared, threshold), 1 - shared / TOKENS * meets))
    for runs in range(1, TOKENS - 2 * SPLITS):
        if sum(chance * missed**runs for chance, missed in cases) <= 1 - recall:
            return runs
    raise ValueError(f"{TOKENS} tokens are too few to find pairs at {threshold} with a recall of {recall}")


def sampled_tokens(hashes: np.ndarray, n: int) -> np.ndarray:
    """The last 32 bits of the set's least hash under each of ``n`` orders."""
    seeds = (np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]
    least = np.full(n, 2**64 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):  # a slice at a time, so that long texts need no more memory
        mixed = (hashes[at:at + 4096] ^ seeds) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
        np.minimum(least, mixed.min(axis=1), out=least)
    return least.astype(np.uint32)


def text_sets(docs: DataFrame) -> DataFrame:
    """(key, digest, tokens) for ``docs`` (key, text); texts with equal sets share a digest, those without words have none."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        codes = Remembered(word_code)
        for batch in batches:
            found = [shingles(t, codes) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "digest": [xxh3_128_digest(x.tobytes()) if len(x) else None for x in found],
                                "tokens": [sampled_tokens(x, TOKENS).view(np.int32) if len(x) else None for x in found]})

    return docs.select("key", "text").mapInPandas(sets, "key long, digest binary, tokens array<int>")


def meeting_places(spark: SparkSession, sets: DataFrame, runs: int) -> DataFrame:
    """(rep, path, n) for every node in which ``sets`` (rep, tokens) have to be compared; n sets meet there."""
    def counted(nodes: DataFrame) -> DataFrame:
        return stored(spark, nodes.join(nodes.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"), "path"), "nodes")

    paths = F.array(*[F.struct(F.xxhash64(F.lit(r), F.col("tokens")[r]).alias("path"), F.array(F.lit(r)).alias("used")) for r in range(runs)])
    nodes, places = counted(sets.select("rep", F.inline(paths))), []
    for depth in range(SPLITS + 1):
        places.append(nodes.where(f"n <= {NODE}").select("rep", "path", "n"))
        large = nodes.where(f"n > {NODE}")
        if large.isEmpty():
            break
        if depth == SPLITS:
            places.append(large.select("rep", "path", "n"))
            break
        # The path draws two tokens that no node above has used.
        left = TOKENS - 1 - depth
        one = F.pmod(F.xxhash64("path", F.lit(1)), F.lit(left))
        two = F.pmod(one + 1 + F.pmod(F.xxhash64("path", F.lit(2)), F.lit(left - 1)), F.lit(left))
        free = F.array_except(F.sequence(F.lit(0), F.lit(TOKENS - 1)), "used")
        drawn = (large.select("rep", "path", "n", "used", F.transform(F.array(one, two), lambda x: free[x.cast("int")]).alias("drawn"))
                 .join(sets.select("rep", "tokens"), "rep")
                 .select("rep", "path", "n", F.transform("drawn", lambda x: F.struct(
                     F.xxhash64("path", x, F.col("tokens")[x]).alias("path"), F.concat("used", F.array(x)).alias("used"))).alias("below")))
        # A node that keeps over half of its sets together is too alike to be split: it is compared as it is.
        kept = [drawn.groupBy("path", "n", F.col("below")[i]["path"]).agg(F.count("*").alias("kept")) for i in (0, 1)]
        alike = kept[0].unionByName(kept[1].toDF(*kept[0].columns)).where("2 * kept > n").select("path").distinct()
        places.append(large.join(alike, "path", "left_semi").select("rep", "path", "n"))
        nodes = counted(drawn.join(alike, "path", "left_anti").select("rep", F.inline("below")))
    every = places[0]
    for more in places[1:]:
        every = every.unionByName(more)
    return every


class Marks:
    """For each of several lists of numbers, how many a given one of them has in common with each."""

    def __init__(self, lists: list[np.ndarray]):
        self._sizes = np.array([len(x) for x in lists])
        self._of = np.repeat(np.arange(len(lists)), self._sizes)
        values, self._codes = np.unique(np.concatenate(lists), return_inverse=True)
        self._ends, self._marked = np.cumsum(self._sizes), np.zeros(len(values), bool)

    def common(self, i: int) -> np.ndarray:
        own = self._codes[self._ends[i] - self._sizes[i]:self._ends[i]]
        self._marked[own] = True
        counts = np.bincount(self._of[self._marked[self._codes]], minlength=len(self._sizes))
        self._marked[own] = False
        return counts


def likely(path: int, rows: pd.DataFrame, least: int) -> pd.DataFrame | None:
    """Those sets that meet another at ``path``, and at no smaller one, with which they share ``least`` sampled tokens."""
    rows = rows.drop_duplicates("rep")
    if len(rows) < 2:
        return None
    tokens, side, near, met = np.stack(rows["tokens"]), rows["side"].to_numpy(), np.zeros(len(rows), bool), None
    for i in range(len(rows) - 1):
        same = np.count_nonzero(tokens[i + 1:] == tokens[i], axis=1) >= least
        same &= (side[i + 1:] != side[i]) | (side[i + 1:] < 0)
        if same.any():
            met = met or Marks([x[x < path] for x in (np.asarray(x, np.int64) for x in rows["paths"])])
            same &= met.common(i)[i + 1:] == 0
            near[i] |= same.any()
            near[i + 1:] |= same
    return rows[near].drop(columns="tokens") if near.any() else None


def by_task(batches: Iterator[pd.DataFrame], look: Callable[[int, pd.DataFrame], pd.DataFrame | None]) -> Iterator[pd.DataFrame]:
    """What ``look`` finds in the rows of each (path, a, b), which stand together."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        task = batch[["path", "a", "b"]].to_numpy()
        starts = np.append(0, np.flatnonzero((task[1:] != task[:-1]).any(axis=1)) + 1)
        found = [look(task[a][0], batch.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
        rest = batch.iloc[starts[-1]:]
        if found := [x for x in found if x is not None]:
            yield pd.concat(found)
    if rest is not None and len(rest) and (found := look(rest["path"].iloc[0], rest)) is not None:
        yield found


def compare(path: int, rows: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links of the sets that meet at ``path``: rep, number of linked documents, least rep linked directly or not.

    A pair that also meets at a smaller path is left to that one, so it is counted once.  ``side`` tells
    which of two blocks a set is from: only pairs across are compared, or all where it is null.
    """
    rows = rows.drop_duplicates("rep").sort_values("rep")
    if len(rows) < 2:
        return None
    sets, rep, copies, side = [np.frombuffer(x, np.uint64) for x in rows["hashes"]], *(rows[n].to_numpy() for n in ("rep", "copies", "side"))
    sizes = np.array([len(x) for x in sets])
    before = [np.asarray(x, np.int64) for x in rows["paths"]]
    shared, met = Marks(sets), Marks([x[x < path] for x in before])
    links, group = np.zeros(len(rep), np.int64), np.arange(len(rep))
    for i in range(len(rep) - 1):
        common = shared.common(i)
        near = common >= threshold * (sizes + sizes[i] - common) - 1e-9
        near[:i + 1] = False
        near &= (side != side[i]) | (side < 0)
        if near.any():
            near &= met.common(i) == 0
            links[i] += copies[near].sum()
            links[near] += copies[i]
            joined = np.unique(np.append(group[near], group[i]))
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    found = links > 0
    return pd.DataFrame({"rep": rep[found], "links": links[found], "least": rep[group[found]]}) if found.any() else None


def together(rows: DataFrame) -> DataFrame:
    """Rows of one task (path, a, b) side by side."""
    return rows.repartition("path", "a", "b").sortWithinPartitions("path", "a", "b")


def similar(spark: SparkSession, docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """(key, class_key, n_links) for every row of ``docs`` (key, text); no key is null.

    ``n_links`` counts the other rows whose text is similar, copies included; ``class_key`` is the least
    key that is linked to the row, directly or through others.  Texts without words have no links.
    Texts with equal sets are compared once for all.
    """
    runs = runs_needed(threshold, recall)
    texts = stored(spark, text_sets(docs), "sets")
    sets = stored(spark, texts.where("digest is not null").groupBy("digest").agg(
        F.min("key").alias("rep"), F.count("*").alias("copies"), F.first("tokens").alias("tokens")), "distinct")
    places = meeting_places(spark, sets.select("rep", "tokens"), runs)
    # A node of more than BLOCK sets is compared block by block: each set goes to every pair of blocks that has its own.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    tasks = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: F.struct(
        F.col("path").alias("path"), F.least(own, b).alias("a"), F.greatest(own, b).alias("b"), F.when(own == b, -1).otherwise(own).alias("side")))
    meeting = (places.select("rep", "path", tasks.alias("tasks")).groupBy("rep")
               .agg(F.collect_set("path").alias("paths"), F.flatten(F.collect_list("tasks")).alias("tasks"))
               .join(sets.select("rep", "tokens"), "rep").select("rep", "paths", "tokens", F.inline("tasks")))
    least, task = least_shared(threshold, recall), "path long, a int, b int, side int"
    near = stored(spark, together(meeting).mapInPandas(lambda batches: by_task(batches, lambda path, rows: likely(path, rows, least)),
                                                       f"rep long, paths array<long>, {task}"), "near")
    wanted = (near.groupBy("rep").agg(F.first("paths").alias("paths"), F.collect_list(F.struct("path", "a", "b", "side")).alias("tasks"))
              .join(sets.select("rep", "copies", "digest"), "rep"))

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh3_128_digest

        codes = Remembered(word_code)
        for batch in batches:
            found = [shingles(t, codes).tobytes() for t in batch.pop("text")]
            right = [xxh3_128_digest(x) == d for x, d in zip(found, batch.pop("digest"), strict=True)]  # ids may repeat
            yield batch.assign(hashes=found)[right]

    met = (likely_among(docs.select(F.col("key").alias("rep"), "text"), near, "rep").join(wanted, "rep")
           .mapInPandas(hashes, "rep long, paths array<long>, tasks array<struct<path: long, a: int, b: int, side: int>>, copies long, hashes binary")
           .select("rep", "paths", "copies", "hashes", F.inline("tasks")))
    links = stored(spark, together(met).mapInPandas(lambda batches: by_task(batches, lambda path, rows: compare(path, rows, threshold)),
                                                    "rep long, links long, least long"), "similar")
    classes = connected_components(spark, links.select(F.col("rep").alias("a"), F.col("least").alias("b")))
    per_set = (sets.select("digest", "rep", "copies").join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
               .join(classes.withColumnRenamed("node", "rep"), "rep", "left")
               .select("digest", F.coalesce("component", "rep").alias("class_key"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (texts.select("key", "digest").join(per_set, "digest", "left")
            .select("key", F.coalesce("class_key", "key").alias("class_key"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
