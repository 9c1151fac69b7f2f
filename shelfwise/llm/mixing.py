"""Mix documents of several sources so that each source gives a wanted amount of text.

Documents get a hash-random key.  Within a source they are taken in the order of their keys until
the source's target is met exactly; a target above the source's size takes all of it once or more
and only the rest in that order.  A source's choice is thus no list of documents but one cut in the
order of keys, which every document can be compared with.  All work is done by built-in operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Key ranges in which prefix sums are taken side by side, so that no source is summed by one task.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources by code point, null last, get the ``weights`` in turn and split ``share`` of all sizes by
    them.  No target is above ``most`` times the source's size; what is cut off goes to the others
    by weight, until none is above.  A sum of zero gives targets of zero.
    """
    every = W.partitionBy(F.lit(0))
    rank = F.row_number().over(every.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    # Order the sources by the level (limit per weight) at which each is full.  If all before a source
    # are full, it and those after it share the rest at some level; the final level is the highest of
    # those at which that source isn't full itself.
    full = every.orderBy("fills_at", "rank")
    before, after = full.rowsBetween(W.unboundedPreceding, -1), full.rowsBetween(0, W.unboundedFollowing)
    level = ((F.lit(share) * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sizes.select("source", "source_size", rank.alias("rank"), weight.alias("weight"),
                         (F.col("source_size") * most).alias("limit"))
            .withColumn("fills_at", F.col("limit") / F.col("weight")).withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(every))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def mixing_key(seed: int = 0) -> Column:
    """The hash-random place of a document in its source's order; equal ids and sizes share a place."""
    return F.xxhash64(F.lit(seed), "doc_id", "size")


def source_cuts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Where the order of keys is cut: per source ``rounds``, ``cut_key`` and ``cut_share``.

    Every document is taken ``rounds`` times, those with a key below ``cut_key`` once more, and of
    those at it the share ``cut_share``.  ``docs`` has doc_id, source and size.
    """
    ranged = (docs.where("size > 0").select("source", "size", mixing_key(seed).alias("key"))
              .groupBy("source", "key").agg(F.sum("size").alias("size"))
              .withColumn("range", F.shiftright("key", 64 - RANGES.bit_length() + 1)))
    by_range = W.partitionBy("source").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
              .withColumn("range_start", F.coalesce(F.sum("range_size").over(by_range), F.lit(0)))
              .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("rounds", F.floor(F.floor("target") / F.col("source_size")))
              .withColumn("rest", F.floor("target") - F.col("rounds") * F.col("source_size"))
              # Only the range in which the rest runs out has to be looked at key by key.
              .where("rest >= range_start and rest < range_start + range_size")
              .select("of", F.col("range").alias("cut_range"), "range_start", "rounds", "rest"))
    in_range = W.partitionBy("of", "range").orderBy("key").rowsBetween(W.unboundedPreceding, -1)
    return (ranged.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("cut_range")))
            .withColumn("start", F.col("range_start") + F.coalesce(F.sum("size").over(in_range), F.lit(0)))
            .where("rest >= start and rest < start + size")
            .select("of", "rounds", F.col("key").alias("cut_key"), ((F.col("rest") - F.col("start")) / F.col("size")).alias("cut_share")))


def mixing_plan(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """One row per source: its size, its target and where its order of keys is cut.

    ``docs`` has doc_id, source and size; null sizes count as 0.
    """
    targets = source_targets(docs.groupBy("source").agg(F.coalesce(F.sum("size"), F.lit(0)).alias("source_size")), weights, share, most)
    return (targets.join(source_cuts(docs, targets, seed), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
            .withColumnRenamed("source", "of"))


def take(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to ``docs`` (doc_id, source, size and others) by a ``mixing_plan``.

    ``taken`` is how much of the document the mix takes, repeats counted: at most the target's rounds,
    rounded up, times its size.  The taken amounts of a source add up to its target, rounded down; where
    several rows share the id and size at the cut, they share what is left.  Documents of size 0 or null
    give nothing.  The same rows give the same mix in every run.
    """
    key = mixing_key(seed)
    more = F.when(key < F.col("cut_key"), F.col("size")).when(key == F.col("cut_key"), F.round(F.col("size") * F.col("cut_share"))).otherwise(0)
    return (docs.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(*docs.columns, "source_size", "target",
                    F.coalesce(F.col("size") * F.col("rounds") + more, F.lit(0)).cast("long").alias("taken")))
