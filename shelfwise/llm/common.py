"""Helpers shared by the corpus operators."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import work_path

# Letters and digits form one token, each run of other visible characters another.
TOKEN = re.compile(r"\w+|[^\w\s]+")


class Remembered(dict):
    """Values of ``make(key)``, kept for the first ``most`` keys so that memory stays bounded."""

    def __init__(self, make, most: int = 300_000):
        super().__init__()
        self._make, self._most = make, most

    def __missing__(self, key):
        value = self._make(key)
        if len(self) < self._most:
            self[key] = value
        return value


def token_code(token: str) -> int:
    """32-bit code of a token, the same on every machine."""
    return zlib.crc32(token.encode("utf-8", "surrogatepass"))


def word_code(word: bytes) -> int:
    """64-bit code of a word, the same on every machine."""
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(word)


def shingles(text: str | None, codes: Remembered, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``words`` words between white space.

    A shorter text is one shingle; an empty, blank or null one has none.  ``codes`` remembers ``word_code``.
    """
    found = (text or "").encode("utf-8", "replace").split()
    single = np.fromiter(map(codes.__getitem__, found), np.uint64, len(found))
    n = min(words, len(single))
    if not n:
        return single
    mixed = np.full(len(single) - n + 1, n, np.uint64)
    for i in range(n):
        mixed = (mixed ^ single[i:len(single) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def fold_of(ids: Column, folds: int) -> Column:
    """The part of 0 to ``folds`` - 1 that an id belongs to: crc32 of its text, modulo ``folds``."""
    return F.crc32(ids.cast("string").cast("binary")) % folds


def stored(spark: SparkSession, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    This cuts the lineage at a place that outlives any executor, so the shuffle files behind it are
    deleted once it is written.  Parquet's default ``compression`` is that of the session.
    """
    path, cleanup = work_path(spark, "llm", name, unique=True), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(cleanup, before)
    return spark.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as (key, row): a number for each row, whatever ids it has, stored so that every later step sees the same."""
    return stored(docs.sparkSession, docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed", "zstd")


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its least node.

    Each round points the larger neighbours of a node, then the smaller ones, at the least node
    among them, until every node points straight at the least of its component.  The rounds needed
    grow with the logarithm of the longest chain, and no round makes more edges than there were.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links, before = stored(spark, links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        links = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                                 F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                                               .alias("e")).select("e.*").where("a <> b").distinct())
        links = stored(spark, links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
