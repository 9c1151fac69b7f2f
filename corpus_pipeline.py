"""Prepare a corpus for training: from the documents table to stored token ids, in five stages.

Each stage is a function ``(spark, docs, tables_dir) -> DataFrame``.  Its result is written and read back
as the next one's ``docs``, so a lost executor never costs more than the current stage.  All columns of the
documents are kept up to the last stage, whatever others there are besides doc_id, text and source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, jobs, mixing, packing, similarity, toxicity
from shelfwise.llm.common import keyed, stored
from shelfwise.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic; empty ones are harmless."""
    weights = toxicity.fit_on_tables(docs, jobs.read(spark, tables_dir, "labels"), F.lit(True))
    return docs.where(toxicity.toxicity(F.col("text"), weights, spark) < 0.5)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each class of similar texts: that with the least doc_id, or any if none has one."""
    rows = keyed(docs)
    linked = similarity.similar(spark, rows.select("key", "row.text")).where("n_links > 0")
    linked = stored(spark, linked.join(rows.select("key", "row.doc_id"), "key"), "linked")
    first = linked.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("key"))
    spare = stored(spark, linked.select("key").join(first, "key", "left_anti"), "spare")
    return rows.join(spare, "key", "left_anti").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_leaks(docs, jobs.read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; one that it takes in part is taken whole.

    Documents without words have nothing to take.
    """
    size = mixing.word_count(F.col("text")).alias("size")
    plan = stored(spark, mixing.mixing_plan(stored(spark, docs.select("doc_id", "source", size), "sizes")), "plan")
    taken = mixing.take(docs.select("doc_id", "source", size, F.struct("*").alias("row")), plan).where("taken > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size"))))).select("row.*")


def store_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Store the token ids of all documents; where each one's are, how many, and their checksum."""
    path = work_path(spark, "llm", "tokens", unique=True)
    packing.write(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return jobs.token_index(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token ids", store_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, tables_dir)
