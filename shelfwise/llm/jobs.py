"""The corpus operators applied to whole stored tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import collocations, decontamination, filter_audit, licenses, mixing, packing, quality, similarity, suffixes, toxicity, windows
from shelfwise.llm.common import fold_of, keyed, stored
from shelfwise.session import work_path


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training, to measure it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    fold = fold_of(F.col("doc_id"), 5)
    weights = toxicity.fit_on_tables(docs, read(spark, tables_dir, "labels"), fold != 0)
    return (docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                        toxicity.toxicity(F.col("text"), weights, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the ids is held out from training, to measure it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    fold = fold_of(F.col("doc_id"), 4)
    model = quality.fit_on_tables(docs, read(spark, tables_dir, "labels"), fold != 2)
    return (docs.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                        quality.quality(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sizes = stored(spark, docs, "sizes")
    return mixing.take(sizes, mixing.mixing_plan(sizes)).select("doc_id", "size", "source_size", "target", "taken")


def token_files(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Store the token ids of all documents, then read back where each one's are, how many, and their checksum."""
    path = work_path(spark, "llm", "tokens", unique=True)
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packing.write(read(spark, tables_dir, "documents"), path, tokenizer)
    return token_index(spark, path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each stored document's ids start, how many there are, and their checksum."""
    return packing.read(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                            F.crc32("ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document and test item found in it; documents without any test item have no row."""
    return decontamination.leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without the 35-word passages that occur more than once."""
    cut = windows.without_repeats(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_later_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without the 50-byte strings that an earlier document has."""
    cut = suffixes.first_copies(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar texts that each document belongs to, and how many others are similar to it.

    A class is named by its least doc_id, or by null if none of its documents has one.
    """
    docs = keyed(read(spark, tables_dir, "documents").select("doc_id", "text"))
    found = similarity.similar(spark, docs.select("key", "row.text")).join(docs.select("key", "row.doc_id"), "key")
    found = stored(spark, found, "classes")
    # Only linked rows need the name of their class looked up.
    names = found.where("n_links > 0").groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return (found.where("n_links > 0").join(names, "class_key").select("doc_id", "class_id", "n_links")
            .unionByName(found.where("n_links = 0").select("doc_id", F.col("doc_id").alias("class_id"), "n_links")))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names, and where."""
    return licenses.licenses(read(spark, tables_dir, "documents").select("doc_id", "text"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most firmly."""
    return collocations.collocations(read(spark, tables_dir, "documents").select("text", "lang"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five common filters remove from each language, in every order, and how much of it was good or toxic."""
    fails = filter_audit.document_failures(read(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    labels = (read(spark, tables_dir, "labels").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    return filter_audit.interactions(fails.join(labels, "doc_id", "left"), "ABCDE")
