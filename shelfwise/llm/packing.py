"""Token ids of documents, packed into 64-bit words and stored in the order of the documents.

Each word starts with a 4-bit selector that tells how many ids its other 60 bits hold and how wide
each is; an id too wide for any other layout gets a word of its own.  Ids are stored in blocks of whole
documents.  A block tells its documents, their numbers of ids and how many ids of its part come
before it, so blocks can be decoded alone, each in a few array operations.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (ids in a word, bits of each), by selector.
LAYOUTS = [(60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
BLOCK_IDS = 1 << 18
BLOCKS = ("part int, block int, start long, doc_ids array<long>, sizes array<int>, words binary")


def pack(ids: np.ndarray) -> np.ndarray:
    """The 64-bit words that hold ``ids`` (unsigned, below 2**60); each takes as many as fit."""
    n = len(ids)
    padded = np.append(ids, np.zeros(LAYOUTS[0][0], np.uint64)).astype(np.uint64)
    width = np.searchsorted(np.array([1 << b for b in range(60)], np.uint64), padded, side="right").astype(np.uint8)
    widest, selector = width[:n].copy(), np.full(n, len(LAYOUTS) - 1, np.uint8)
    layouts = {count: (s, bits) for s, (count, bits) in enumerate(LAYOUTS)}
    for count in range(2, LAYOUTS[0][0] + 1):
        np.maximum(widest, width[count - 1:count - 1 + n], out=widest)
        if count in layouts:
            selector[widest <= layouts[count][1]] = layouts[count][0]
    steps, starts, at = np.array([c for c, _ in LAYOUTS])[selector].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    chosen, words = selector[starts], np.empty(len(starts), np.uint64)
    for s, (count, bits) in enumerate(LAYOUTS):
        here = chosen == s
        places = np.arange(count)
        words[here] = np.bitwise_or.reduce(padded[starts[here][:, None] + places] << (places * bits).astype(np.uint64), axis=1) | np.uint64(s << 60)
    return words


def unpack(words: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` ids in ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in LAYOUTS])[selector]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for s, (count, bits) in enumerate(LAYOUTS):
        here = selector == s
        places = np.arange(count)
        ids[starts[here][:, None] + places] = (words[here][:, None] >> (places * bits).astype(np.uint64)) & np.uint64((1 << bits) - 1)
    return ids[:n]


#: Normalizer and pre-tokenizer that let nothing reach across white space, or from a letter or digit into a mark.
BY_WORD = (
    {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]})

#: Letters that have one form in Unicode and one small letter each, and how byte-level tokenizers write their bytes.
LETTERS = frozenset(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
BYTE_LETTERS = {x: chr(x) for x in range(256) if 33 <= x <= 126 or 161 <= x <= 172 or x >= 174}
BYTE_LETTERS |= {x: chr(256 + i) for i, x in enumerate(sorted({*range(256)} - {*BYTE_LETTERS}))}


def splits_words(settings: dict) -> bool:
    """Whether a tokenizer of these settings gives a text the ids of its words between white space, one after the other."""
    return ((settings["normalizer"], settings["pre_tokenizer"]) == BY_WORD and settings["model"]["type"] == "BPE"
            and not any(settings.get(x) for x in ("truncation", "padding", "post_processor")) and not settings["model"].get("dropout")
            and all(re.fullmatch(r"<\|\w+\|>", t["content"]) and not any(t[x] for x in ("single_word", "lstrip", "rstrip", "normalized"))
                    for t in settings["added_tokens"]))


class Encoder(dict):
    """Little-endian 32-bit ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

    If the file's settings treat words apart, the ids of words are remembered, as most words of a text
    have been seen before.  Texts are encoded whole by any other tokenizer.
    """

    def __init__(self, path: str, most: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self._all, self._most = Tokenizer.from_file(path), most
        self._by_word = splits_words(json.loads(self._all.to_str()))

    def _whole(self, text: str) -> bytes:
        return np.array(self._all.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, raw: bytes) -> bytes:
        word = raw.decode()
        core = word.rstrip(".,;:!?*&)")
        if core != word and core[-1:] in LETTERS:  # after another mark, these belong to its run
            ids = self[core.encode()] + self[word[len(core):].encode()]
        elif not LETTERS.issuperset(word):
            ids = self._whole(word)
        elif (small := word.lower()) != word:
            ids = self[small.encode()]
        else:
            text = word if word.isascii() else "".join(map(BYTE_LETTERS.__getitem__, raw))
            ids = np.array([t.id for t in self._all.model.tokenize(text)], "<u4").tobytes()
        if len(self) < self._most:
            self[raw] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self._by_word:
            return self._whole(text)
        return b"".join(map(self.__getitem__, text.encode("utf-8", "replace").split()))  # splits at ASCII white space


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and store the ids under ``path`` by ascending doc_id.

    ``end_id`` closes each document.  Null texts count as empty, null ids come first, and rows that
    share an id stay separate documents.  ``tokenizer`` is a file that every machine has.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, encoder, end = TaskContext.get().partitionId(), Encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        block = start = held = 0
        doc_ids, found = [], []

        def row():
            ids = np.frombuffer(b"".join(found), "<u4")
            return pd.DataFrame({"part": [part], "block": [block], "start": [start], "doc_ids": [doc_ids],
                                 "sizes": [[len(x) // 4 for x in found]], "words": [pack(ids).astype("<u8").tobytes()]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                found.append(encoder.encode(text or "") + end)
                held += len(found[-1]) // 4
                if held >= BLOCK_IDS:
                    yield row()
                    block, start, held, doc_ids, found = block + 1, start + held, 0, [], []
        if found:
            yield row()

    # The order is made on the texts: sampling them for it is cheaper than encoding them twice.
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, BLOCKS).write.option("compression", "zstd").parquet(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (little-endian 32-bit) of each stored document."""
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for b in batch.itertuples():
                sizes = np.asarray(b.sizes, np.int64)
                ends = np.cumsum(sizes)
                ids = unpack(np.frombuffer(b.words, "<u8"), int(ends[-1])).astype("<u4").tobytes()
                yield pd.DataFrame({"doc_id": pd.array([None if pd.isna(x) else int(x) for x in b.doc_ids], "Int64"),
                                    "start": b.before + b.start + ends - sizes,
                                    "ids": [ids[4 * (e - s):4 * e] for s, e in zip(sizes, ends, strict=True)]})

    from pyspark.sql import Window as W

    blocks = spark.read.schema(BLOCKS).parquet(path)
    parts = (blocks.groupBy("part").agg(F.max(F.col("start") + F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
             .select("part", F.coalesce(F.sum("n").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    # One row for each written part, so the table stays small enough to send to every task.
    return (blocks.join(F.broadcast(parts), "part").select("before", "start", "doc_ids", "sizes", "words")
            .mapInPandas(decode, "doc_id long, start long, ids binary"))
