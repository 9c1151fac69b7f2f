"""Find license notices in texts by an exact set-similarity join with templates.

A text block is a run of as many words as the template has.  It holds the template if it contains at
least a given share of the template's distinct words.  All words are ordered by how often the corpus
has them, rarest first, and three filters find the blocks worth comparing without losing any:

* prefix: a block that holds enough of a template holds one of its few rarest words;
* length: it has enough words;
* position: from its rarest shared word on, in the common order, enough words are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short phrases that name a license, and the license.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Opening words of the notices that licenses ask to be copied, and the license.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "licensed under the gnu general public license version"),
)
# Least share of a template's distinct words that a block must hold.
SHARE = 0.8
# Blocks compared at once, to bound memory on very long texts.
BLOCKS_AT_ONCE = 10_000
FOUND = "n_words long, blocks array<struct<template: int, label: string, start: long, share: double, exact: boolean>>"

# ASCII letters in lower case, digits and all bytes above ASCII stay; others end a word.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and other scripts' characters."""
    return (text or b"").translate(_WORD_BYTES).split()


def word_order(texts: DataFrame, templates: tuple[tuple[str, str], ...]) -> dict[bytes, int]:
    """Rank of each word of the templates by how often ``texts`` (text) has it, rarest first, ties by its bytes."""
    known = sorted({w for _, t in templates for w in words(t.encode())})
    number = {w: i for i, w in enumerate(known)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                found = words(text)
                codes = np.fromiter(map(number.get, found, repeat(len(known))), np.int64, len(found))
                counts += np.bincount(codes, minlength=len(counts))
        yield pd.DataFrame({"word": np.arange(len(known)), "n": counts[:-1]})

    # One row for each word of the templates comes back.
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word int, n long")
    often = dict(counted.groupBy("word").agg(F.sum("n")).collect())
    return {known[i]: rank for rank, i in enumerate(sorted(range(len(known)), key=lambda i: (often.get(i, 0), i)))}


class Template:
    """One template's words as ranks in the common order, and the blocks of a text that hold it."""

    def __init__(self, label: str, ranks: list[int], known: int, share: float):
        self.label, self.phrase = label, np.array(ranks)
        own = np.unique(self.phrase)
        self.size, self.need = len(own), max(1, math.ceil(share * len(own) - 1e-9))
        # Unknown words have rank -1, so they read the last cell.
        self.own, self.prefix = np.zeros(known + 1, bool), np.zeros(known + 1, bool)
        self.own[own] = self.prefix[own[:self.size - self.need + 1]] = True

    def blocks(self, text: np.ndarray) -> Iterator[tuple[int, float, bool]]:
        """(start, share of the template, whether it is there word for word) of each block that holds it."""
        n = len(self.phrase)
        hits = np.flatnonzero(self.prefix[text])
        if not len(hits) or len(text) < self.need:
            return
        text = np.pad(text, (0, max(n - len(text), 0)), constant_values=-1)
        last = len(text) - n
        near = np.zeros(len(text) + 1, np.int64)
        np.add.at(near, np.maximum(hits - n + 1, 0), 1)
        np.add.at(near, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(near)[:last + 1] > 0)
        windows = np.lib.stride_tricks.sliding_window_view(text, n)
        for at in range(0, len(starts), BLOCKS_AT_ONCE):
            begin = starts[at:at + BLOCKS_AT_ONCE]
            block = windows[begin]
            rarest = np.where(self.own[block], block, len(self.own)).min(axis=1)
            left = (block >= rarest[:, None]).sum(axis=1) >= self.need
            begin, block = begin[left], block[left]
            shared = np.sort(np.where(self.own[block], block, -1), axis=1)
            count = (shared[:, 0] >= 0) + ((np.diff(shared, axis=1) > 0) & (shared[:, 1:] >= 0)).sum(axis=1)
            for i in np.flatnonzero(count >= self.need):
                yield int(begin[i]), float(count[i] / self.size), bool((block[i] == self.phrase).all())


def notices(text: Column, templates: tuple[tuple[str, str], ...], order: dict[bytes, int], share: float = SHARE) -> Column:
    """``n_words`` of each whole text and all ``blocks`` that hold one of ``templates`` (label, text).

    ``order`` is that of ``word_order`` over the same templates.  Starts count words from 0.  Null and
    empty texts have no words and no blocks; a text shorter than a template is one block.
    """
    compared = [Template(label, [order[w] for w in words(t.encode())], len(order), share) for label, t in templates]
    rare = np.logical_or.reduce([t.prefix for t in compared])

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = words(text)
            ranks = np.fromiter(map(order.get, found, repeat(-1)), np.int64, len(found))
            blocks = []
            if rare[ranks].any():
                blocks = [{"template": i, "label": t.label, "start": s, "share": held, "exact": exact}
                          for i, t in enumerate(compared) for s, held, exact in t.blocks(ranks)]
            rows.append((len(found), blocks))
        return pd.DataFrame(rows, columns=["n_words", "blocks"])

    return find(text.cast("binary"))


def licenses(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES, others: tuple[tuple[str, str], ...] = NOTICES,
             share: float = SHARE) -> DataFrame:
    """Add to ``docs`` (doc_id, text) the licenses that each text names.

    ``n_base`` is the number of places where a phrase stands word for word, ``first_word`` and
    ``last_word`` are the least and greatest start of such places (null if there is none) and
    ``base_labels`` their licenses.  ``labels`` adds the licenses of all blocks that hold a phrase or
    one of the ``others``; ``score`` is the greatest share of a template that a block holds, 0 if none
    holds enough.  Every row is judged by itself, so ids may be null or repeated.
    """
    templates = (*phrases, *others)
    found = notices(F.col("text"), templates, word_order(docs.select("text"), templates), share)
    base = F.filter("blocks", lambda b: b["exact"] & (b["template"] < len(phrases)))
    def labels(blocks: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(blocks, lambda b: b["label"]))), ",")

    return (docs.select("doc_id", found.alias("found")).select("doc_id", "found.*").withColumn("base", base)
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
                    labels(F.col("base")).alias("base_labels"), labels(F.col("blocks")).alias("labels"),
                    F.coalesce(F.array_max("blocks.share"), F.lit(0.0)).alias("score")))
