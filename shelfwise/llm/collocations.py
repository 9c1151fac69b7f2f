"""Find phrases whose words stand together more often than chance would have it.

Only the longest windows are counted: at each word of a piece of text, the word and the four after it,
padded with nulls at the end of the piece.  A ROLLUP over the window's columns then sums the counts of
all shorter phrases, as each occurrence of a phrase begins exactly one window.

All parts of a phrase that occurs often enough do so too.  So pairs and triples of words are counted
first, by their hashes, and windows end where the next one is too rare.  That changes no count that matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shelfwise.llm.common import stored

LONGEST = 5
LEAST = 100
TOP = 2000
# Words that a task holds at once.
BLOCK_WORDS = 1 << 20
# Lengths of the runs of words that are counted before the windows, from 2 up.
CHECKED = (2, 3)
# Bits of the table of frequent runs that every task gets (8 MB).  A corpus with more of them
# than the table can tell apart keeps more rare windows, which costs time but changes no result.
TABLE_BITS = 26
# Parts in which the best phrases of a language are looked for side by side.
RANK_PARTS = 256

# A to Z in lower case; marks and line breaks end a piece, blanks and tabs a word.
_PIECE_BYTES = bytes(10 if c in b".,;:!?\x0a\x0b\x0c\x0d" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Texts of one language at a time: (lang, distinct words, numbers of all words), with 0 at the end of each piece."""
    numbers: dict[str, dict[bytes, int]] = {}
    held: dict[str, list[np.ndarray]] = {}
    size = 0

    def done():
        for lang, parts in held.items():
            yield lang, list(numbers[lang])[1:], np.concatenate(parts)
        numbers.clear(), held.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if lang not in numbers:
                numbers[lang], held[lang] = {b"\n": 0}, []
            words = [w for w in (text + b"\n").translate(_PIECE_BYTES).replace(b"\n", b" \n ").split(b" ") if w]
            own = numbers[lang]
            for w in set(words).difference(own):
                own[w] = len(own)
            held[lang].append(np.fromiter(map(own.__getitem__, words), np.int32, len(words)))
            size += len(words)
            if size >= BLOCK_WORDS:
                yield from done()
                size = 0
    yield from done()


def hashes(lang: str, words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word of a language, the same on every machine, after a zero for the end of a piece."""
    from xxhash import xxh3_64_intdigest

    seed = xxh3_64_intdigest(lang.encode())
    return np.fromiter((0, *(xxh3_64_intdigest(w, seed) for w in words)), np.uint64, len(words) + 1)


def listed(table: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Whether each hash may be one of those that ``table`` was made of."""
    place = found >> np.uint64(64 - (len(table) * 64 - 1).bit_length())
    return table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` codes within a piece; 0 where a piece ends before."""
    n = max(len(codes) - length + 1, 0)
    mixed, whole = np.full(n, length, np.uint64), np.ones(n, bool)
    for i in range(length):
        mixed = (mixed ^ codes[i:n + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
        whole &= codes[i:n + i] > 0
    return np.where(whole, mixed, 0)


def frequent(texts: DataFrame, least: int, lengths: tuple[int, ...] = CHECKED) -> np.ndarray:
    """Table of the runs of so many words that ``texts`` (lang, text) has ``least`` times or more.

    The table has a fixed size, whatever the number of texts.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, own, text in blocks(batches):
            codes = hashes(lang, own)[text]
            for length in lengths:
                runs, n = np.unique(run_hashes(codes, length), return_counts=True)
                yield pa.record_batch({"hash": runs[runs > 0].view(np.int64), "n": n[runs > 0]})

    place = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bit = F.expr(f"shiftleft(1L, int(shiftrightunsigned(hash, {64 - TABLE_BITS}) & 63))")
    cells = (texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
             .groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")))
    rows = stored(texts.sparkSession, cells, "frequent").toPandas()
    table = np.zeros(2**(TABLE_BITS - 6), np.int64)
    table[rows["cell"]] = rows["bits"]
    return table.view(np.uint64)


def longest_windows(texts: DataFrame, table: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """Counts ``n`` of the windows (lang, w1, w2, ...) of ``texts``, which end where a run isn't in ``table``."""
    shared = texts.sparkSession.sparkContext.broadcast(table)
    names = [f"w{i}" for i in range(1, longest + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for lang, own, text in blocks(batches):
            codes, lead = hashes(lang, own)[text], np.pad(text, (0, longest))
            often = {}
            for length in CHECKED:
                runs = run_hashes(codes, length)
                often[length] = np.pad(listed(known, runs) & (runs > 0), (0, len(lead) - len(runs)))
            columns, whole = [text], np.ones(len(text), bool)
            for k in range(1, longest):
                length = min(k + 1, max(CHECKED))
                whole = whole & often[length][k + 1 - length:][:len(text)]
                columns.append(np.where(whole, lead[k:k + len(text)], 0))
            columns = [c[text > 0] for c in columns]
            counted = pa.table(dict(zip(names, columns, strict=True))).group_by(names, use_threads=False).aggregate([([], "count_all")])
            spelled = pa.array([None, *own], pa.binary())
            for part in counted.combine_chunks().to_batches(max_chunksize=100_000):
                yield pa.record_batch({"lang": pa.array([lang] * len(part)), **{c: spelled.take(part.column(c)) for c in names},
                                       "n": part.column("count_all").cast(pa.int64())})

    return texts.mapInArrow(count, f"lang string, {', '.join(f'{c} binary' for c in names)}, n long")


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """(lang, words, n) of all phrases of up to ``longest`` words that ``docs`` (text, lang) has ``least`` times or more.

    The row of a language without ``words`` counts all its words.  Phrases don't cross marks or line
    breaks.  Null texts are empty; a null language is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    windows = longest_windows(texts, frequent(texts, least), longest)
    names = [f"w{i}" for i in range(1, longest + 1)]
    # Bits of the columns that are summed over: none for the longest phrases, all but the language's for the total.
    summed = F.grouping_id()
    rolled = windows.rollup("lang", *names).agg(F.sum("n").alias("n"), summed.alias("summed"))
    length = longest - F.length(F.regexp_replace(F.bin("summed"), "0", ""))
    phrase = F.array_compact(F.array(*[F.col(c).cast("string") for c in names]))
    # A padded window is a phrase only where its padding is summed over.
    return (rolled.select("lang", phrase.alias("words"), "n", length.alias("length"))
            .where("length >= 0 and size(words) = length").where((F.col("n") >= least) | (F.col("length") == 0)).drop("length"))


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, percent: int = 100) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (text, lang) by how firmly their words belong together.

    A phrase of two words or more is cut in two where its parts are most independent: ``score`` is
    1000 times its count ``a`` times all words ``n``, divided by the counts ``l`` and ``r`` of the
    parts.  Phrases inside a longer one with at least ``percent`` % of their count are left out.  Ties
    go to the more frequent phrase, then to the first by its bytes.
    """
    counts = stored(docs.sparkSession, phrase_counts(docs, least, longest), "phrases")
    spelled = partial(F.array_join, delimiter=" ")
    known = counts.where("size(words) > 0").select("lang", spelled("words").alias("phrase"), "n")
    total = counts.where("size(words) = 0").select("lang", "n")
    longer = counts.where("size(words) > 1").select("lang", "words", F.col("n").alias("a"), F.size("words").alias("length"))

    cuts = longer.select("lang", "words", "a", F.explode(F.expr("sequence(1, length - 1)")).alias("k"))
    cuts = (cuts.select("lang", spelled("words").alias("phrase"), "a", "k", spelled(F.slice("words", F.lit(1), F.col("k"))).alias("first"),
                        spelled(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
            .join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
            .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
            .join(total, "lang"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "anlr"}  # products pass 64 bits
    cuts = cuts.withColumns({"over": wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), "under": wide["l"] * wide["r"]})
    scored = (cuts.groupBy("lang", "phrase").agg(F.min(F.struct(F.expr("over div under").alias("score"), "k", "a", "l", "r", "n")).alias("cut"))
              .select("lang", "phrase", "cut.*"))

    inner = (longer.where("length > 2")
             .select("lang", "a", "words", "length", F.explode(F.expr("sequence(2, length - 1)")).alias("size"))
             .select("lang", "a", "words", "size", F.explode(F.expr("sequence(1, length - size + 1)")).alias("start"))
             .groupBy("lang", spelled(F.slice("words", F.col("start"), F.col("size"))).alias("phrase")).agg(F.max("a").alias("around")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a"))))
    # The best of each part first, so that no task sorts all phrases of a language.
    best, part = [F.desc("score"), F.desc("a"), "phrase"], F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    kept = kept.withColumn("place", F.row_number().over(W.partitionBy("lang", part).orderBy(*best))).where(F.col("place") <= top)
    return (kept.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
