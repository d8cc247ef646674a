"""Phrases whose words occur together more often than their parts would suggest.

Texts are cut into pieces at punctuation and line ends, and pieces into words.  Each
word leads one window of the longest phrase length; beyond the end of the piece the window is
padded.  Only these windows are counted.  A rollup then sums the counts over ever
shorter prefixes, which gives the frequency of every shorter phrase, every word and each
language as a whole.

A first pass counts phrases by hash in a fixed number of cells.  A phrase in a cell of too few
cannot count, so windows end before its last word.  This only saves work: where many
phrases share a cell, fewer windows are cut and the result is the same.

A phrase of frequency a that is cut into parts of frequencies l and r scores
a * a / (l * r) millionths, rounded down; its lowest cut counts.  A phrase that stands within a
longer one at least ``COVERED`` percent as frequent is left out.

Only A to Z are lower-cased.  Null texts count as empty; rows with a null language form
the language ``und``.  Repeated rows count as often as they occur.  Scores are exact up to frequencies
of 10 ** 16.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.batches import by_text_size
from quarry.session import cut_lineage

#: Ends a piece and stands for whatever does.
MARK = b"\n"
#: A to Z become small, tabs become spaces, and what ends a piece becomes the mark.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + MARK * 9)
#: Phrases are first counted by hash in 2 ** CELL_BITS cells, whose bits take 32 MB.
CELL_BITS = 28
#: Bytes of one bitmap of Spark's, which numbers bits and bitmaps from 1.
PART = 4096
#: Cells of one such bitmap.
PART_CELLS = 8 * PART
#: Percent of a phrase's frequency at which a longer phrase around it replaces it.
COVERED = 50
#: Bytes of text whose windows are counted together, and windows per output batch.
BLOCK, ROWS = 4 << 20, 1 << 16


def _coded(texts: pa.Array) -> tuple[pa.Array, np.ndarray, int]:
    """The distinct words of the texts, the running text as places among them, and the place of the mark."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], pc.fill_null(texts.cast(pa.binary()), b"")), MARK)[0].as_py()
    marked = b"".join([b" \n ", joined.translate(PLAIN).replace(MARK, b" \n "), b" \n "])
    coded = pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").values.dictionary_encode()
    place = coded.indices.to_numpy()
    place = place[place != pc.index(coded.dictionary, b"").as_py()]
    return coded.dictionary, place, pc.index(coded.dictionary, MARK).as_py()


def _phrase_cells(dictionary: pa.Array, place: np.ndarray, mark: int, lang: str, words: int, cell_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of 2, 3, ... ``words`` words, one from each place on: whether it lies within a piece, and its cell."""
    hashed = hash_array(np.array([lang.encode(), *dictionary.to_pylist()], object))
    code, inside = hashed[1:][place], place != mark
    phrase = code ^ hashed[0]
    for k in range(1, words):
        phrase = (phrase * np.uint64(31) + np.roll(code, -k)) * np.uint64(0x9E3779B97F4A7C15)
        inside = inside & np.roll(place != mark, -k)
        yield inside, (phrase >> np.uint64(64 - cell_bits)).astype(np.int64)


def _by_language(docs: DataFrame, text_col: str, lang_col: str, counted: Callable[[str, pa.Array], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """What ``counted`` makes of each block of texts of one language."""
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, size=BLOCK):
            for lang in pc.unique(batch["lang"]).to_pylist():
                yield from counted(lang, batch.filter(pc.equal(batch["lang"], lang))["text"])

    return rows.mapInArrow(mapped, schema)


def cell_counts(docs: DataFrame, words: int, text_col: str, lang_col: str, cell_bits: int) -> DataFrame:
    """(part, cells, n): how often each cell's phrases occur in a block of texts, a row for each part of the cells that one bitmap holds."""

    def counted(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        dictionary, place, mark = _coded(texts)
        cells = [cell[inside] for inside, cell in _phrase_cells(dictionary, place, mark, lang, words, cell_bits)]
        cell, n = np.unique(np.concatenate(cells), return_counts=True)
        part, first = np.unique(cell // PART_CELLS, return_index=True)
        ends = pa.array(np.append(first, len(cell)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in ((cell % PART_CELLS).astype(np.int16), n.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *lists], ["part", "cells", "n"])

    return _by_language(docs, text_col, lang_col, counted, "part int, cells array<smallint>, n array<int>")


def frequent_cells(docs: DataFrame, words: int, least: int, text_col: str, lang_col: str, cell_bits: int) -> np.ndarray:
    """One bit per cell: whether the phrases hashed to it occur ``least`` times together; no frequent phrase is missed.

    Most phrases are rare, so combining counts before the shuffle would fill memory and save few rows.
    Each part is summed after it instead, in an array of fixed size.
    """

    def frequent(key: tuple[pa.Scalar, ...], blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART_CELLS)
        for block in blocks:
            total += np.bincount(block["cells"].flatten(), block["n"].flatten(), PART_CELLS)
        cell = key[0].as_py() * PART_CELLS + np.flatnonzero(total >= least)
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32) + 1)], ["cell"])

    cells = cell_counts(docs, words, text_col, lang_col, cell_bits).groupBy("part").applyInArrow(frequent, "cell int")
    parts = cells.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    found = np.zeros(max(1 << cell_bits, PART_CELLS) // 8, np.uint8)
    for part, bits in parts.collect():
        found[(part - 1) * PART : part * PART] = np.frombuffer(bits, np.uint8)
    return found


def longest_windows(docs: DataFrame, words: int, least: int, text_col: str, lang_col: str, cell_bits: int = CELL_BITS) -> DataFrame:
    """(lang, w1, w2, ..., n): each word with those after it, counted per block of texts.

    A window is null beyond the end of its piece, and from the last word of a rare phrase on.
    """
    sent = docs.sparkSession.sparkContext.broadcast(frequent_cells(docs, words, least, text_col, lang_col, cell_bits))
    columns = [f"w{k}" for k in range(1, words + 1)]

    def counted(lang: str, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        dictionary, place, mark = _coded(texts)
        window = [place]
        open_ = np.ones(len(place), bool)
        for k, (inside, cell) in enumerate(_phrase_cells(dictionary, place, mark, lang, words, cell_bits), 1):
            open_ &= inside & (sent.value[cell >> 3] >> (cell & 7) & 1).astype(bool)
            window.append(np.where(open_, np.roll(place, -k), -1))
        window = np.stack(window)[:, place != mark]
        order = np.lexsort(window[::-1])
        window = window[:, order]
        first = np.flatnonzero(np.append(True, (window[:, 1:] != window[:, :-1]).any(axis=0))) if len(order) else order
        n, window = np.diff([*first, len(order)]), window[:, first]
        for at in range(0, len(n), ROWS):
            taken = [dictionary.take(pa.array(w[at : at + ROWS], mask=w[at : at + ROWS] < 0)).cast(pa.string()) for w in window]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(taken[0])), *taken, pa.array(n[at : at + ROWS])], ["lang", *columns, "n"])

    return _by_language(docs, text_col, lang_col, counted, ", ".join(["lang string", *[f"{c} string" for c in columns], "n long"]))


def phrase_counts(windows: DataFrame, words: int, least: int) -> DataFrame:
    """(lang, size, phrase, f): phrases of up to ``words`` words that occur ``least`` times; size 0 is the language's word count."""
    columns = [f"w{k}" for k in range(1, words + 1)]
    summed = windows.groupBy("lang", *columns).agg(F.sum("n").alias("n"))
    rolled = summed.rollup("lang", *columns).agg(F.sum("n").alias("f"), F.grouping_id().alias("rolled"))
    size = F.lit(words) - F.bit_count("rolled")
    full = reduce(lambda given, k: given & ((size < k) | F.col(f"w{k}").isNotNull()), range(2, words + 1), F.lit(True))
    return rolled.where((size >= 0) & full & ((F.col("f") >= least) | (size == 0))).select(
        "lang", size.cast("int").alias("size"), F.concat_ws(" ", *columns).alias("phrase"), "f"
    )


def collocations(
    docs: DataFrame,
    words: int = 3,
    least: int = 10,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
    cell_bits: int = CELL_BITS,
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of 2 to ``words`` words; n counts its words."""
    counts = cut_lineage(phrase_counts(longest_windows(docs, words, least, text_col, lang_col, cell_bits), words, least))
    parts = F.split("phrase", " ")
    phrases = counts.where("size >= 2").select("lang", "phrase", "size", F.col("f").alias("a"), parts.alias("parts"))

    joined = lambda first, length: F.array_join(F.slice("parts", first, length), " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    heads = counts.where("size >= 1").select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    rests = counts.where("size >= 1").select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    score = F.expr("CAST(1000000 AS DECIMAL(38,0)) * a * a DIV (CAST(l AS DECIMAL(38,0)) * r)")
    scored = cuts.join(heads, ["lang", "head"]).join(rests, ["lang", "rest"]).select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut"))

    within = phrases.where("size > 2").select("lang", "a", "size", "parts", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    within = within.select("lang", "a", "parts", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("first"))
    around = within.groupBy("lang", joined(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = lowest.join(around, ["lang", "phrase"], "left").where(f"longer IS NULL OR 100 * longer < {COVERED} * a")

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
