"""Packing tokenized documents into training sequences, neighbours in content together.

Each document's token counts, hashed to ``WIDTH`` cells, are projected to
``AXES`` dimensions.  Its place along a Hilbert curve through them is the sort
key, so documents with similar words follow each other.  The token stream in
that order is cut every ``length`` tokens, wherever that falls.  What is left at
the very end is cut into powers of two, so no sequence needs padding.

The order is split into ranges of similar numbers of documents.  Their bounds are
quantiles of the keys, and hashed row numbers break ties, so many copies of one
document spread over several ranges.  One bound and one total per range reach the
driver; each row finds its range by binary search.

A null text counts as empty and still has its end token.  Repeated ids are
packed row by row.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from math import erf, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.batches import by_text_size
from quarry.llm.bpe import shared_encoder
from quarry.session import cut_lineage

#: Cells of the hashed document vectors, dimensions of the curve and bits of each.
WIDTH, AXES, AXIS_BITS = 1024, 3, 10
#: Bits of a hashed row number below the place on the curve; both fit a double exactly.
TIE_BITS = 22
#: Tokens that one range holds, about 64 MB.
RANGE_TOKENS = 16_000_000


def hilbert_place(points: np.ndarray, bits: int) -> np.ndarray:
    """The distance along the Hilbert curve of integer points (rows) with ``bits`` bits per axis."""
    x = points.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(axes):
            high = (x[i] & q) != 0
            swapped = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swapped)
            x[i] ^= swapped
    for i in range(1, axes):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(axes):
            place = place << 1 | (x[i] >> level) & 1
    return place


class Projection:
    """Maps token counts to places on the curve; the random directions depend on the seed alone."""

    def __init__(self, seed: int = 7) -> None:
        self.directions = np.random.default_rng(seed).standard_normal((WIDTH, AXES))

    def places(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One place for each text; an empty text lies in the middle of every axis."""
        spread = np.zeros((len(ends) - 1, AXES))
        for row, (a, b) in enumerate(zip(ends, ends[1:], strict=False)):
            counts = np.bincount(ids[a:b] % WIDTH, minlength=WIDTH).astype(float)
            spread[row] = counts @ self.directions / max(sqrt(counts @ counts), 1)
        share = (1 + np.vectorize(erf, otypes=[float])(spread / sqrt(2))) / 2
        cells = np.minimum((share * (1 << AXIS_BITS)).astype(np.int64), (1 << AXIS_BITS) - 1)
        return hilbert_place(cells, AXIS_BITS)


def tokenized(docs: DataFrame, spec: str, end_id: int, width: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, place, n_tokens, ids): the ids as little-endian integers of ``width`` bytes, end token included."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, projection, row_no = shared_encoder(sent.value), Projection(), 0
        salt = np.uint64(TaskContext.get().partitionId() * 0x9E3779B97F4A7C15 % (1 << 64))
        for batch in by_text_size(batches):
            ids, ends = encoder.encode(batch.column("text"))
            numbers = np.arange(row_no, row_no + batch.num_rows, dtype=np.uint64) + np.uint64(1)
            ties = (numbers * np.uint64(0xBF58476D1CE4E5B9) ^ salt) >> np.uint64(64 - TIE_BITS)
            row_no += batch.num_rows
            places = (projection.places(ids, ends) << TIE_BITS) + ties.astype(np.int64)
            parts = [np.append(ids[a:b], end_id).astype(f"<u{width}").tobytes() for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(places), pa.array(np.diff(ends) + 1), pa.array(parts, pa.binary())],
                ["doc_id", "place", "n_tokens", "ids"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(mapped, f"doc_id {kind}, place long, n_tokens long, ids binary")


def sequence_starts(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one begin, and where the last one ends."""
    rest, starts = total % length, [total - total % length]
    while rest:
        starts.append(starts[-1] + (1 << (rest.bit_length() - 1)))
        rest -= starts[-1] - starts[-2]
    return starts


def pack_documents(
    docs: DataFrame, spec: str, end_id: int = 2, length: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document.

    doc_id, start (its document's ids before it), length, ids (binary,
    little-endian 32-bit integers), doc_tokens, sequence_id, offset.
    """
    width = 2 if max(end_id, Tokenizer.from_str(spec).get_vocab_size()) < 1 << 16 else 4
    rows = cut_lineage(tokenized(docs, spec, end_id, width, id_col, text_col))
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = max(1, -(-total // RANGE_TOKENS))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx("place", shares, 100 * ranges)).first()[0] if shares else []
    bounds = sorted(set(bounds or []))
    sums = dict.fromkeys(range(len(bounds) + 1), 0)

    limits = docs.sparkSession.sparkContext.broadcast(np.array(bounds, np.int64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits.value, place))

    rows = rows.withColumn("range", range_of("place") if bounds else F.lit(0))
    sums |= dict(rows.groupBy("range").agg(F.sum("n_tokens")).collect())
    begins = [0, *accumulate(sums[k] for k in sorted(sums))]
    tail = sequence_starts(total, length)
    full = total // length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: dict[int, int] = {}
        for batch in by_text_size(batches, "ids"):
            pieces = []
            for row, (k, n) in enumerate(zip(batch["range"].to_pylist(), batch["n_tokens"].to_pylist(), strict=True)):
                begin = at.get(k, begins[k])
                done = 0
                while done < n:
                    now = begin + done
                    late = bisect_right(tail, now) - 1
                    sequence = now // length if late < 0 else full + late
                    opened = sequence * length if late < 0 else tail[late]
                    closed = opened + length if late < 0 else tail[late + 1]
                    size = min(n - done, closed - now)
                    pieces.append((row, done, size, sequence, now - opened))
                    done += size
                at = {k: begin + n}
            row, start, size, sequence, offset = map(np.array, zip(*pieces, strict=True))
            ids = [np.frombuffer(i, f"<u{width}").astype("<u4") for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(row)),
                    pa.array(start),
                    pa.array(size),
                    pa.array([ids[r][a : a + n].tobytes() for r, a, n, _, _ in pieces], pa.binary()),
                    batch["n_tokens"].take(pa.array(row)),
                    pa.array(sequence),
                    pa.array(offset),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionById(len(bounds) + 1, "range").sortWithinPartitions("range", "place", "doc_id", "n_tokens", "ids")
    return ordered.mapInArrow(
        cut,
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
