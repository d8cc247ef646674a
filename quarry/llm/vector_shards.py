"""Searching a table of vectors from many query vectors, in shards of bounded size.

The rows are dealt to shards by their hashed id, so no group of alike vectors meets
in one task.  Every query visits every shard in blocks; a shard builds its index
once and answers block after block.  What the shards find is merged per query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes that the vectors of one shard take as 64-bit components, and the fewest rows worth a shard.
SHARD_BYTES, SHARD_ROWS = 64 << 20, 1000
#: Queries answered at a time.
QUERIES = 512


def usable(vector: Column) -> Column:
    """True for vectors with a direction: not null, not zero, and every component finite."""
    norm = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
    return F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False))


def without_idle_copies(rows: DataFrame, keys: list[str], id_col: str, wanted: int) -> DataFrame:
    """``rows`` less those that no search for ``wanted`` rows can return.

    Rows equal in ``keys`` score alike and ties go to the smaller id, so beyond the
    first ``wanted`` of them, and one that may be the query itself, none is ever reached.
    """
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(id_col))
    return rows.withColumn("copy_no", place).where(F.col("copy_no") <= wanted + 1).drop("copy_no")


def first_rows(found: DataFrame, keys: list[str], order: list[Column], wanted: int) -> DataFrame:
    """The first ``wanted`` rows of each key, numbered by ``rank``."""
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("rank") <= wanted)


class Best:
    """The best ``wanted`` rows found for each of ``queries`` queries; ties go to the smaller id."""

    def __init__(self, queries: int, wanted: int) -> None:
        self.wanted = wanted
        self.limit = np.full(queries, -np.inf)
        self.query, self.row, self.score = np.empty(0, int), np.empty(0, int), np.empty(0)

    def add(self, query: np.ndarray, row: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in rows by their number in ``ids``; ``limit`` becomes the score of each query's last place, once filled."""
        good = score >= self.limit[query]
        query, row, score = (np.concatenate([old, new[good]]) for old, new in ((self.query, query), (self.row, row), (self.score, score)))
        order = np.lexsort((ids[row], -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.wanted
        self.query, self.row, self.score = query[kept], row[kept], score[kept]
        last = place == self.wanted - 1
        self.limit[query[last]] = score[last]


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of one length as 64-bit rows."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def shard_count(rows: DataFrame, width: int) -> int:
    """How many shards the rows need: enough to keep each small, and every core busy where there are rows for it."""
    parallel, total = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count()
    return max(1, min(parallel, total // SHARD_ROWS), -(-total * width * 8 // SHARD_BYTES))


def share_of(wanted: int, shards: int) -> int:
    """How many of a query's first ``wanted`` rows one shard may hold: they are dealt by hash, so hardly ever more than this."""
    usual = wanted / shards
    return min(wanted, ceil(usual + 4 * sqrt(usual)) + 1)


def search_shards(
    rows: DataFrame,
    queries: DataFrame,
    row_id: str,
    shards: int,
    build: Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """What every query finds in every shard of ``rows``.

    ``build`` takes a shard's rows and returns the function that answers a block
    of queries.  Both tables' columns reach it together; those that a table lacks are null.
    """
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(row_id), F.lit(shards)).cast("int")).withColumn("asks", F.lit(False))
    sent = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).withColumn("asks", F.lit(True))
    both = dealt.unionByName(sent, allowMissingColumns=True)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, answer = [], None
        for batch in batches:
            stored = batch.num_rows - (pc.sum(batch["asks"]).as_py() or 0)
            if stored:
                held.append(batch.slice(0, stored))
            if stored < batch.num_rows and held:
                answer, held = build(pa.Table.from_batches(held).combine_chunks().to_batches()[0]), []
            if answer:
                for at in range(stored, batch.num_rows, QUERIES):
                    yield answer(batch.slice(at, QUERIES))

    return both.repartitionById(shards, "shard").sortWithinPartitions("asks").mapInArrow(searched, schema)
