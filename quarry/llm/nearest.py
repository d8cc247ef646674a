"""Approximate nearest neighbours by largest inner product, with a forest of hash strings.

Every vector gets one string of ``BITS`` bits per tree: the sides of random
hyperplanes on which it lies.  The strings of all trees stand in one sorted array, so the
vectors that share a prefix with a query are one range of it.  A search descends to
the longest prefixes that occur and then ascends all trees together, bit by bit:
each step takes in the vectors that share one bit less.  It ends for a query when a
vector as near as the last one wanted would have been met by now with the chance ``RECALL``.

One more component gives all stored vectors the same length, so the order by angle is that
by inner product.  Inner products are computed in double precision.

Null and zero vectors, those with null or non-finite components and rows with a null id
take no part; nor do stored vectors whose length differs from the most frequent one.  A row
is no candidate of queries with its own id.  Repeated queries are answered once.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vector_shards import Best, first_rows, matrix, search_shards, shard_count, share_of, usable, without_idle_copies
from quarry.session import cut_lineage

#: Trees of the forest and bits of each hash string.
TREES, BITS = 32, 24
#: Chance with which a search has met a vector as near as the last one wanted.
RECALL = 0.9
#: Vectors hashed, and pairs multiplied, at a time.
ROWS = 4096
#: Pairs are multiplied one by one while they are fewer than one in so many.
DENSE = 16


class HashForest:
    """The hash strings of all trees in one sorted array, tree by tree."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, longest: float, seed: int = 11) -> None:
        self.vectors, self.ids, self.longest = vectors, ids, longest
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, TREES * BITS))
        rest = np.sqrt(np.maximum(longest**2 - (vectors * vectors).sum(axis=1), 0))
        strings = self.strings(vectors, rest)
        order = np.argsort(strings, axis=None, kind="stable")
        self.sorted, self.row = strings.ravel()[order], order // TREES

    def strings(self, vectors: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """One hash string per vector and tree, with the tree's number before it."""
        found = np.empty((len(vectors), TREES), np.int64)
        bits = 1 << np.arange(BITS)[::-1]
        for at in range(0, len(vectors), ROWS):
            block = np.hstack([vectors[at : at + ROWS], rest[at : at + ROWS, None]])
            found[at : at + ROWS] = ((block @ self.planes) > 0).reshape(-1, TREES, BITS) @ bits
        return found + (np.arange(TREES) << BITS)

    def _between(self, query: np.ndarray, begin: np.ndarray, end: np.ndarray, seen: np.ndarray) -> None:
        """Mark the rows in each range of the sorted array as seen by its query."""
        size = end - begin
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        seen[np.repeat(query, size), self.row[at]] = True

    def _scores(self, queries: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Inner products of (query, row) pairs, numbered query by query; of many pairs, by one product of all."""
        if len(pairs) * DENSE > len(queries) * len(self.ids):
            return (queries @ self.vectors.T).ravel()[pairs]
        parts = np.split(pairs, range(ROWS, len(pairs), ROWS))
        return np.concatenate([np.einsum("ij,ij->i", queries[p // len(self.ids)], self.vectors[p % len(self.ids)]) for p in parts])

    def search(self, queries: np.ndarray, own: np.ndarray, wanted: int) -> Best:
        """The nearest rows of each query but those with the query's own id."""
        best = Best(len(queries), wanted)
        strings = self.strings(queries, np.zeros(len(queries)))
        length = np.linalg.norm(queries, axis=1)
        seen = own[:, None] == self.ids
        active = np.arange(len(queries))
        begin = end = np.searchsorted(self.sorted, strings)
        for depth in range(BITS, -1, -1):
            prefix = strings[active] >> (BITS - depth)
            low = np.searchsorted(self.sorted, prefix << (BITS - depth))
            high = np.searchsorted(self.sorted, (prefix + 1) << (BITS - depth))
            if (low == begin).all() and (high == end).all():
                continue
            before = seen[active]
            query = np.repeat(active, TREES)
            self._between(query, low.ravel(), begin.ravel(), seen)
            self._between(query, end.ravel(), high.ravel(), seen)
            new = np.flatnonzero(seen[active] & ~before)
            best.add(active[new // len(self.ids)], new % len(self.ids), self._scores(queries[active], new), self.ids)
            near = np.arccos(np.clip(best.limit[active] / (length[active] * self.longest), -1, 1))
            missed = (1 - (1 - near / np.pi) ** depth) ** TREES
            open_ = missed > 1 - RECALL
            active, begin, end = active[open_], low[open_], high[open_]
            if not len(active):
                break
        return best


def nearest_neighbours(rows: DataFrame, is_query: Column, wanted: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``wanted`` nearest rows found for each row where ``is_query`` holds, nearest first."""
    typed = F.col(vector_col).cast("array<double>")
    vectors = rows.select(F.col(id_col).alias("vec_id"), typed.alias("vector"), is_query.alias("is_query"))
    vectors = cut_lineage(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))))
    widths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    vectors = vectors.where(F.size("vector") == width)
    longest = F.sqrt(F.max(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)))
    longest = vectors.agg(longest).first()[0] or 1.0
    kind = vectors.schema["vec_id"].dataType.simpleString()
    queries = vectors.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").distinct()

    stored = cut_lineage(without_idle_copies(vectors.select("vec_id", "vector"), ["vector"], "vec_id", wanted))
    shards = shard_count(stored, width)
    here = share_of(wanted, shards)

    def build(stored: pa.RecordBatch) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        ids = stored["vec_id"].to_numpy(zero_copy_only=False)
        forest = HashForest(matrix(stored["vector"]), ids, longest)

        def answer(asked: pa.RecordBatch) -> pa.RecordBatch:
            queries = matrix(asked["vector"])
            best = forest.search(queries, asked["query_id"].to_numpy(zero_copy_only=False), here)
            score = np.einsum("ij,ij->i", queries[best.query], forest.vectors[best.row])
            return pa.RecordBatch.from_arrays(
                [asked["query_id"].take(pa.array(best.query)), stored["vec_id"].take(pa.array(best.row)), pa.array(score)],
                ["query_id", "vec_id", "score"],
            )

        return answer

    found = search_shards(stored, queries, "vec_id", shards, build, f"query_id {kind}, vec_id {kind}, score double")
    return first_rows(found, ["query_id"], [F.desc("score"), F.col("vec_id")], wanted).select("query_id", "rank", "vec_id", "score")
