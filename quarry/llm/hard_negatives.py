"""Hard negatives for contrastive training: rows of another label almost as close to an anchor as its positives.

Vectors are compared as whole numbers, ``STEPS`` to the unit, by exact inner product.  An
anchor's positives are its nearest rows of the same label.  For each of them, the
nearest rows of another label are mined whose score reaches ``least_percent`` of the
positive's and does not pass it.

Each shard of the rows has a multiway hyperplane tree.  A node's split points share
out its rows, each to the nearest one, and keep the range of distances from every
split point to every subtree.  A score window is an annulus around the anchor, since one more
component gives all rows the same length.  A subtree is passed over when one of its
ranges lies outside what the annulus allows; the leaves are compared exactly, so the result is
that of comparing all rows.

Ties go to the smaller id.  Rows with a null id or label, a null vector or null or
non-finite components take no part, nor do vectors whose length differs from the most frequent one.
A row is neither positive nor negative of an anchor with its own id.  Repeated anchors
are mined once.  Anchors without positives, and positives without negatives, have no rows.  Inner
products are exact below 2 ** 53.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.vector_shards import Best, first_rows, matrix, search_shards, shard_count, without_idle_copies
from quarry.session import cut_lineage

#: Whole numbers per unit of a component.
STEPS = 256
#: Split points of a node, and rows of a leaf at most.
SPLITS, LEAF = 12, 256
#: Added to distances against rounding, as a share of the rows' length.
SLACK = 1e-6


@dataclass
class Node:
    """Split points with the distances ``low`` to ``high`` from split point i to subtree j, or the rows of a leaf."""

    rows: np.ndarray
    points: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    parts: tuple[Node, ...] = ()


class HyperplaneTree:
    """Finds the highest inner products within a window among labelled rows."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, ids: np.ndarray) -> None:
        self.vectors, self.labels, self.ids = vectors, labels, ids
        squares = (vectors * vectors).sum(axis=1)
        self.longest = squares.max()
        self.even = np.hstack([vectors, np.sqrt(self.longest - squares)[:, None]])
        self.slack = SLACK * (1 + np.sqrt(self.longest))
        self.root = self._node(np.arange(len(vectors)), np.random.default_rng(3))

    def _node(self, rows: np.ndarray, random: np.random.Generator) -> Node:
        if len(rows) <= LEAF:
            return Node(rows)
        points = self.even[random.choice(rows, SPLITS, replace=False)]
        apart = np.sqrt(np.maximum(2 * self.longest - 2 * self.even[rows] @ points.T, 0))
        nearest = apart.argmin(axis=1)
        used = np.unique(nearest)
        if len(used) == 1:
            return Node(rows)
        low = np.stack([apart[nearest == j].min(axis=0) for j in used], axis=1)
        high = np.stack([apart[nearest == j].max(axis=0) for j in used], axis=1)
        return Node(rows, points, low, high, tuple(self._node(rows[nearest == j], random) for j in used))

    def search(
        self, queries: np.ndarray, labels: np.ndarray, own: np.ndarray, least: np.ndarray, most: np.ndarray, same: bool, wanted: int
    ) -> Best:
        """For each query the best rows of its label, or of any other, with scores from ``least`` to ``most``."""
        best = Best(len(queries), wanted)
        best.limit = least.copy()
        length = (queries * queries).sum(axis=1)

        def distance(score: np.ndarray, query: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(length[query] + self.longest - 2 * score, 0))

        def visit(node: Node, active: np.ndarray) -> None:
            if node.points is None:
                score = queries[active] @ self.vectors[node.rows].T
                right = (labels[active, None] == self.labels[node.rows]) == same
                right &= (score >= best.limit[active, None]) & (score <= most[active, None]) & (own[active, None] != self.ids[node.rows])
                query, row = np.nonzero(right)
                best.add(active[query], node.rows[row], score[query, row], self.ids)
                return
            apart = distance(queries[active] @ node.points[:, :-1].T, active[:, None])
            near = distance(most[active], active)[:, None] - self.slack
            for j in np.argsort(apart.sum(axis=0)[: len(node.parts)]):
                far = distance(best.limit[active], active)[:, None] + self.slack
                meets = (node.low[:, j] <= apart + far) & (node.high[:, j] >= np.maximum(apart - far, near - apart))
                if (alive := meets.all(axis=1)).any():
                    visit(node.parts[j], active[alive])

        visit(self.root, np.arange(len(queries)))
        return best


def _mined(stored: DataFrame, asked: DataFrame, shards: int, same: bool, wanted: int) -> DataFrame:
    """(anchor_id, positive_id, vec_id, score): the first ``wanted`` rows of each (anchor_id, positive_id) in ``asked``."""

    def build(rows: pa.RecordBatch) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        ids, labels = (rows[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
        tree = HyperplaneTree(matrix(rows["vector"]), labels, ids)

        def answer(asks: pa.RecordBatch) -> pa.RecordBatch:
            own, labels, least, most = (asks[c].to_numpy(zero_copy_only=False) for c in ("anchor_id", "label", "least", "most"))
            best = tree.search(matrix(asks["vector"]), labels, own, least, most, same, wanted)
            of = pa.array(best.query)
            return pa.RecordBatch.from_arrays(
                [asks["anchor_id"].take(of), asks["positive_id"].take(of), rows["vec_id"].take(pa.array(best.row)), pa.array(best.score.astype(np.int64))],
                ["anchor_id", "positive_id", "vec_id", "score"],
            )

        return answer

    kind = stored.schema["vec_id"].dataType.simpleString()
    found = search_shards(stored, asked, "vec_id", shards, build, f"anchor_id {kind}, positive_id {kind}, vec_id {kind}, score long")
    return first_rows(found, ["anchor_id", "positive_id"], [F.desc("score"), F.col("vec_id")], wanted)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranked per anchor and positive."""
    typed = F.col(vector_col).cast("array<double>")
    finite = F.forall(typed, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(typed, lambda x: F.floor(x * STEPS).cast("double"))
    vectors = rows.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), whole.alias("vector"), finite.alias("finite"), is_anchor.alias("is_anchor"))
    vectors = cut_lineage(vectors.where("finite AND vec_id IS NOT NULL AND label IS NOT NULL").drop("finite"))
    widths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = widths["width"] if widths else 1
    vectors = vectors.where(F.size("vector") == width)
    stored = cut_lineage(without_idle_copies(vectors.drop("is_anchor"), ["vector", "label"], "vec_id", max(positives, negatives)))
    shards = shard_count(stored, width)

    anchors = vectors.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector").distinct()
    unbounded = anchors.select(
        "*", F.lit(None).cast(stored.schema["vec_id"].dataType).alias("positive_id"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")
    )
    near = _mined(stored, unbounded, shards, True, positives)
    near = cut_lineage(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # A score below zero leaves no room between its share and itself.
    least = F.ceil(F.col("positive_score") * least_percent / F.lit(100)).cast("double")
    windows = near.where("positive_score >= 0").join(anchors, "anchor_id")
    windows = windows.select("anchor_id", "positive_id", "label", "vector", least.alias("least"), F.col("positive_score").cast("double").alias("most"))
    found = _mined(stored, windows, shards, False, negatives)
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
