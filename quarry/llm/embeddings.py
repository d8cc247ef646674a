"""Near-duplicate detection on embedding vectors by cosine similarity.

Spherical k-means, fitted on a bounded sample, assigns every vector to a cell.
Within a cell, blocks of vectors are multiplied with each other and pairs at or
above the threshold are links.  A vector also visits each neighbouring cell that
could hold a partner.  Two linked vectors are at most sqrt(2 - 2 * threshold)
apart, so a partner in another cell is no further away than that across the plane between
the two cells' centres.  Of a difference in many dimensions only a small share lies
along one line, so vectors visit the cells within ``SPREAD`` times its usual share.
Up to ``SPREAD`` ** 2 components this is the full distance, and no link is lost.

Equal vectors are merged first, so many copies cost one row.  Cosines are
computed in double precision.  Vectors of each length are compared among
themselves.  Those that are null, zero, or hold null or non-finite components link
with nothing and form groups of their own.  Repeated ids count as separate vectors.  An empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import cut_lineage

#: Vectors that k-means is fitted on, and its rounds.
SAMPLE, ROUNDS = 20_000, 8
#: Vectors in one block at most; a product of two blocks takes 8 * BLOCK ** 2 bytes.
BLOCK = 1024
#: How many times the usual share of a difference, one over the root of the dimensions, may lie across a plane.
SPREAD = 4.0
#: Added to the visiting distance against rounding.
SLACK = 1e-6


def comparable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(vec_id, vector): null where the vector can't be compared."""
    vector = F.col(vector_col)
    norm = F.sqrt(F.aggregate(vector.cast("array<double>"), F.lit(0.0), lambda total, x: total + x * x))
    usable = (norm > 0) & (norm < float("inf")) & ~F.isnan(norm)
    return rows.select(F.col(id_col).alias("vec_id"), F.when(usable, vector).alias("vector"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _units(vectors: np.ndarray) -> np.ndarray:
    """The vectors, as rows, with length one."""
    vectors = vectors.astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_centres(vectors: np.ndarray, cells: int, seed: int = 5) -> np.ndarray:
    """Spherical k-means: centres of length one; a centre without vectors stays where it is."""
    random = np.random.default_rng(seed)
    centres = vectors[random.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(ROUNDS):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def assign_cells(vectors: DataFrame, centres: np.ndarray, reach: float, dtype: str) -> DataFrame:
    """(cell, own, code, copies, packed): each vector in its own cell and, as a visitor, in later cells within ``reach``.

    Of two cells only the later one sees both vectors of a pair, so no pair is compared twice.
    """
    width = centres.shape[1]
    sent = vectors.sparkSession.sparkContext.broadcast(centres)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_centres = sent.value
        gaps = np.sqrt(np.maximum(2 - 2 * own_centres @ own_centres.T, 0))
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                units = _units(_rows(batch["vector"], width))
                near = units @ own_centres.T
                home = near.argmax(axis=1)
                ahead = near[np.arange(len(home)), home][:, None] - near
                visits = (ahead <= (reach + SLACK) * gaps[home]) & (np.arange(len(own_centres)) > home[:, None])
                visits[np.arange(len(home)), home] = True
                row, cell = np.nonzero(visits)
                packed = [v.tobytes() for v in _rows(batch["vector"], width).astype(dtype)]
                for k in range(0, len(row), 16 * BLOCK):
                    r, c = row[k : k + 16 * BLOCK], cell[k : k + 16 * BLOCK]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(c),
                            pa.array(home[r] == c),
                            *[batch[name].take(pa.array(r)) for name in ("code", "copies")],
                            pa.array([packed[i] for i in r], pa.binary()),
                        ],
                        ["cell", "own", "code", "copies", "packed"],
                    )

    return vectors.mapInArrow(placed, "cell long, own boolean, code long, copies long, packed binary")


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix, the first row of each one's connected part (or the row count)."""
    none = len(linked)
    rows = np.where(linked.any(axis=1), np.arange(none), none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0)
        lower = np.minimum(rows, np.where(linked, columns, none).min(axis=1))
        if (lower == rows).all():
            return rows, columns
        rows = lower


def compare_blocks(placed: DataFrame, width: int, threshold: float, dtype: str) -> DataFrame:
    """(code, other, copies): links counted per vector and block pair, and links that keep the groups connected.

    Rows with ``copies`` count linked vectors; rows with ``other`` connect two vectors.
    """
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (
        placed.join(sizes, "cell")
        .withColumn("block", F.pmod(F.xxhash64("code"), F.col("blocks")))
        .groupBy("cell", "own", "block")
        .agg(F.collect_list(F.struct("code", "copies", "packed")).alias("members"))
    )
    blocks = cut_lineage(blocks)
    left = blocks.where("own").select("cell", F.col("block").alias("block_a"), F.col("members").alias("a"))
    right = blocks.select("cell", "own", F.col("block").alias("block_b"), F.col("members").alias("b"))
    pairs = left.join(right, "cell").where("NOT own OR block_a <= block_b")

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one, two = batch["a"][row].values, batch["b"][row].values
                x, y = (_units(np.frombuffer(b"".join(m.field("packed").to_pylist()), dtype).reshape(-1, width)) for m in (one, two))
                code_x, code_y = (m.field("code").to_numpy() for m in (one, two))
                copies_x, copies_y = (m.field("copies").to_numpy() for m in (one, two))
                linked = x @ y.T >= threshold
                same_block = batch["own"][row].as_py() and batch["block_a"][row] == batch["block_b"][row]
                if same_block:
                    np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                first, of_column = _forest(linked)
                counts = [(code_x, linked @ copies_y)] + ([] if same_block else [(code_y, copies_x @ linked)])
                ties = [(code, part) for code, part in ((code_x, first), (code_y, of_column))]
                code = np.concatenate([c[n > 0] for c, n in counts] + [c[p < len(first)] for c, p in ties])
                other = np.concatenate([code_x[p[p < len(first)]] for _, p in ties])
                n = np.concatenate([n[n > 0] for _, n in counts])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(code),
                        pa.array([None] * len(n) + other.tolist(), pa.int64()),
                        pa.array(n.tolist() + [None] * len(other), pa.int64()),
                    ],
                    ["code", "other", "copies"],
                )

    return pairs.mapInArrow(multiplied, "code long, other long, copies long")


def _link_equal_lengths(vectors: DataFrame, width: int, threshold: float, dtype: str) -> DataFrame:
    """The result of ``near_duplicates`` for vectors of ``width`` components."""
    merged = vectors.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    merged = cut_lineage(merged.withColumn("code", F.monotonically_increasing_id()))
    total = merged.count()
    share = min(1.0, SAMPLE / total)
    drawn = merged.where(F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < max(1, round(share * 1_000_000)))
    sample = _units(_rows(drawn.select("vector").limit(2 * SAMPLE).toArrow()["vector"].combine_chunks(), width)) if total > BLOCK else None
    cells = max(1, round(sqrt(total) / 8))
    centres = fit_centres(sample, cells) if sample is not None and len(sample) else np.eye(1, width)
    reach = sqrt(2 - 2 * threshold) * min(1.0, SPREAD / sqrt(width))
    placed = assign_cells(merged.select("code", "copies", "vector"), centres, reach, dtype)
    found = cut_lineage(compare_blocks(placed, width, threshold, dtype))
    groups = connected_components(found.where("other IS NOT NULL").select("code", "other"))
    linked = found.where("copies IS NOT NULL").groupBy("code").agg(F.sum("copies").alias("linked"))
    labelled = (
        merged.join(groups, merged["code"] == groups["node"], "left")
        .join(linked, "code", "left")
        .select(
            "vector",
            "first_id",
            F.coalesce("component", "code").alias("component"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_vector = labelled.join(smallest, "component").select("vector", "n_links", "component_id")
    return (
        vectors.join(of_vector, "vector")
        .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    )


def near_duplicates(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id (smallest id reachable), kept (it is that id)."""
    # Components travel in the width they are stored in; cosines are computed from 64-bit ones.
    dtype = "<f4" if rows.schema[vector_col].dataType.simpleString() == "array<float>" else "<f8"
    vectors = cut_lineage(comparable_vectors(rows, id_col, vector_col))
    found = vectors.where("vector IS NULL").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    widths = vectors.where("vector IS NOT NULL").select(F.size("vector").alias("width")).distinct().collect()
    for width in sorted(row["width"] for row in widths):
        found = found.unionByName(_link_equal_lengths(vectors.where(F.size("vector") == width), width, threshold, dtype))
    return found
