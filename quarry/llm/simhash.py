"""Near-duplicate detection on 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``distance`` bits are linked, and linked
documents form groups.  Links are found by the generalised pigeonhole
principle: the 64 bits are divided into m groups with one threshold each, and
when the thresholds sum to distance - m + 1 every linked pair agrees within the
threshold of at least one group.  Correlated bits share a group, and dynamic
programming picks the thresholds (-1 skips a group) that keep the estimated
number of index rows and candidates smallest.  Each candidate is verified by
the full bit distance, so the plan only affects speed, never the links.

Equal fingerprints are merged before the search, so copies cost one row.
A null text counts as empty; a text without words has fingerprint zero and is
linked like any other.  Repeated ids are treated as one document with several
fingerprints.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.components import connected_components
from quarry.session import cut_lineage

BITS = 64
SEED = 42
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16
#: Estimated cost of comparing one candidate pair, in index rows.
PAIR_COST = 0.02


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; a bit is 1 if set in over half of their hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span], ends[span:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), BLOCK):
        cuts = zip(starts[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist(), strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(doc_id, code): the fingerprint's 64 bits as a signed long."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "code"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"doc_id {kind}, code long")


def bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of codes, and how many of them have both bit i and bit j set (64 x 64)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = np.ascontiguousarray(batch.column("code").to_numpy(zero_copy_only=False))
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += len(bits)
            both += bits.T @ bits
        cells = np.append(both.ravel().astype(np.int64), total)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "n"])

    cells = codes.select("code").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():
        found[cell] = n
    return int(found[-1]), found[:-1].reshape(BITS, BITS)


def correlated_groups(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of near-equal size that hold correlated bits together."""
    rate = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(rate * (1 - rate), 1e-12))
    strength = np.abs(both / max(total, 1) - np.outer(rate, rate)) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for k in range(parts):
        group = [max(left, key=lambda b: strength[b, left].sum())]
        left.remove(group[0])
        while len(group) < (BITS + parts - 1 - k) // parts:
            group.append(max(left, key=lambda b: strength[b, group].sum()))
            left.remove(group[-1])
        groups.append(group)
    return groups


def near_rates(total: int, both: np.ndarray, group: list[int], most: int) -> list[float]:
    """The estimated share of code pairs that differ in at most 0, 1, ... ``most`` bits of ``group``.

    The differences are taken as a Markov chain along the group, with the
    pairwise rates that the counts over all codes give.
    """
    n = max(total, 1)

    def differ(i: int, j: int) -> np.ndarray:
        """Rates of (bit i differs, bit j differs) for two random codes."""
        p11 = both[i, j] / n
        p10, p01 = both[i, i] / n - p11, both[j, j] / n - p11
        p00 = 1 - p11 - p10 - p01
        yes_yes = 2 * (p11 * p00 + p10 * p01)
        yes_no, no_yes = 2 * (p11 * p01 + p10 * p00), 2 * (p11 * p10 + p01 * p00)
        return np.array([[1 - yes_yes - yes_no - no_yes, no_yes], [yes_no, yes_yes]])

    first = differ(group[0], group[0])
    state = np.zeros((2, most + 2))
    state[0, 0], state[1, 1] = first[0, 0], first[1, 1]
    for i, j in zip(group, group[1:], strict=False):
        joint = differ(i, j)
        step = joint / np.maximum(joint.sum(axis=1, keepdims=True), 1e-12)
        same, other = step[:, 0] @ state, step[:, 1] @ state
        state = np.stack([same, np.concatenate([[0], other[:-1]])])
        state[1, -1] += other[-1]
    return np.cumsum(state.sum(axis=0))[: most + 1].tolist()


@dataclass(frozen=True)
class ProbePlan:
    """Bit groups with their thresholds, and the estimated cost in index rows."""

    groups: list[list[int]]
    thresholds: list[int]
    cost: float


def allocate(total: int, both: np.ndarray, groups: list[list[int]], distance: int) -> ProbePlan:
    """Thresholds that sum to distance - m + 1 at the least estimated cost, by dynamic programming."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        rates = near_rates(total, both, group, distance)
        cost = {-1: 0.0}
        for t in range(min(distance, len(group)) + 1):
            probes = sum(comb(len(group), k) for k in range(t + 1))
            cost[t] = total * probes + PAIR_COST * rates[t] * total * total / 2
        longer: dict[int, tuple[float, list[int]]] = {}
        for used, (so_far, chosen) in best.items():
            for t, more in cost.items():
                if so_far + more < longer.get(used + t, (inf, []))[0]:
                    longer[used + t] = so_far + more, [*chosen, t]
        best = longer
    cost, thresholds = best[distance - len(groups) + 1]
    return ProbePlan(groups, thresholds, cost)


def plan_probes(codes: DataFrame, distance: int) -> ProbePlan:
    """The cheapest plan over several numbers of groups, from counts over all codes."""
    total, both = bit_statistics(codes)
    return min(
        (allocate(total, both, correlated_groups(total, both, m), distance) for m in range(1, distance + 3)),
        key=lambda plan: plan.cost,
    )


def _signed(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_codes(codes: DataFrame, distance: int, plan: ProbePlan) -> DataFrame:
    """(code_a, code_b): every pair of different codes within ``distance`` bits, code_a < code_b."""
    probes = []
    for part, (group, threshold) in enumerate(zip(plan.groups, plan.thresholds, strict=True)):
        for flips in range(threshold + 1):
            probes += [(part, _signed(group), _signed(list(c))) for c in combinations(group, flips)]
    probe_rows = F.array(*[F.struct(F.lit(p).alias("part"), (F.col("code").bitwiseAND(F.lit(g)).bitwiseXOR(F.lit(x))).alias("key")) for p, g, x in probes])
    exact_rows = F.array(*[F.struct(F.lit(p).alias("part"), F.col("code").bitwiseAND(F.lit(g)).alias("key")) for p, g, x in probes if x == 0])
    left = codes.select(F.col("code").alias("code_a"), F.inline(probe_rows))
    right = codes.select(F.col("code").alias("code_b"), F.inline(exact_rows))
    near = (F.col("code_a") < F.col("code_b")) & (F.expr("bit_count(code_a ^ code_b)") <= distance)
    return left.join(right, ["part", "key"]).where(near).select("code_a", "code_b").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id among the documents reachable over
    links, the document itself included.
    """
    rows = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    codes = cut_lineage(rows.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_codes(codes, distance, plan_probes(codes, distance)))
    labelled = codes.join(groups, codes["code"] == groups["node"], "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_code = labelled.join(smallest, "component").select("code", "component_id")
    return rows.join(of_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group; rows with a null id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, distance)
    dropped = found.where("doc_id != component_id").select(F.col("doc_id").alias("dropped_id")).distinct()
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
