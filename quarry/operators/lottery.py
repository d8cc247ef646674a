"""Lottery history: repeated number sets and observed overlaps against the odds.

A draw's set is its six numbers, order ignored.  Overlaps between all pairs
of draws are counted without forming the pairs: every draw emits its 63
non-empty subsets, and for each subset size k the number of pairs sharing
that subset is sum over subsets of C(draws holding it, 2).  Those totals
N_k = sum over pairs of C(m, k), where m is the pair's overlap, so the
number of pairs with overlap exactly m follows by binomial inversion:
P_m = sum over k >= m of (-1)^(k-m) C(k, m) N_k.  The work is linear in the
number of draws; hot subsets (single numbers) are summed map-side.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PICKED = 6
POOL = 49
NUMBER_COLUMNS = [f"number_drawn_{i}" for i in range(1, PICKED + 1)]


def draw_sets(draws: DataFrame) -> DataFrame:
    """One row per draw_number with its sorted six numbers (copies of a draw collapse)."""
    return draws.select(
        "draw_number", F.array_sort(F.array(*[F.col(c) for c in NUMBER_COLUMNS])).alias("numbers")
    ).dropDuplicates(["draw_number"])


def set_repeats(sets: DataFrame) -> DataFrame:
    """For each draw, how many draws (itself included) drew the same set."""
    counts = sets.groupBy("numbers").agg(F.count(F.lit(1)).alias("n_matching"))
    return sets.join(counts, "numbers").select("draw_number", "numbers", "n_matching")


def tickets_matching(tickets: DataFrame, sets: DataFrame, ticket_col: str = "numbers") -> DataFrame:
    """How many past draws equal each ticket as a set, in any order; a ticket with a NULL among its numbers has none."""
    counts = sets.groupBy("numbers").agg(F.count(F.lit(1)).alias("n_matching"))
    keyed = tickets.withColumn("_key", F.array_sort(F.array_distinct(ticket_col)))
    return keyed.join(counts, keyed["_key"] == counts["numbers"], "left").select(
        *[keyed[c] for c in tickets.columns], F.coalesce("n_matching", F.lit(0)).alias("n_matching")
    )


def expected_odds(picked: int = PICKED, pool: int = POOL) -> list[tuple]:
    """(m, expected_pct, at_least_pct, one_in) for matching exactly m of the picked numbers."""
    total = comb(pool, picked)
    ways = [comb(picked, m) * comb(pool - picked, picked - m) for m in range(picked + 1)]
    rows = []
    for m in range(picked + 1):
        at_least = sum(ways[m:])
        one_in = int((2 * total + ways[m]) // (2 * ways[m]))  # half away from zero
        rows.append((m, 100.0 * ways[m] / total, 100.0 * at_least / total, one_in))
    return rows


def overlap_counts(sets: DataFrame, picked: int = PICKED) -> DataFrame:
    """(m, observed_pairs) for m = 0..picked over all unordered pairs of draws."""
    spark = sets.sparkSession
    masks = F.sequence(F.lit(1), F.lit((1 << picked) - 1))
    subsets = sets.select(F.explode(masks).alias("mask"), "numbers").select(
        F.bit_count("mask").cast("int").alias("k"),
        F.expr("filter(numbers, (x, i) -> shiftright(mask, i) & 1 = 1)").alias("subset"),
    )
    holders = subsets.groupBy("k", "subset").agg(F.count(F.lit(1)).alias("c"))
    per_k = holders.groupBy("k").agg(F.sum(F.shiftright(F.col("c") * (F.col("c") - 1), 1)).alias("nk"))
    n = sets.count()
    per_k = per_k.unionByName(spark.createDataFrame([(0, n * (n - 1) // 2)], "k int, nk long"))
    # binomial inversion: each N_k contributes (-1)^(k-m) C(k, m) N_k to every m <= k
    coef = spark.createDataFrame(
        [(k, m, (-1) ** (k - m) * comb(k, m)) for k in range(picked + 1) for m in range(k + 1)],
        "k int, m int, coef long",
    )
    pairs = per_k.join(F.broadcast(coef), "k").groupBy("m").agg(
        F.sum(F.col("coef") * F.col("nk")).alias("observed_pairs")
    )
    every_m = spark.createDataFrame([(m,) for m in range(picked + 1)], "m int")
    return every_m.join(pairs, "m", "left").select(
        "m", F.coalesce("observed_pairs", F.lit(0)).cast("long").alias("observed_pairs"), F.lit(n).alias("_n")
    )


def overlap_odds(sets: DataFrame, picked: int = PICKED, pool: int = POOL) -> DataFrame:
    """Observed pair overlaps beside the theoretical odds of matching exactly m numbers."""
    spark = sets.sparkSession
    observed = overlap_counts(sets, picked)
    odds = spark.createDataFrame(
        expected_odds(picked, pool), "m int, expected_pct double, at_least_pct double, one_in long"
    )
    all_pairs = F.col("_n") * (F.col("_n") - 1) / 2
    return observed.join(odds, "m").select(
        "m",
        "observed_pairs",
        F.when(all_pairs > 0, F.lit(100.0) * F.col("observed_pairs") / all_pairs).alias("observed_pct"),
        "expected_pct",
        "at_least_pct",
        "one_in",
    )
