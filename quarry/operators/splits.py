"""Reproducible splits that do not depend on partitioning.

Every row gets a 64-bit hash of (seed, key) as its place in a shuffled
order.  Exact positions come from a distributed rank: the hash's top bits
pick a bucket, bucket sizes (a table bounded by the bucket count) give each
bucket's offset, and rows are numbered inside their bucket by a window
partitioned on the bucket.  The buckets grow in number with the rows, not in size.  No step gathers the table in one
task, and the result is the same for any partitioning or row order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Rows that a bucket holds, about.
BUCKET_ROWS = 50_000


def shuffle_key(keys: list[str], seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def seeded_rank(df: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """``df`` with ``_rank``: the 0-based position of each row in a seeded shuffle."""
    spark = df.sparkSession
    bits = max(3, (df.count() // BUCKET_ROWS).bit_length())
    keyed = df.withColumn("_h", shuffle_key(keys, seed)).withColumn(
        "_b", (F.shiftright("_h", 64 - bits) + F.lit(1 << (bits - 1))).cast("int")
    )
    sizes = sorted((r["_b"], r["n"]) for r in keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for b, n in sizes:
        offsets.append((b, total))
        total += n
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_b int, _offset long")
    within = F.row_number().over(Window.partitionBy("_b").orderBy("_h", *keys)) - 1
    ranked = keyed.join(F.broadcast(offset_df), "_b").withColumn("_rank", F.col("_offset") + within)
    return ranked.drop("_h", "_b", "_offset")


def exact_count(ratio: float, n: int) -> int:
    """round(ratio * n), half away from zero, computed exactly from the decimal ratio."""
    x = Fraction(str(ratio)) * n
    return int(x + Fraction(1, 2)) if x >= 0 else -int(-x + Fraction(1, 2))


def exact_split(df: DataFrame, keys: list[str], ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """``df`` with ``split`` = 'train' for exactly round(ratio * n) rows, else 'test'."""
    n = df.count()
    cut = exact_count(ratio, n)
    ranked = seeded_rank(df, keys, seed)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < cut, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_rank")


def hash_split(df: DataFrame, keys: list[str], ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """``df`` with ``split`` decided per key by its hash: about ``ratio`` train, no ranking needed."""
    u = F.pmod(shuffle_key(keys, seed), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn("split", F.when(u < ratio, F.lit("train")).otherwise(F.lit("test")))
