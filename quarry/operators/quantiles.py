"""Exact per-group quantiles without holding a group in one task.

Rows are first counted per (group, value), so a frequent value is one row.  Each
group's values are then cut into slices at approximate quantiles; which slice a
value belongs to depends on the value alone.  Running sums of the counts, first
over the slices of a group and then within each slice, give the ranks that every
value covers.  A quantile interpolates between the values at the two ranks
around q * (n - 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Slices that a group's values are cut into, about.
SLICES = 200


def exact_quantiles(df: DataFrame, key: str, value: str, probs: dict[str, float]) -> DataFrame:
    """(key, n, <name> for each name -> q) with linearly interpolated exact quantiles.

    Groups with no non-NULL value are absent.  ``key`` may hold NULL, which
    forms its own group.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.col(key).alias("_k"), F.col(value).cast("double").alias("_v"))
    counts = rows.groupBy("_k", "_v").agg(F.count(F.lit(1)).alias("_c"))
    shares = [k / SLICES for k in range(1, SLICES)]
    bounds = counts.groupBy(F.col("_k").alias("_bk")).agg(F.percentile_approx("_v", shares, 10 * SLICES).alias("_bounds"))
    sliced = counts.join(bounds, F.col("_k").eqNullSafe(F.col("_bk"))).select(
        "_k", "_v", "_c", F.size(F.filter("_bounds", lambda b: b < F.col("_v"))).alias("_slice")
    )
    sizes = sliced.groupBy(F.col("_k").alias("_sk"), F.col("_slice").alias("_s")).agg(F.sum("_c").alias("_size"))
    sizes = sizes.select(
        "_sk", "_s",
        (F.sum("_size").over(Window.partitionBy("_sk").orderBy("_s")) - F.col("_size")).alias("_offset"),
        F.sum("_size").over(Window.partitionBy("_sk")).alias("_n"),
    )
    within = Window.partitionBy("_k", "_slice").orderBy("_v")
    ranked = (
        sliced.withColumn("_sum", F.sum("_c").over(within))
        .join(sizes, F.col("_k").eqNullSafe(F.col("_sk")) & (F.col("_slice") == F.col("_s")))
        .withColumn("_end", F.col("_offset") + F.col("_sum"))
    )

    def at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c")), F.col("_v")))

    aggs = []
    for name, q in probs.items():
        place = (F.col("_n") - 1) * F.lit(float(q))
        low, high = at(F.floor(place)), at(F.ceil(place))
        aggs.append((low + (high - low) * F.first(place - F.floor(place))).alias(name))
    return ranked.groupBy("_k").agg(F.first("_n").alias("n"), *aggs).withColumnRenamed("_k", key)
