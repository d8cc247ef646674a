"""Table profiling: null and cardinality profiles, and grouped density tables.

Each profile is one pass over the data whatever the column count: all
per-column counts are computed in a single aggregate (or a single unpivot
and aggregate), and only the one-row-per-column result is reshaped.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType


def _null_test(df: DataFrame, name: str, nan_is_null: bool):
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if nan_is_null and isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame, nan_is_null: bool = True) -> DataFrame:
    """(column_name, data_type, null_count, null_pct) for every column, from one aggregate."""
    spark = df.sparkSession
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_null_test(df, c, nan_is_null)).alias(f"_n{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    types = spark.createDataFrame(
        [(i, c, df.schema[c].dataType.simpleString()) for i, c in enumerate(df.columns)],
        "i int, column_name string, data_type string",
    )
    stacked = one.select(
        "_rows",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("i"), F.col(f"_n{i}").alias("n")) for i in range(len(df.columns))])
        ).alias("s"),
    ).select("_rows", "s.i", F.col("s.n").alias("null_count"))
    return stacked.join(F.broadcast(types), "i").select(
        "i",
        "column_name",
        "data_type",
        "null_count",
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_pct"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Columns holding at least one NULL (NaN counts as NULL), with type, count and percent."""
    return null_counts(df, nan_is_null=True).where(F.col("null_count") > 0).drop("i")


def drop_sparse_columns(df: DataFrame, max_pct: float = 15.0, patterns: list[str] | None = None) -> DataFrame:
    """Per column: null percent and whether it is kept.

    A column is dropped when its null percent exceeds ``max_pct``, or when its
    name contains one of ``patterns`` and it holds any NULL.
    """
    counts = null_counts(df, nan_is_null=False)
    kept = F.col("null_pct") <= F.lit(float(max_pct))
    for p in patterns or []:
        kept = kept & ~(F.col("column_name").contains(p) & (F.col("null_pct") > 0))
    return counts.select("column_name", "null_pct", kept.alias("kept"))


def cardinality_profile(df: DataFrame) -> DataFrame:
    """Distinct non-NULL values of each string column.

    The string columns are unpivoted into (column, value) pairs, de-duplicated
    (map-side first) and counted per column: one shuffle for all columns.
    """
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text:
        return df.sparkSession.createDataFrame([], "column_name string, n_distinct long")
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").alias("v")) for c in text])
        ).alias("p")
    ).select(F.col("p.k").alias("column_name"), F.col("p.v").alias("v"))
    distinct = pairs.where(F.col("v").isNotNull()).distinct()
    counted = distinct.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    every = df.sparkSession.createDataFrame([(c,) for c in text], "column_name string")
    return every.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")
    )


def grouped_kde(df: DataFrame, group: str, value: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = sample deviation x n^(-1/5); the grid spans half the range
    past each end.  Values are first collapsed to (group, value, count), so
    repeats cost nothing.  Each distinct value adds its kernel to every grid
    point, and the sums are formed map-side, so at most groups x points rows of
    each task are shuffled.  Groups with fewer than 2 values or zero deviation
    are left out.
    """
    v = F.col(value)
    stats = (
        df.where(v.isNotNull())
        .groupBy(group)
        .agg(
            F.count(v).alias("n"),
            F.stddev_samp(v).alias("s"),
            F.min(v).alias("vmin"),
            F.max(v).alias("vmax"),
        )
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .select(
            group,
            "n",
            (F.col("s") * F.pow(F.col("n"), F.lit(-0.2))).alias("h"),
            (F.col("vmin") - (F.col("vmax") - F.col("vmin")) / 2).alias("lo"),
            (F.col("vmax") + (F.col("vmax") - F.col("vmin")) / 2).alias("hi"),
        )
        .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    )
    counts = df.where(v.isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("c"))
    joined = counts.join(stats, counts[group].eqNullSafe(stats[group])).drop(stats[group])
    spread = joined.select(
        group, value, "c", "n", "h", "lo", "step",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    )
    x = F.col("lo") + F.col("point") * F.col("step")
    z = (x - v) / F.col("h")
    kernel = F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    summed = spread.groupBy(group, "point").agg(F.sum(F.col("c") * kernel).alias("k"))
    grid = stats.select(group, "n", "h", "lo", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    out = grid.join(summed, [grid[group].eqNullSafe(summed[group]), grid["point"] == summed["point"]], "left")
    return out.select(
        grid[group],
        grid["point"].cast("int").alias("point"),
        (F.col("lo") + grid["point"] * F.col("step")).alias("x"),
        (F.coalesce(F.col("k"), F.lit(0.0)) / (F.col("n") * F.col("h"))).alias("density"),
    )
