"""Learner-survey analysis: which markets spend most on learning.

The base rows are respondents with complete answers in four candidate
markets; spend per month is money spent over months programming, with zero
months read as one.  Medians and quartiles are exact (linear interpolation
between neighbouring ranks) and come from ``quantiles.exact_quantiles``, which
ranks values across range-partitioned slices, so a market holding a third
of all answers is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.quantiles import exact_quantiles

# The four candidate markets.
MARKETS = ["United States of America", "India", "United Kingdom", "Canada"]


def spend_per_month(survey: DataFrame, markets: list[str] = MARKETS) -> DataFrame:
    """(country, spent_per_month) for complete answers in the candidate markets."""
    months = F.col("months_programming")
    base = survey.where(
        F.col("job_role_interest").isNotNull()
        & F.col("country_live").isNotNull()
        & months.isNotNull()
        & F.col("money_for_learning").isNotNull()
        & F.col("country_live").isin(markets)
    )
    per_month = F.col("money_for_learning") / F.when(months == 0, F.lit(1.0)).otherwise(months)
    return base.select(F.col("country_live").alias("country"), per_month.alias("spent"))


def _with_quantiles(stats: DataFrame, values: DataFrame, key: str, value: str, probs: dict) -> DataFrame:
    """Per-group aggregates joined with exact quantiles (both one row per group)."""
    q = exact_quantiles(values, key, value, probs).drop("n")
    return stats.join(q, stats[key].eqNullSafe(q[key]), "left").drop(q[key])


def market_ranking(spend: DataFrame, lo: float = 20, hi: float = 200) -> DataFrame:
    """Median, rounded mean (half to even) and respondents per market, inside lo < spend < hi."""
    kept = spend.where((F.col("spent") != 0) & (F.col("spent") > lo) & (F.col("spent") < hi))
    stats = kept.groupBy("country").agg(
        F.bround(F.avg("spent"), 0).cast("long").alias("mean"),
        F.count(F.lit(1)).alias("num_respondents"),
    )
    out = _with_quantiles(stats, kept, "country", "spent", {"median": 0.5})
    return out.select("country", "median", "mean", "num_respondents")


def zero_sensitivity(spend: DataFrame) -> DataFrame:
    """Mean and median spend per market with and without zero answers."""
    nz = F.when(F.col("spent") != 0, F.col("spent"))
    stats = spend.groupBy("country").agg(
        F.count("spent").alias("n_with_zeros"),
        F.count(nz).alias("n_without_zeros"),
        F.avg("spent").alias("mean_with_zeros"),
        F.avg(nz).alias("mean_without_zeros"),
    )
    with_zeros = _with_quantiles(stats, spend, "country", "spent", {"median_with_zeros": 0.5})
    out = _with_quantiles(
        with_zeros, spend.where(F.col("spent") != 0), "country", "spent", {"median_without_zeros": 0.5}
    )
    return out.select(
        "country", "n_with_zeros", "n_without_zeros", "mean_with_zeros", "mean_without_zeros",
        "median_with_zeros", "median_without_zeros",
    )


def nonzero_spend(spend: DataFrame) -> DataFrame:
    return spend.where(F.col("spent") != 0)


def describe_by_group(values: DataFrame, key: str = "country", value: str = "spent") -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per group."""
    stats = values.groupBy(key).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    out = _with_quantiles(stats, values, key, value, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return out.select(key, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def boxplot_stats(values: DataFrame, key: str = "country", value: str = "spent", upper_limit: float | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per group.

    The per-group quartiles are one row per group, joined back to the values
    for the conditional min, max and count; with few groups Spark broadcasts
    that table after checking its size.
    """
    if upper_limit is not None:
        values = values.where(F.col(value) < upper_limit)
    q = exact_quantiles(values, key, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    iqr = F.col("q3") - F.col("q1")
    lo_fence = F.col("q1") - 1.5 * iqr
    hi_fence = F.col("q3") + 1.5 * iqr
    v = F.col(value)
    joined = values.join(q, key)
    return joined.groupBy(key, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.count(F.when((v < lo_fence) | (v > hi_fence), v)).alias("n_outliers"),
    ).select(key, "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def histogram(values: DataFrame, value: str = "spent", bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), with empty bins included.

    The range is one aggregate row; its two numbers become literals of the
    binning expression (like a scalar subquery), so the values are binned
    and counted with a map-side combine and no join against the data.
    """
    spark = values.sparkSession
    bounds = values.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n long")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    w = (hi - lo) / bins
    idx = F.floor((F.col(value) - F.lit(lo)) / F.lit(w)).cast("int")
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1))
    counts = values.where(F.col(value).isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(w)).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def role_mentions(survey: DataFrame, id_col: str = "respondent_id", col: str = "job_role_interest") -> DataFrame:
    """One row per non-empty comma-separated piece, trimmed, with its 0-based position."""
    pieces = survey.where(F.col(col).isNotNull()).select(
        id_col, F.posexplode(F.split(F.col(col), ",", -1)).alias("mention_num", "piece")
    )
    role = F.regexp_replace("piece", r"^\s+|\s+$", "")
    return pieces.select(id_col, F.col("mention_num").cast("int"), role.alias("role")).where(F.col("role") != "")


def lump_rare(mentions: DataFrame, col: str = "role", n: int = 12, other: str = "Others") -> DataFrame:
    """Mention counts of the n most frequent values; all rarer values summed as ``other``.

    The top n come from a distributed top-k over the per-value counts, and the
    n kept names (a parameter-bounded table) are broadcast to label the rest.
    """
    counts = mentions.groupBy(col).agg(F.count(F.lit(1)).alias("n_mentions"))
    top = counts.orderBy(F.desc("n_mentions"), F.asc(col)).limit(n).select(col, F.lit(True).alias("_top"))
    labelled = counts.join(F.broadcast(top), col, "left").select(
        F.when(F.col("_top") & (F.col(col) != F.lit(other)), F.col(col)).otherwise(F.lit(other)).alias(col),
        "n_mentions",
    )
    return labelled.groupBy(col).agg(F.sum("n_mentions").alias("n_mentions"))


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Rows per distinct value and their percent of the counted rows, most frequent first."""
    rows = df.where(F.col(col).isNotNull()) if dropna else df
    counts = rows.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = rows.count()
    return counts.select(col, "n", (F.lit(100.0) * F.col("n") / F.lit(float(total))).alias("pct"))
