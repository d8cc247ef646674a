"""Cleaning and feature preparation for model tables.

Statistics that steer a rewrite (most frequent values, category levels) are
computed with one aggregate and collected only when their size is bounded by
the schema or a parameter; the rewrite itself is a single ``select``.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.operators.ranks import numbered


def impute_missing(df: DataFrame, most_frequent: list[str], constants: dict | None = None) -> DataFrame:
    """Fill NULLs with each column's most frequent value (ties: smallest) or a constant.

    ``mode(c, deterministic=True)`` returns the smallest of equally frequent
    values; all modes come from one aggregate row.
    """
    fills = {}
    if most_frequent:
        row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in most_frequent]).first()
        fills.update({c: row[c] for c in most_frequent if row[c] is not None})
    fills.update(constants or {})
    cols = [
        F.coalesce(F.col(c), F.lit(fills[c])).alias(c) if c in fills else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def negative_years_employed(df: DataFrame) -> DataFrame:
    """Rows whose employment started after the application (reported before they are dropped)."""
    years = F.col("application_year") - F.col("employed_since_year")
    return df.where(years < 0)


def derive_valid_ages(df: DataFrame) -> DataFrame:
    """years_employed = application_year - employed_since_year; negative rows removed, NULL kept."""
    years = (F.col("application_year") - F.col("employed_since_year")).cast("int")
    return df.withColumn("years_employed", years).where(
        F.col("years_employed").isNull() | (F.col("years_employed") >= 0)
    )


def one_hot_columns(df: DataFrame, max_values: int = 28, columns: list[str] | None = None) -> DataFrame:
    """Replace each text column by 0/1 columns ``col_value`` when it has at most ``max_values`` levels.

    Two jobs whatever the column count: one counts distinct non-NULL values of
    every text column (a single unpivot and de-duplication), the other reads
    the levels of the columns within the limit, at most max_values per column.
    A column with more levels is dropped without flags.
    """
    text = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    levels: dict[str, list] = {c: [] for c in text}
    if text:
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("k"), F.col(f"`{c}`").alias("v")) for c in text])).alias("p")
        ).select("p.k", "p.v").where(F.col("v").isNotNull()).distinct()
        counts = {r["k"]: r["n"] for r in pairs.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
        small = [c for c in text if counts.get(c, 0) <= max_values]
        if small:
            for r in pairs.where(F.col("k").isin(small)).collect():
                levels[r["k"]].append(r["v"])
        text_kept = set(small) | {c for c in text if counts.get(c, 0) == 0}
    else:
        text_kept = set()
    flags = []
    for c in text:
        if c not in text_kept:
            continue
        for v in sorted(levels[c]):
            flags.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).cast("int").alias(f"{c}_{v}"))
    keep = [F.col(c) for c in df.columns if c not in text]
    return df.select(*keep, *flags)


def string_index(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Index a category column, most frequent value first (ties by value); NULL keeps a NULL index.

    The values are sorted across partitions and numbered within each, so only one count per partition
    reaches the driver, however many values there are.
    """
    output = output or f"{column}_index"
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("level")).count()
    places, _ = numbered(counts, [F.desc("count"), F.asc("level")], "place")
    index = places.select("level", F.col("place").cast("double").alias(output))
    return df.join(index, df[column] == index["level"], "left").drop("level")


def assemble_features(df: DataFrame, columns: list[str], output: str = "features") -> DataFrame:
    """Pack columns, in order, into a vector, returned as array<double>; any NULL gives NULL."""
    assembler = VectorAssembler(inputCols=columns, outputCol="_vec", handleInvalid="keep")
    any_null = F.lit(False)
    for c in columns:
        any_null = any_null | F.col(c).isNull()
    out = assembler.transform(df)
    return out.withColumn(output, F.when(~any_null, vector_to_array("_vec"))).drop("_vec")
