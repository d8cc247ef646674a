"""Positions in a sorted table, found without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def numbered(df: DataFrame, order: list[Column], output: str) -> tuple[DataFrame, int]:
    """``df`` with each row's place in ``order``, from 0, and the number of rows.

    Rows are sorted across partitions and numbered within each, so only one count per partition
    reaches the driver.  Rows that are equal in ``order`` are numbered in any order.
    """
    placed = cut_lineage(df.repartitionByRange(*order).select("*", F.spark_partition_id().alias("_part")))
    offsets, below = [], 0
    for part, n in placed.groupBy("_part").count().orderBy("_part").collect():
        offsets += [F.lit(part), F.lit(below)]
        below += n
    if not offsets:
        return placed.withColumn(output, F.lit(None).cast("long")).drop("_part"), 0
    within = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    position = (F.create_map(*offsets)[F.col("_part")] + within).cast("long")
    return placed.withColumn(output, position).drop("_part"), below
