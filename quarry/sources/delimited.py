"""Delimited text without quoting: free text with stray quotes survives intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_tsv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headerless 'col1 TAB col2 ...' lines, written as plain text."""
    df.select(F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])).write.mode(
        "overwrite"
    ).text(path)


def read_tsv(spark: SparkSession, path: str, schema_ddl: str) -> DataFrame:
    """Read tab-separated lines under a declared schema, splitting at the first tabs only.

    Quote characters carry no meaning, an empty field is the empty string,
    and a line never spans two records.
    """
    fields = spark.createDataFrame([], schema_ddl).schema.fields
    parts = F.split(F.col("value"), "\t", len(fields))
    return spark.read.text(path).select(
        *[parts.getItem(i).cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]
    )
