"""Exact duplicate removal that treats very frequent texts apart from the rest.

A Misra-Gries sketch (Spark's ``approx_top_k``) names the few digests that may
be frequent.  Their exact counts and winners are aggregated map-side and
broadcast, so copies of a hot text are settled where they are read.  All other
digests have few copies each and go through one ordinary shuffle.

Texts are equal when they are identical; a null text counts as empty.  Of equal
texts the row with the largest id stays; a null id is smaller than any other,
and of repeated rows with the same id and text exactly one stays.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: Counters of the sketch; a digest with more than 1 / COUNTERS of all rows is always found.
COUNTERS = 4096
#: Frequent digests that are broadcast at most.
WINNERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes as lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _frequent_winners(rows: DataFrame) -> DataFrame:
    """Exact (text_sha256, top, copies) of the frequent digests; ``top`` is the largest (doc_id, row_no)."""
    sketch = rows.agg(F.expr(f"approx_top_k(text_sha256, {WINNERS}, {COUNTERS})").alias("found"))
    candidates = sketch.select(F.inline("found")).where("count > 1").select(F.col("item").alias("text_sha256"))
    return (
        rows.join(F.broadcast(candidates), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("doc_id", "row_no")).alias("top"), F.count("*").alias("copies"))
    )


def _numbered_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_sha256, row_no), stored so that the row numbers stay the same."""
    return cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_digest(F.col(text_col)).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    rows = _numbered_digests(docs, id_col, text_col)
    winners = cut_lineage(_frequent_winners(rows))
    joined = rows.join(F.broadcast(winners), "text_sha256", "left")
    same_text = Window.partitionBy("text_sha256")
    frequent = joined.where("copies IS NOT NULL")
    others = (
        joined.where("copies IS NULL")
        .withColumn("top", F.max(F.struct("doc_id", "row_no")).over(same_text))
        .withColumn("copies", F.count("*").over(same_text))
    )
    return frequent.unionByName(others).select(
        "doc_id",
        F.col("top.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row_no") == F.col("top.row_no")).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    winners = cut_lineage(_frequent_winners(_numbered_digests(docs, id_col, text_col)))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(id_col).alias("doc_id"),
        text_digest(F.col(text_col)).alias("text_sha256"),
    )
    best_first = Window.partitionBy("text_sha256").orderBy(F.col("doc_id").desc_nulls_last())
    return (
        rows.join(F.broadcast(winners), "text_sha256", "left")
        .where(F.col("copies").isNull() | rows["doc_id"].eqNullSafe(F.col("top.doc_id")))
        .withColumn("place", F.row_number().over(best_first))
        .where("place = 1")
        .select("row.*")
    )
