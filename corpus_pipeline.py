"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all rows that the stage
before kept, and returns a DataFrame with the columns of ``docs``; the last one
returns the pieces of training sequences.  ``run`` writes what each stage returns
as Parquet and hands the stored rows to the next.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import bpe, exact_dedup, language, packing, secret_scan, simhash
from quarry.session import load, output_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages."""
    return language.keep_identified(docs, language.fit_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of identical texts, keep the document with the largest id."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return simhash.keep_one_per_group(docs, shingle_words=3, distance=2)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of 4096."""
    return packing.pack_documents(docs, bpe.tokenizer_json(), end_id=2, length=4096)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each run writes to a folder of its own."""
    folder = output_path(spark, "corpus", uuid4().hex)
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
