"""The corpus operators applied to whole tables, with production parameters.

Each function takes (spark, data_dir), reads ``<data_dir>/<table>.parquet`` and
returns one row per document, page, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    bpe,
    collocations,
    embeddings,
    exact_dedup,
    labelled_pages,
    language,
    main_text,
    nearest,
    packing,
    quality,
    secret_scan,
    simhash,
)
from quarry.session import load


def id_remainder(id_col: str, parts: int) -> Column:
    """CRC-32 of the id as text, modulo ``parts``: fixes which rows are held out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, distance=2)


def _joined_spans(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per pattern, a digest of the patterns' spans, and all spans."""
    found = secret_scan.scan(load(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "random")
    kinds = F.transform("spans", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_joined_spans(base), 256).alias("base_sha256"),
        _joined_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    models = language.fit_languages(docs.where(~held_out))
    found = language.identify_languages(docs, models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of them is held out of training."""
    docs = load(spark, data_dir, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 0, F.lit(False))
    labels = load(spark, data_dir, "labels").where(~held_out).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels, "doc_id", "text", "quality"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    model = main_text.fit_main_text(labelled_pages.PAGES)
    texts = main_text.extract_main_text(load(spark, data_dir, "pages"), model)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(load(spark, data_dir, "documents"), bpe.tokenizer_json(), end_id=2, length=4096)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of links and near-duplicate group of every embedding vector."""
    return embeddings.near_duplicates(load(spark, data_dir, "embeddings"), threshold=0.95)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    coded = bpe.encode_texts(load(spark, data_dir, "documents"), bpe.tokenizer_json())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of identical texts."""
    return exact_dedup.duplicate_report(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, by inner product."""
    return nearest.nearest_neighbours(load(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, wanted=20)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in every language of the documents."""
    return collocations.collocations(load(spark, data_dir, "documents"), words=3, least=10, top=2000)
