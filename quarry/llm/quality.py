"""Quality scores from logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbouring tokens, hashed to
``2 ** HASH_BITS`` weights.  A token is a word without its outer marks, the run of
marks after it, or a ditto sign where a word repeats the one before.  A text's
score is the sparse dot product of its feature shares with the weights.

The weights are trained with follow-the-regularised-leader updates, in parallel
on shards of a bounded labelled sample, and averaged over the shards.

Null and empty texts score by the bias alone.  Without any labelled rows every score is 0.5.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quarry.llm.batches import by_text_size
from quarry.llm.sampling import labelled_sample

HASH_BITS = 18
#: Labelled rows of each class used for fitting, and the shards they are trained in.
PER_CLASS, SHARDS = 8_000, 4
EPOCHS = 4
#: Learning rate, its offset, and the L1 and L2 penalties of the updates.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 0.05, 0.5
#: Factor on feature shares, so that a feature of every token counts as much as the bias.
SCALE = 4.0

WORD = re.compile(r"(.*?\w)?(\W*)", re.DOTALL)
DITTO = xxh64_intdigest(b"ditto") >> 1
MASK = (1 << HASH_BITS) - 1


def _codes(words: list[str]) -> np.ndarray:
    """For each word the hashes of its letters and of the marks after them; zero where there are none."""
    found = np.zeros((len(words), 2), np.int64)
    for k, word in enumerate(words):
        core, marks = WORD.fullmatch(word).groups()
        if core:
            found[k, 0] = xxh64_intdigest(core.lower()) >> 1
        if marks:
            found[k, 1] = xxh64_intdigest(marks) >> 1
    return found


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of all texts in reading order, and where each text's features begin (and the last ends)."""
    words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    codes = _codes(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy(zero_copy_only=False)]
    offsets = words.offsets.to_numpy()
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    same = np.zeros(len(codes), bool)
    same[1:] = (codes[1:, 0] == codes[:-1, 0]) & (codes[1:, 0] != 0) & (text_of[1:] == text_of[:-1])
    codes[same, 0] = DITTO
    tokens, owner = codes.ravel(), np.repeat(text_of, 2)
    owner, tokens = owner[tokens != 0], tokens[tokens != 0]
    pairs = (tokens[:-1] * 31 + tokens[1:])[owner[1:] == owner[:-1]]
    of_pair = owner[1:][owner[1:] == owner[:-1]]
    both, owners = np.concatenate([tokens, pairs]), np.concatenate([owner, of_pair])
    order = np.argsort(owners, kind="stable")
    hashed = (both[order] * -7046029254386353131) >> (64 - HASH_BITS) & MASK
    return hashed, np.searchsorted(owners[order], np.arange(len(texts) + 1))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights, the bias last, from (features, shares, label) examples by follow-the-regularised-leader updates."""
    z, n = np.zeros(MASK + 2), np.zeros(MASK + 2)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for at, share, label in examples:
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ share, -30, 30))) - label) * share
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    return weights(slice(None))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, per_class: int = PER_CLASS) -> np.ndarray:
    """Weights for the chance that a text's label is 1, fitted on a bounded sample of ``labels``.

    The sample is drawn before the texts are read, so only its ids travel to them.  Rows with a
    null label or id are not drawn.
    """
    drawn = labelled_sample(labels.where(F.col(id_col).isNotNull()), id_col, label_col, per_class)
    drawn = drawn.select(F.col(id_col).alias("drawn_id"), F.col(label_col).cast("int").alias("label"))
    rows = docs.select(F.col(id_col).alias("drawn_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "drawn_id")
    rows = rows.select(F.xxhash64(F.col("drawn_id").cast("string")).alias("draw"), "text", "label")
    rows = rows.withColumn("shard", F.pmod("draw", F.lit(SHARDS)).cast("int"))

    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in by_text_size(batches):
            found, ends = features(batch["text"])
            for row, (draw, label) in enumerate(zip(batch["draw"].to_pylist(), batch["label"].to_pylist(), strict=True)):
                at, count = np.unique(found[ends[row] : ends[row + 1]], return_counts=True)
                share = np.append(SCALE * count / max(1, count.sum()), 1.0)
                examples.append((draw, np.append(at, MASK + 1).astype(np.int32), share.astype(np.float32), label))
        examples.sort(key=lambda e: (e[0], len(e[1]), e[3]))
        if examples:
            weights = train([e[1:] for e in examples])
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["feature", "weight"])
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([1.0])], ["feature", "weight"])

    # The row of feature -1 counts the shards that had examples.
    found = rows.repartitionById(SHARDS, "shard").mapInArrow(trained, "feature long, weight double").groupBy("feature").agg(F.sum("weight").alias("weight"))
    total = found.orderBy("feature").toArrow()
    feature, weight = total["feature"].to_numpy(), total["weight"].to_numpy()
    mean = np.zeros(MASK + 2, np.float32)
    if len(feature):
        mean[feature[1:]] = weight[1:] / weight[0]
    return mean


def score_quality(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and score, the estimated chance that its label is 1."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for batch in by_text_size(batches):
            found, ends = features(batch["text"])
            sums = np.concatenate([[0.0], np.cumsum(own[found], dtype=np.float64)])[ends]
            total = SCALE * np.diff(sums) / np.maximum(np.diff(ends), 1) + own[-1]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-total)))], ["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scored, f"doc_id {kind}, score double")
