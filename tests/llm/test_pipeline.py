"""The corpus pipeline on a small table with copies, a made-up credential and texts in no language."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import bpe

WORDS = "the river runs past a mill where two old men sell bread and salt to people from the hills every other day".split()


def test_pipeline_keeps_one_of_each_text(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(rng.choice(WORDS) for _ in range(80)) for _ in range(30)]
    texts += [texts[0], texts[0], None, "12345", texts[1] + " password=abc123abc123"]
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p["doc_id"] for p in pieces}
    assert kept & {0, 30, 31} == {31} and not kept & {32, 33} and set(range(2, 30)) <= kept
    ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in pieces]).tolist()
    assert "abc123abc123" not in Tokenizer.from_str(bpe.tokenizer_json()).decode(ids).replace(" ", "")
