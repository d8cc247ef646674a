"""Vector searches and phrase mining on small built tables, against brute force; all texts are made up."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations, hard_negatives, nearest, vector_shards

#: The columns after the first three have names that operators use themselves.
VECTORS = "vec_id long, label int, embedding array<double>, vector string, shard string, asks string, score string"


def vector_table(spark, vectors, labels=None):
    rows = [(i, None if labels is None else labels[i], v, "v", "s", "a", "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS)


def odd_vectors(rng, n):
    found = [[float(x) for x in v] for v in rng.standard_normal((n, 8))]
    found += [found[3]] * 40 + [None, [0.0] * 8, [float("nan")] * 8, [float("inf"), *[1.0] * 7], [1.0, None, *[1.0] * 6], [], [1.0, 2.0]]
    return found


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(vector_shards, "SHARD_ROWS", 100)


def test_nearest_neighbours_reach_the_recall(spark, small_shards):
    vectors = odd_vectors(np.random.default_rng(1), 600)
    vectors[5] = [30 * x for x in vectors[5]]
    got = nearest.nearest_neighbours(vector_table(spark, vectors), F.col("vec_id") % 20 == 0, wanted=10).collect()
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)]
    hits = total = 0
    for i in (i for i in usable if i % 20 == 0):
        exact = sorted((-float(np.dot(vectors[i], vectors[k])), k) for k in usable if k != i)[:10]
        mine = [r for r in got if r["query_id"] == i]
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [(-r["score"], r["vec_id"]) for r in mine] == sorted((-r["score"], r["vec_id"]) for r in mine)
        assert all(r["score"] == pytest.approx(np.dot(vectors[i], vectors[r["vec_id"]]), abs=1e-12) for r in mine)
        hits += len({k for _, k in exact} & {r["vec_id"] for r in mine})
        total += 10
    assert {r["query_id"] for r in got} == {i for i in usable if i % 20 == 0}
    assert hits >= 0.9 * total


def test_all_rows_are_found_where_few_exist(spark):
    table = vector_table(spark, [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0], [-1.0, 0.0]])
    got = nearest.nearest_neighbours(table.union(table), F.col("vec_id") == 0, wanted=20).collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(2, 1.0), (2, 1.0), (1, 0.0), (1, 0.0), (3, -1.0), (3, -1.0)]


def negatives_by_comparison(vectors, labels, step):
    whole = {i: np.floor(256 * np.array(v, float)) for i, v in enumerate(vectors) if v and len(v) == 8 and None not in v and np.isfinite(v).all() and labels[i] is not None}
    found = set()
    for i in (i for i in whole if i % step == 0):
        score = {k: int(whole[i] @ whole[k]) for k in whole if k != i}
        order = sorted(score, key=lambda k: (-score[k], k))
        for p in [k for k in order if labels[k] == labels[i]][:5]:
            fits = [k for k in order if labels[k] != labels[i] and 80 * score[p] <= 100 * score[k] <= 100 * score[p]][:5]
            found |= {(i, p, rank, k, score[p], score[k]) for rank, k in enumerate(fits, 1)}
    return found


def test_hard_negatives_equal_comparing_all_rows(spark, small_shards, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", 20)
    rng = np.random.default_rng(2)
    vectors = odd_vectors(rng, 500)
    labels = [None if i % 31 == 0 else int(rng.integers(3)) for i in range(len(vectors))]
    got = hard_negatives.hard_negatives(vector_table(spark, vectors, labels), F.col("vec_id") % 10 == 0).collect()
    assert set(map(tuple, got)) == negatives_by_comparison(vectors, labels, 10)
    assert len(got) == len(set(map(tuple, got))) > 100


def test_empty_tables_have_no_neighbours(spark):
    empty = vector_table(spark, [])
    assert nearest.nearest_neighbours(empty, F.col("vec_id") % 2 == 0).count() == 0
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 2 == 0).count() == 0
    assert nearest.nearest_neighbours(vector_table(spark, [None, [0.0]]), F.lit(True)).count() == 0


def phrases_by_counting(texts, words, least, top):
    """The result of ``collocations`` from plain counts of every phrase."""
    counts, total = {}, Counter()
    for text, lang in texts:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for mark in ".,;:!?\n\x0b\x0c\r":
            text = text.replace(mark, "\n")
        for piece in text.split("\n"):
            run = [w for w in piece.replace("\t", " ").split(" ") if w]
            total[lang or "und"] += len(run)
            for k in range(1, words + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(run[i : i + k]) for i in range(len(run) - k + 1))
    found = []
    for lang, of in counts.items():
        kept = {p: a for p, a in of.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in kept.items():
            around = [b for q, b in kept.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 50 * a for b in around):
                score, _, l, r = min((1000000 * a * a // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, n, p.decode(), -a, l, r, total[lang], -score) for n, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("words", [2, 3, 4])
@pytest.mark.parametrize("cell_bits", [4, 27])
def test_phrases_equal_plain_counts(spark, monkeypatch, words, cell_bits):
    monkeypatch.setattr(collocations, "BLOCK", 2000)
    rng = np.random.default_rng(words)
    vocabulary = ["the", "The", "old", "mill", "Été", "x y", "river.", "bank,", "a\tb", " ", "o'clock", "end\n", "🙂", "\x0b"]
    weights = np.arange(len(vocabulary), 0, -1.0) ** 2
    texts = [(" ".join(rng.choice(vocabulary, int(rng.integers(0, 60)), p=weights / weights.sum())), [None, "en", "de"][i % 3]) for i in range(300)]
    texts += [(None, "en"), ("", None), ("   ", "en"), ("...", "fr")] + [("one very common line", "en")] * 40
    docs = spark.createDataFrame([(i, t, lang, 1, "w") for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string, n int, w1 string")
    got = collocations.collocations(docs, words=words, least=5, top=30, cell_bits=cell_bits)
    assert sorted(map(tuple, got.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect())) == phrases_by_counting(texts, words, 5, 30)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_long_text_counts_in_full(spark):
    run = ["salt", "and", "bread"] * 50_000
    docs = spark.createDataFrame([(1, " ".join(run), "en")], "doc_id long, text string, lang string")
    of = Counter(pairwise(run))
    got = {r["phrase"]: r["a"] for r in collocations.collocations(docs, words=2).collect()}
    assert got == {" ".join(p): n for p, n in of.items()}


def test_rare_phrases_are_not_gathered_before_the_shuffle(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 100)
    texts = ["warm bread"] * 9 + ["cold milk"] * 10 + [f"w{i} v{i}" for i in range(300)] + [None]
    docs = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    plans, collect = [], type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda df: (plans.append(df._jdf.queryExecution().executedPlan().toString()), collect(df))[1])
    found = collocations.frequent_cells(docs, 2, 10, "text", "lang", 27)
    assert int(np.unpackbits(found).sum()) == 1
    assert len(plans) == 1 and "partial_sum" not in plans[0]
