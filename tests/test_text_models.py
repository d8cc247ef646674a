"""Tokens, the naive Bayes filter, splits and cross-validation against brute-force versions."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import naive_bayes as nb
from quarry.operators import regression, splits

# made-up short messages for the tests, with odd rows (empty, punctuation only, mixed scripts)
MESSAGES = [
    (1, "spam", "WIN a FREE prize now!!! call 0800"),
    (2, "ham", "are we meeting for lunch?"),
    (3, "ham", "Ça va? Привет, друг_1"),
    (4, "spam", "free free FREE"),
    (5, "ham", ""),
    (6, "ham", "...!!!"),
    (7, "spam", "prize lunch"),
    (7, "spam", "prize lunch"),
]


def py_tokens(text):
    return re.findall(r"[^\W]+", text.lower())


def test_tokens(spark):
    df = spark.createDataFrame(MESSAGES, "msg_id long, label string, text string")
    got = {r["msg_id"]: r["tokens"] for r in nb.message_tokens(df).collect()}
    assert got[3] == ["ça", "va", "привет", "друг_1"]
    assert got[5] == [] and got[6] == []
    assert len(got) == 7


def test_fit_and_classify_match_python(spark):
    df = spark.createDataFrame(MESSAGES, "msg_id long, label string, text string")
    docs = nb.labelled(df)
    model = {r["token"]: (r["p_spam"], r["p_ham"]) for r in nb.fit(docs).collect()}
    uniq = {m: (lab, txt) for m, lab, txt in MESSAGES}
    counts = {"spam": Counter(), "ham": Counter()}
    for lab, txt in uniq.values():
        counts[lab].update(py_tokens(txt))
    vocab = set(counts["spam"]) | set(counts["ham"])
    n_s, n_h = sum(counts["spam"].values()), sum(counts["ham"].values())
    for w in vocab:
        assert math.isclose(model[w][0], (counts["spam"][w] + 1) / (n_s + len(vocab)))
        assert math.isclose(model[w][1], (counts["ham"][w] + 1) / (n_h + len(vocab)))
    priors = model[None]
    assert math.isclose(priors[0], 3 / 7) and math.isclose(priors[1], 4 / 7)
    got = {r["msg_id"]: r["predicted"] for r in nb.classify(nb.unique_messages(df), nb.fit(docs)).collect()}
    for m, (_, txt) in uniq.items():
        s = math.log(priors[0]) + sum(math.log(model[w][0]) for w in py_tokens(txt) if w in model)
        h = math.log(priors[1]) + sum(math.log(model[w][1]) for w in py_tokens(txt) if w in model)
        want = nb.TIE if abs(s - h) <= 1e-9 else ("spam" if s > h else "ham")
        assert got[m] == want


def test_exact_split_sizes_and_partitioning(spark):
    df = spark.range(1001).withColumnRenamed("id", "k")
    a = splits.exact_split(df, ["k"], 0.8, 5)
    b = splits.exact_split(df.repartition(7), ["k"], 0.8, 5)
    ta = {r["k"] for r in a.where("split = 'train'").collect()}
    tb = {r["k"] for r in b.where("split = 'train'").collect()}
    assert len(ta) == 801 and ta == tb
    assert a.count() == 1001
    assert splits.exact_count(0.8, 1001) == 801 and splits.exact_count(0.5, 5) == 3


def test_cross_validation_matches_numpy(spark):
    rng = np.random.default_rng(0)
    n = 200
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    y = 3 + 2 * x1 - x2 + rng.normal(scale=0.5, size=n)
    rows = [(i, float(a) if i % 17 else None, float(b), float(c)) for i, (a, b, c) in enumerate(zip(x1, x2, y))]
    df = spark.createDataFrame(rows, "id long, x1 double, x2 double, y double")
    feats = ["x1", "x2"]
    moments = regression.fold_moments(df, feats, "y", "id", 11, [2, 3])
    ranked = {r["id"]: r["_rank"] for r in splits.seeded_rank(df, ["id"], 11).collect()}
    for k in (2, 3):
        rmse, std = regression.cross_validate(moments, feats, feats, k)
        errs = []
        for f in range(k):
            tr = [r for r in rows if r[1] is not None and ranked[r[0]] * k // n != f]
            te = [r for r in rows if r[1] is not None and ranked[r[0]] * k // n == f]
            X = np.array([[1, r[1], r[2]] for r in tr])
            beta = np.linalg.lstsq(X, np.array([r[3] for r in tr]), rcond=None)[0]
            pred = np.array([[1, r[1], r[2]] for r in te]) @ beta
            errs.append(np.sqrt(np.mean((np.array([r[3] for r in te]) - pred) ** 2)))
        assert abs(rmse - round(float(np.mean(errs)), 2)) <= 0.011
        assert abs(std - round(float(np.std(errs)), 2)) <= 0.011
    assert regression.cross_validate(moments, feats, [], 2) == (None, None)


def test_collinear_drops_use_all_earlier_features():
    corr = {("a", "b"): 0.9, ("b", "c"): 0.95, ("a", "c"): 0.1, ("a", "d"): None}
    assert regression.collinear_drops(["a", "b", "c", "d"], corr, 0.8) == [False, True, True, False]


def test_target_correlation_guards(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, 2.0, 1.0), (2.0, 5.0, None, 2.0), (3.0, 5.0, None, 3.1)], "x double, const double, sparse double, y double"
    )
    got = {r["feature"]: r for r in regression.select_by_target_corr(df, ["x", "const", "sparse"], "y", 0.4).collect()}
    assert got["const"]["abs_r"] is None and got["const"]["kept"]
    assert got["sparse"]["abs_r"] is None
    assert got["x"]["abs_r"] > 0.99 and got["x"]["kept"]
    assert df.select(F.lit(1)).count() == 3


def test_correlations_from_moments_match_aggregates(spark):
    rows = [(i, float(i % 7) if i % 5 else None, float((i * 3) % 11), 2.0, float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, y double")
    feats = ["a", "b", "c"]
    moments = regression.fold_moments(df, feats, "y", "id", 3, [2])
    pairs, target = regression.correlations_from_moments(moments, feats, 2)
    direct = regression.correlation_matrix(df, feats)
    for key, r in direct.items():
        assert (r is None and pairs[key] is None) or math.isclose(r, pairs[key], rel_tol=1e-9)
    want = {r["feature"]: r["abs_r"] for r in regression.target_correlations(df, feats, "y").collect()}
    assert target["c"] is None and want["c"] is None
    assert math.isclose(abs(target["a"]), want["a"], rel_tol=1e-9)
