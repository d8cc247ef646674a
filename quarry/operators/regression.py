"""Feature selection by correlation and k-fold cross-validated least squares.

Cross-validation runs on sufficient statistics.  One aggregate pass over the
table computes, per (fold count, fold, null pattern), the count and the cross
products of the centered columns [1, features..., target].  Every fit and
every test error is then exact linear algebra on those small matrices:
training a fold sums the other folds' matrices and solves the normal
equations; the fold's squared error is y'y - 2b'X'y + b'X'Xb on its own
matrix.  Grouping by null pattern lets any feature subset use exactly the
rows where its features are present.  So a sweep over dozens of feature sets
and fold counts costs one pass over the data, and only matrices bounded by
the number of features reach the driver.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.splits import seeded_rank


def _pairwise(x: str, y: str):
    """x and y restricted to rows where both are present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))


def _corr_expr(x: str, y: str):
    """Pearson r over rows where both are present; NULL for < 2 rows or a constant column."""
    a, b = _pairwise(x, y)
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def target_correlations(df: DataFrame, features: list[str], target: str) -> DataFrame:
    """(feature, abs_r) for each candidate, from one aggregate."""
    row = df.agg(*[F.abs(_corr_expr(f, target)).alias(f"r{i}") for i, f in enumerate(features)])
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"r{i}").alias("abs_r")) for i, f in enumerate(features)])
        ).alias("s")
    ).select("s.feature", "s.abs_r")


def select_by_target_corr(df: DataFrame, features: list[str], target: str, threshold: float = 0.4) -> DataFrame:
    """(feature, abs_r, kept): kept when abs_r >= threshold or r is undefined."""
    r = target_correlations(df, features, target)
    return r.select("feature", "abs_r", (F.col("abs_r").isNull() | (F.col("abs_r") >= threshold)).alias("kept"))


def kept_features(selection: DataFrame, order: list[str]) -> list[str]:
    """Kept feature names in table order (a list bounded by the candidate count)."""
    kept = {r["feature"] for r in selection.where("kept").select("feature").collect()}
    return [f for f in order if f in kept]


def correlation_matrix(df: DataFrame, features: list[str]) -> dict:
    """{(a, b): r} for every pair, pairwise-complete, from one aggregate."""
    pairs = list(combinations(features, 2))
    if not pairs:
        return {}
    row = df.agg(*[_corr_expr(a, b).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]).first()
    return {p: row[f"c{i}"] for i, p in enumerate(pairs)}


def collinear_drops(features: list[str], corr: dict, threshold: float = 0.8) -> list[bool]:
    """Dropped flags: |r| with any earlier feature (dropped or not) above threshold; NULL never drops."""
    flags = []
    for j, f in enumerate(features):
        hit = False
        for e in features[:j]:
            r = corr.get((e, f), corr.get((f, e)))
            if r is not None and abs(r) > threshold:
                hit = True
                break
        flags.append(hit)
    return flags


def fold_moments(
    df: DataFrame, features: list[str], target: str, key: str, seed: int, ks: list[int]
) -> dict:
    """{(k, fold, mask): moment matrix} over columns [1, features..., target], centered.

    ``mask`` has bit i set when feature i is present; rows without a target
    are left out.  Folds come from a seeded shuffle of ``key``: for k >= 2,
    fold = floor(position * k / n); for k < 2 the first half of the shuffle
    is fold 0 (train) and the rest fold 1 (test).
    """
    cols = features + [target]
    base = df.where(F.col(target).isNotNull()).select(key, *[F.col(c).cast("double").alias(c) for c in cols])
    means = base.agg(*[F.avg(c).alias(c) for c in cols]).first()
    n = base.count()
    ranked = seeded_rank(base, [key], seed)
    mask = F.lit(0)
    for i, f in enumerate(features):
        mask = mask + F.when(F.col(f).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
    centered = [F.coalesce(F.col(c) - F.lit(means[c] or 0.0), F.lit(0.0)) for c in cols]
    z = [F.lit(1.0)] + centered
    m = len(z)
    folds = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), _fold(k, n).alias("fold")) for k in ks]))
    exploded = ranked.select(folds.alias("kf"), mask.alias("mask"), *[e.alias(f"z{i}") for i, e in enumerate(z)])
    sums = [
        F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"s{i}_{j}") for i in range(m) for j in range(i, m)
    ]
    rows = exploded.groupBy(F.col("kf.k").alias("k"), F.col("kf.fold").alias("fold"), "mask").agg(*sums).collect()
    out = {}
    for r in rows:
        a = np.zeros((m, m))
        for i in range(m):
            for j in range(i, m):
                a[i, j] = a[j, i] = r[f"s{i}_{j}"]
        out[(r["k"], r["fold"], r["mask"])] = a
    return out


def _fold(k: int, n: int):
    pos = F.col("_rank")
    if k >= 2:
        return F.floor(pos * F.lit(k) / F.lit(max(n, 1))).cast("int")
    return F.when(pos < F.lit(n // 2), F.lit(0)).otherwise(F.lit(1))


def round2(x: float | None) -> float | None:
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def cross_validate(moments: dict, features: list[str], subset: list[str], k: int) -> tuple:
    """(rmse, std) of k-fold OLS with intercept on ``subset``, from fold moments; (None, None) if empty."""
    if not subset:
        return None, None
    idx = [features.index(f) for f in subset]
    need = sum(1 << i for i in idx)
    keep = [0] + [i + 1 for i in idx] + [len(features) + 1]
    per_fold: dict[int, np.ndarray] = {}
    for (kk, fold, mask), a in moments.items():
        if kk == k and (mask & need) == need:
            sub = a[np.ix_(keep, keep)]
            per_fold[fold] = per_fold.get(fold, 0) + sub
    p = len(keep) - 1
    if k >= 2:
        tests = sorted(per_fold)
    else:
        tests = [1] if 1 in per_fold else []
    errors = []
    for f in tests:
        train = sum((per_fold[g] for g in per_fold if g != f), np.zeros((p + 1, p + 1)))
        test = per_fold[f]
        if train[0, 0] == 0 or test[0, 0] == 0:
            continue
        beta = np.linalg.pinv(train[:p, :p]) @ train[:p, p]
        sse = test[p, p] - 2 * beta @ test[:p, p] + beta @ test[:p, :p] @ beta
        errors.append(float(np.sqrt(max(sse, 0.0) / test[0, 0])))
    if not errors:
        return None, None
    rmse = float(np.mean(errors))
    std = float(np.std(errors)) if k >= 2 else 0.0
    return round2(rmse), round2(std)


def correlations_from_moments(moments: dict, features: list[str], k: int) -> tuple[dict, dict]:
    """Pairwise-complete Pearson r from fold moments: ({(a, b): r}, {feature: r with target}).

    Summing a fold count's matrices over the null patterns that contain both
    columns gives exactly the rows where both are present, so correlations
    need no pass of their own.  r is None for fewer than 2 rows or a
    constant column.
    """
    p = len(features)
    by_mask: dict[int, np.ndarray] = {}
    for (kk, _fold, mask), a in moments.items():
        if kk == k:
            by_mask[mask] = by_mask.get(mask, 0) + a

    def r_of(i: int, j: int, need: int):
        total = sum((a for mask, a in by_mask.items() if (mask & need) == need), np.zeros((p + 2, p + 2)))
        n = total[0, 0]
        if n < 2:
            return None
        sa, sb = total[0, i], total[0, j]
        vaa = total[i, i] - sa * sa / n
        vbb = total[j, j] - sb * sb / n
        vab = total[i, j] - sa * sb / n
        if vaa <= 1e-12 * max(total[i, i], 1e-300) or vbb <= 1e-12 * max(total[j, j], 1e-300):
            return None
        return float(vab / np.sqrt(vaa * vbb))

    pairs = {
        (features[a], features[b]): r_of(a + 1, b + 1, (1 << a) | (1 << b))
        for a, b in combinations(range(p), 2)
    }
    target = {features[a]: r_of(a + 1, p + 1, 1 << a) for a in range(p)}
    return pairs, target
