"""What must hold for every tuned or compared model, whatever the data."""

from __future__ import annotations

import json

import pytest
from pyspark.ml import PipelineModel

from quarry.plans import models
from quarry.session import load


def report_of(spark, path: str) -> dict:
    return json.loads(spark.read.json(path).first()["report"])


@pytest.mark.parametrize(
    "job, metric, grid",
    [
        (models.credit_closure_tuning, "accuracy", {"max_depth": 4, "max_bins": 3}),
        (models.credit_amount_tuning, "rmse", {"max_depth": 5, "max_bins": 4}),
        (models.session_forest_tuning, "accuracy", {"max_depth": 3, "max_bins": 3, "min_info_gain": 3}),
    ],
)
def test_one_candidate_wins(spark, small_dir, tmp_path, job, metric, grid):
    rows = job(spark, small_dir, report=str(tmp_path / "report")).collect()
    candidates = {tuple(r[c] for c in grid): r[metric] for r in rows}
    size = 1
    for column, n in grid.items():
        assert len({r[column] for r in rows}) == n
        size *= n
    assert len(rows) == len(candidates) == size
    sign = -1 if metric == "accuracy" else 1
    winner = min(candidates, key=lambda c: (sign * candidates[c], c))
    assert [tuple(r[c] for c in grid) for r in rows if r["is_best"]] == [winner]
    report = report_of(spark, str(tmp_path / "report"))
    assert (report["best"]["maxDepth"], report["best"]["maxBins"]) == winner[:2]
    assert report[f"test_{metric}"] > 0


def test_boosted_winner_is_saved(spark, small_dir, tmp_path):
    row = models.boosted_risk_tuning(spark, small_dir, str(tmp_path / "model"), str(tmp_path / "report")).first()
    trees = PipelineModel.load(str(tmp_path / "model")).stages[-1]
    assert (trees.getMaxDepth(), trees.getMaxIter(), trees.getMaxBins()) == (row["max_depth"], row["max_iter"], row["max_bins"])
    assert all(0 <= row[m] <= 1 for m in ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"))
    assert row["weighted_recall"] == pytest.approx(row["accuracy"])


def test_families_share_one_split(spark, small_dir):
    rows = models.compare_classifiers(spark, small_dir).collect()
    assert len({r["model"] for r in rows}) == len(rows) == 4
    assert all(r["error"] == pytest.approx(1 - r["accuracy"]) and 0 < r["accuracy"] <= 1 for r in rows)


def test_gains_rank_unseen_applicants(spark, mid_dir):
    rows = models.credit_closure_gains(spark, mid_dir).orderBy("decile").collect()
    used = models.models.credit_rows(load(spark, mid_dir, "loan_applicants"), "is_credit_closed", True)
    closed, n = used.agg({"label": "sum", "*": "count"}).select("sum(label)", "count(1)").first()
    assert [r["decile"] for r in rows] == list(range(1, 11))
    assert (sum(r["n_closed"] for r in rows), sum(r["n_applicants"] for r in rows)) == (closed, n)
    lowest = [r["min_probability"] for r in rows]
    assert lowest == sorted(lowest, reverse=True)
    assert rows[0]["closed_share"] > closed / n > rows[-1]["closed_share"]
