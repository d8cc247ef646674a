"""Results against hand-computed or numpy values, whatever the session's time zone; all rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from quarry.operators import lottery, profiling, store
from quarry.operators.quantiles import exact_quantiles


def test_invoices_without_an_album_are_kept(spark):
    tracks = spark.createDataFrame([(1, 7), (2, 7), (3, None), (4, 8)], "track_id long, album_id long")
    lines = spark.createDataFrame([(10, 1), (10, 2), (11, 1), (12, 3), (13, 3), (13, 4), (14, 99)], "invoice_id long, track_id long")
    got = {tuple(r) for r in store.invoice_album_flags(lines, tracks).collect()}
    assert got == {(10, 7, "yes"), (11, 7, "no"), (12, None, "no"), (13, 8, "yes")}


def test_densities_equal_the_sum_over_all_values(spark):
    values = [0.0, 0.1, 0.1, 0.2, 50.0]
    df = spark.createDataFrame([("a", v) for v in values], "g string, v double")
    got = sorted((r["x"], r["density"]) for r in profiling.grouped_kde(df, "g", "v", 40).collect())
    h = np.std(values, ddof=1) * len(values) ** -0.2
    for x, density in got:
        expected = np.exp(-0.5 * ((x - np.array(values)) / h) ** 2).sum() / np.sqrt(2 * np.pi) / len(values) / h
        assert density == pytest.approx(expected, rel=1e-9) and density > 0


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_quantiles_with_one_value_in_half_the_rows(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    rng = np.random.default_rng(1)
    values = np.concatenate([np.full(5000, 20.0), rng.normal(20, 9, 5001)])
    rows = [("a", float(v)) for v in values] + [(None, 1.0), (None, 2.0), ("b", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r for r in exact_quantiles(df, "k", "v", {"low": 0.25, "mid": 0.5, "high": 0.9}).collect()}
    spark.conf.unset("spark.sql.exchange.reuse")
    assert [got["a"][c] for c in ("low", "mid", "high")] == pytest.approx(np.quantile(values, [0.25, 0.5, 0.9]).tolist())
    assert got[None]["mid"] == 1.5 and got[None]["n"] == 2 and "b" not in got


def test_tickets_match_draws_as_sets(spark):
    draws = spark.createDataFrame([(1, [1, 2, 3, 4, 5, 6]), (2, [1, 2, 3, 4, 5, 6]), (3, [2, 3, 4, 5, 6, 7])], "draw_number long, numbers array<int>")
    tickets = [(1, [6, 5, 4, 3, 2, 1]), (2, [7, 2, 3, 4, 5, 6]), (3, [1, 1, 2, 3, 4, 5]), (4, [1, 2, 3, 4, 5, None]), (5, None)]
    table = spark.createDataFrame(tickets, "ticket_id long, numbers array<int>")
    got = {r["ticket_id"]: r["n_matching"] for r in lottery.tickets_matching(table, draws).collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 0, 5: 0}
