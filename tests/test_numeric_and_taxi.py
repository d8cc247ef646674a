"""Exact rounding helpers and the taxi marts on small hand-built trips."""

from __future__ import annotations

import datetime as dt
import os

from quarry.functions.numeric import floor_div, round_ratio


def trip(vendor="1", pickup=dt.datetime(2020, 1, 5, 10), payment=1, rate=1, dist=1.0, total=10.0, tip=1.0,
         passengers=1):
    return (vendor, pickup, pickup, passengers, dist, rate, "N", 132, 1, payment,
            total, 0.0, 0.5, tip, 0.0, 0.3, total, 2.5)


def test_round_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame(
        [(1005, 1000), (-1005, 1000), (2675, 1000), (5, 1000), (-4, 1000), (7, 0), (None, 3)], "n long, d long"
    )
    got = [r[0] for r in df.select(round_ratio("n", "d", 2)).collect()]
    assert got == [1.01, -1.01, 2.68, 0.01, 0.0, None, None]
    assert str(got[4]) == "0.0"


def test_floor_div_exact_for_large_values(spark):
    big = 9_007_199_254_740_993  # above 2^53
    df = spark.createDataFrame([(big, 2), (-7, 2), (7, 0)], "a long, b long")
    assert [r[0] for r in df.select(floor_div("a", "b")).collect()] == [big // 2, -4, None]
