"""Track rankings, returning customers, trip and session audits, rate calendars and gains on built rows, worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import event_sessions, models

LINES = "invoice_line_id long, invoice_id long, track_id long, unit_price double, quantity int"
TRIPS = "vendor_id string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, total_amount double"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_sessions_end_after_the_gap(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    log = [
        (1, "2020-03-07 23:50:00", 7, "view"), (1, "2020-03-07 23:50:00", 7, "view"), (1, "2020-03-07 23:50:00", 7, "click"),
        (2, "2020-03-08 00:20:00", 7, "purchase"), (3, "2020-03-08 00:50:00.000001", 7, None), (4, "2020-03-08 02:30:00.5", 7, "View"),
        (5, "2020-03-08 02:31:00.4", 7, "click"), (6, "1969-12-31 23:59:59", 8, "view"), (7, "1970-01-01 00:00:00", 8, "view"),
        (8, None, 8, "view"), (9, "2020-01-01 00:00:00", None, "view"),
    ]
    events = spark.createDataFrame([(i, t and at(t), u, k) for i, t, u, k in log], "event_id long, ts timestamp_ntz, user_id long, event_type string")
    got = sorted(tuple(r) for r in event_sessions.session_features(events).collect())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [
        (7, at("2020-03-07 23:50:00"), 3, 1800, 1, 1, 1, 0.1),
        (7, at("2020-03-08 00:50:00.000001"), 1, 0, 0, 0, 0, 60.0),
        (7, at("2020-03-08 02:30:00.5"), 2, 59, 0, 1, 0, 120 / 59),
        (8, at("1969-12-31 23:59:59"), 2, 1, 2, 0, 0, 120.0),
    ]


def test_gains_of_a_known_ranking(spark):
    rows = spark.range(23).select(F.col("id").alias("k"), (F.col("id") < 5).cast("double").alias("label"), (1 - F.floor(F.col("id") / 2) / 20).alias("probability"))
    got = models.gains(rows.repartition(5), "k").orderBy("decile").collect()
    assert [r["n_applicants"] for r in got] == [3, 3, 3] + [2] * 7
    assert [r["n_closed"] for r in got] == [3, 2] + [0] * 8
    assert [r["captured_share"] for r in got] == [0.6] + [1.0] * 9
    assert got[0]["min_probability"] == 0.95 and got[1]["closed_share"] == pytest.approx(2 / 3)
