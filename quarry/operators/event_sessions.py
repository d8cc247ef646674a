"""User sessions cut from an event log, with the behaviour features of the bot classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Feature names and the event types they count.
COUNTED = {"item_info_events": "view", "select_item_events": "click", "make_order_events": "purchase"}
SECOND = 1_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, whatever the session time zone."""
    since = (ts - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).cast("interval second")
    return (since.cast("decimal(18,6)") * SECOND).cast("long")


def session_features(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row per session: a user's events, each at most ``gap_seconds`` after the one before.

    Exact repeats of a row count once; rows without a time or user are left out.

    Events of one user within the same ``gap_seconds`` of the clock always share a session, so they are first
    summed to one row.  Only these rows are put in order, and their number is bounded by the
    time covered, however many events a user has.
    """
    gap = gap_seconds * SECOND
    at = epoch_micros(F.col("ts"))
    rows = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).distinct()
    slots = rows.groupBy("user_id", (at - F.pmod(at, F.lit(gap))).alias("slot")).agg(
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
        F.count(F.lit(1)).alias("n_events"),
        *[F.count_if(F.col("event_type").eqNullSafe(kind)).alias(name) for name, kind in COUNTED.items()],
    )
    user = Window.partitionBy("user_id").orderBy("slot")
    since = epoch_micros(F.col("first")) - epoch_micros(F.lag("last").over(user))
    begun = slots.withColumn("begins", F.when(since <= gap, 0).otherwise(1))
    sessions = begun.withColumn("session", F.sum("begins").over(user)).groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.sum("n_events").alias("n_events"),
        F.floor((epoch_micros(F.max("last")) - epoch_micros(F.min("first"))) / SECOND).alias("duration"),
        *[F.sum(name).alias(name) for name in COUNTED],
    )
    rate = F.col("n_events") * 60 / F.greatest("duration", F.lit(1))
    return sessions.select("user_id", "session_start", "n_events", "duration", *COUNTED, rate.alias("events_per_min"))
