"""Session jobs: bot-classifier metrics and density tables over session behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import event_sessions, metrics, profiling
from quarry.session import load


def grouped_kde(spark: SparkSession, data_dir: str, points: int = 1000) -> DataFrame:
    """Kernel density of events per minute per platform on a 1000-point grid."""
    return profiling.grouped_kde(load(spark, data_dir, "bot_sessions"), "platform", "events_per_min", points)


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 20.0) -> DataFrame:
    """Metrics of a rule-based bot flag (events per minute at or above a threshold) against is_bot."""
    sessions = load(spark, data_dir, "bot_sessions")
    rule = sessions.select(
        F.col("is_bot").alias("label"),
        F.when(F.col("events_per_min") >= threshold, 1).otherwise(0).alias("prediction"),
    )
    return metrics.classification_metrics(rule)


def event_session_features(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Sessions cut from the event log, with the behaviour features that the bot classifier learns from."""
    return event_sessions.session_features(load(spark, data_dir, "events"), gap_seconds)


CLASSIFICATION_METRICS_SQL = """
WITH r AS (SELECT is_bot AS y, CASE WHEN events_per_min >= 20 THEN 1 ELSE 0 END AS p FROM bot_sessions),
tot AS (SELECT COUNT(*) AS n FROM r),
c AS (SELECT y AS c, COUNT(*) AS support, COUNT(*) FILTER (WHERE y = p) AS tp FROM r GROUP BY 1),
q AS (SELECT p AS c, COUNT(*) AS predicted FROM r GROUP BY 1),
k AS (SELECT c.c, support, tp, CASE WHEN COALESCE(predicted, 0) > 0 THEN tp / predicted ELSE 0 END AS pr,
             tp / support AS rc FROM c LEFT JOIN q USING (c))
SELECT SUM(tp) / max(tot.n) AS accuracy, 1 - SUM(tp) / max(tot.n) AS error,
       SUM(support / tot.n * pr) AS weighted_precision, SUM(support / tot.n * rc) AS weighted_recall,
       SUM(support / tot.n * CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END) AS weighted_f1
FROM k, tot
"""

GROUPED_KDE_SQL = """
WITH v AS (SELECT platform, events_per_min AS v FROM bot_sessions WHERE events_per_min IS NOT NULL),
s AS (SELECT platform, COUNT(*) AS n, stddev_samp(v) * pow(COUNT(*), -0.2) AS h,
             min(v) - (max(v) - min(v)) / 2 AS lo, max(v) + (max(v) - min(v)) / 2 AS hi
      FROM v GROUP BY 1 HAVING COUNT(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT platform, n, h, CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 999 AS x FROM s, range(1000) r(i))
SELECT g.platform, g.point, g.x,
       SUM(exp(-0.5 * ((g.x - v.v) / g.h) * ((g.x - v.v) / g.h)) / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM g JOIN v ON g.platform IS NOT DISTINCT FROM v.platform
GROUP BY g.platform, g.point, g.x, g.n, g.h
"""

EVENT_SESSION_FEATURES_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
b AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
s AS (SELECT *, SUM(begins) OVER (PARTITION BY user_id ORDER BY ts) AS session FROM b),
g AS (SELECT user_id, min(ts) AS session_start, COUNT(*) AS n_events, (epoch_us(max(ts)) - epoch_us(min(ts))) // 1000000 AS duration,
             COUNT(*) FILTER (event_type = 'view') AS item_info_events, COUNT(*) FILTER (event_type = 'click') AS select_item_events,
             COUNT(*) FILTER (event_type = 'purchase') AS make_order_events
      FROM s GROUP BY user_id, session)
SELECT *, n_events * 60 / greatest(duration, 1) AS events_per_min FROM g
"""
