"""Lottery jobs: repeated sets in the draw history and overlap odds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import lottery
from quarry.session import load


def draw_set_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each draw, the number of draws that produced the same six numbers."""
    return lottery.set_repeats(lottery.draw_sets(load(spark, data_dir, "lottery_draws")))


def draw_overlap_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed overlaps between pairs of past draws beside the odds of matching m numbers."""
    return lottery.overlap_odds(lottery.draw_sets(load(spark, data_dir, "lottery_draws")))


def ticket_match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player's ticket, the number of past draws that produced the same numbers."""
    sets = lottery.draw_sets(load(spark, data_dir, "lottery_draws"))
    return lottery.tickets_matching(load(spark, data_dir, "lottery_tickets"), sets).select("ticket_id", "n_matching")


# DuckDB statements stating what the lottery queries return; the overlap
# statement enumerates every pair, which is fine for a check at small sizes.
_SETS = """
  SELECT DISTINCT draw_number,
         list_sort([number_drawn_1, number_drawn_2, number_drawn_3, number_drawn_4, number_drawn_5,
                    number_drawn_6]) AS numbers
  FROM lottery_draws
"""

DRAW_SET_REPEATS_SQL = f"""
WITH s AS ({_SETS})
SELECT draw_number, numbers, COUNT(*) OVER (PARTITION BY numbers) AS n_matching FROM s
"""

DRAW_OVERLAP_ODDS_SQL = f"""
WITH s AS ({_SETS}),
p AS (SELECT len(list_intersect(a.numbers, b.numbers)) AS m
      FROM s a JOIN s b ON a.draw_number < b.draw_number),
c AS (SELECT m, COUNT(*) AS n FROM p GROUP BY 1),
tot AS (SELECT COUNT(*) * (COUNT(*) - 1) / 2 AS pairs FROM s),
w AS (SELECT m, CAST(m AS INTEGER) AS mi, CAST(ways AS DOUBLE) AS ways
      -- tickets matching exactly m of six drawn numbers: C(6, m) * C(43, 6 - m)
      FROM (VALUES (0, 6096454), (1, 5775588), (2, 1851150), (3, 246820), (4, 13545), (5, 258), (6, 1)) v(m, ways))
SELECT w.mi AS m, COALESCE(c.n, 0) AS observed_pairs, 100.0 * COALESCE(c.n, 0) / tot.pairs AS observed_pct,
       100.0 * w.ways / 13983816 AS expected_pct,
       100.0 * (SELECT SUM(w2.ways) FROM w w2 WHERE w2.m >= w.m) / 13983816 AS at_least_pct,
       CAST(round(13983816 / w.ways) AS BIGINT) AS one_in
FROM w CROSS JOIN tot LEFT JOIN c ON c.m = w.m
"""

TICKET_MATCH_COUNT_SQL = f"""
WITH s AS ({_SETS})
SELECT ticket_id,
       (SELECT COUNT(*) FROM s WHERE s.numbers = list_sort(list_distinct(t.numbers))) AS n_matching
FROM lottery_tickets t
"""
