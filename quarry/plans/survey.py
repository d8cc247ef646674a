"""Survey jobs: advertising-market spend statistics and job-role interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import survey
from quarry.session import load


def _spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey.spend_per_month(load(spark, data_dir, "survey_answers"))


def market_ranking(spark: SparkSession, data_dir: str, lo: float = 20, hi: float = 200) -> DataFrame:
    """Median, rounded mean and respondents per market within a plausible spend band."""
    return survey.market_ranking(_spend(spark, data_dir), lo, hi).orderBy(F.desc("median"), "country")


def zero_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median spend per market with and without zero answers."""
    return survey.zero_sensitivity(_spend(spark, data_dir))


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe-style statistics of non-zero monthly spend per market."""
    return survey.describe_by_group(survey.nonzero_spend(_spend(spark, data_dir)))


def spend_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of non-zero monthly spend with counts, empty bins included."""
    return survey.histogram(survey.nonzero_spend(_spend(spark, data_dir)), "spent", bins)


def boxplot_stats(spark: SparkSession, data_dir: str, upper_limit: float | None = None) -> DataFrame:
    """Quartiles, whiskers and outlier count of non-zero monthly spend per market."""
    return survey.boxplot_stats(survey.nonzero_spend(_spend(spark, data_dir)), upper_limit=upper_limit)


def role_interest_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per job-role mention with its position in the answer."""
    return survey.role_mentions(load(spark, data_dir, "survey_answers"))


def role_interest_lumped(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Mention counts of the n most frequent roles, the rest lumped into 'Others'."""
    return survey.lump_rare(role_interest_mentions(spark, data_dir), "role", n)


def value_counts(spark: SparkSession, data_dir: str, dropna: bool = True) -> DataFrame:
    """Respondents per country of residence, as counts and percent."""
    counts = survey.value_counts(load(spark, data_dir, "survey_answers"), "country_live", dropna)
    return counts.orderBy(F.desc("n"), "country_live")


# DuckDB statements stating what the survey queries return.
_SPEND = """
  SELECT country_live AS country,
         money_for_learning / CASE WHEN months_programming = 0 THEN 1 ELSE months_programming END AS spent
  FROM survey_answers
  WHERE job_role_interest IS NOT NULL AND country_live IS NOT NULL AND months_programming IS NOT NULL
    AND money_for_learning IS NOT NULL
    AND country_live IN ('United States of America', 'India', 'United Kingdom', 'Canada')
"""

MARKET_RANKING_SQL = f"""
SELECT country, quantile_cont(spent, 0.5) AS median, CAST(round_even(avg(spent), 0) AS BIGINT) AS mean,
       COUNT(*) AS num_respondents
FROM ({_SPEND}) WHERE spent <> 0 AND spent > 20 AND spent < 200 GROUP BY 1
"""

ZERO_SENSITIVITY_SQL = f"""
SELECT country, COUNT(spent) AS n_with_zeros, COUNT(NULLIF(spent, 0)) AS n_without_zeros,
       avg(spent) AS mean_with_zeros, avg(NULLIF(spent, 0)) AS mean_without_zeros,
       quantile_cont(spent, 0.5) AS median_with_zeros, quantile_cont(NULLIF(spent, 0), 0.5) AS median_without_zeros
FROM ({_SPEND}) GROUP BY 1
"""

DESCRIBE_BY_GROUP_SQL = f"""
SELECT country, COUNT(spent) AS count, avg(spent) AS mean, stddev_samp(spent) AS std, min(spent) AS min,
       quantile_cont(spent, 0.25) AS p25, quantile_cont(spent, 0.5) AS p50, quantile_cont(spent, 0.75) AS p75,
       max(spent) AS max
FROM ({_SPEND}) WHERE spent <> 0 GROUP BY 1
"""

SPEND_HISTOGRAM_SQL = f"""
WITH v AS (SELECT spent FROM ({_SPEND}) WHERE spent <> 0),
r AS (SELECT CASE WHEN min(spent) = max(spent) THEN min(spent) - 0.5 ELSE min(spent) END AS lo,
             CASE WHEN min(spent) = max(spent) THEN max(spent) + 0.5 ELSE max(spent) END AS hi FROM v),
b AS (SELECT least(greatest(CAST(floor((spent - lo) / ((hi - lo) / 10)) AS INTEGER), 0), 9) AS bin
      FROM v, r),
c AS (SELECT bin, COUNT(*) AS n FROM b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 10) AS lower, lo + (g.bin + 1) * ((hi - lo) / 10) AS upper,
       COALESCE(c.n, 0) AS n
FROM range(10) g(bin) CROSS JOIN r LEFT JOIN c ON c.bin = g.bin
"""

BOXPLOT_STATS_SQL = f"""
WITH v AS (SELECT country, spent FROM ({_SPEND}) WHERE spent <> 0),
q AS (SELECT country, quantile_cont(spent, 0.25) AS q1, quantile_cont(spent, 0.5) AS median,
             quantile_cont(spent, 0.75) AS q3 FROM v GROUP BY 1)
SELECT q.country, q1, median, q3,
       min(spent) FILTER (WHERE spent >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(spent) FILTER (WHERE spent <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE spent < q1 - 1.5 * (q3 - q1) OR spent > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (country) GROUP BY q.country, q1, median, q3
"""

ROLE_INTEREST_MENTIONS_SQL = """
WITH p AS (
  SELECT respondent_id, string_split(job_role_interest, ',') AS arr FROM survey_answers
  WHERE job_role_interest IS NOT NULL),
e AS (SELECT respondent_id, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS mention_num,
             regexp_replace(unnest(arr), '^\\s+|\\s+$', '', 'g') AS role FROM p)
SELECT respondent_id, mention_num, role FROM e WHERE role <> ''
"""

ROLE_INTEREST_LUMPED_SQL = f"""
WITH m AS ({ROLE_INTEREST_MENTIONS_SQL}),
c AS (SELECT role, COUNT(*) AS n FROM m GROUP BY 1),
r AS (SELECT role, n, row_number() OVER (ORDER BY n DESC, role ASC) AS rk FROM c)
SELECT CASE WHEN rk <= 12 THEN role ELSE 'Others' END AS role, CAST(SUM(n) AS BIGINT) AS n_mentions FROM r GROUP BY 1
"""

VALUE_COUNTS_SQL = """
SELECT country_live, COUNT(*) AS n, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM survey_answers WHERE country_live IS NOT NULL GROUP BY 1
"""
