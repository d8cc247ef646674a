"""Schedule jobs: what each scheduled run of a daily job shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.dimensions import weekday_lookup
from quarry.session import load


def weekday_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each run's weekday; runs without a date or an article stay, with NULLs."""
    runs = load(spark, data_dir, "scheduled_runs").select("run_id", F.col("execution_date").cast("date").alias("run_date"))
    return weekday_lookup(runs, "run_date", load(spark, data_dir, "articles")).select("run_id", "run_date", "article_id", "heading")


WEEKDAY_LOOKUP_SQL = """
SELECT run_id, CAST(execution_date AS DATE) AS run_date, isodow(execution_date) AS article_id, heading
FROM scheduled_runs LEFT JOIN articles ON id = isodow(execution_date)
"""
