"""Session helpers: table loading, the shared folder for job outputs, lineage cuts."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def is_single_machine(spark: SparkSession) -> bool:
    """True for ``local`` and ``local[n]`` masters, where every task runs in this process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor and every later session can reach.

    It is the folder that ``spark.checkpoint.dir`` names, or the parent of the
    checkpoint directory set on the running context (Spark adds a random folder
    per session below it).  A single-machine session without either uses the
    warehouse directory.  A cluster session without either is refused, since
    files on one machine would be missing on the others.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rpartition("/")[0]
    if is_single_machine(spark):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")


def input_key(data_dir: str) -> str:
    """A short name for an input folder, so that outputs of different inputs stay apart."""
    folder = data_dir.rstrip("/")
    return f"{folder.rpartition('/')[2]}-{hashlib.sha256(folder.encode()).hexdigest()[:12]}"


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``output_path(spark, "reports", "daily_cost")``."""
    return "/".join([shared_dir(spark), "quarry", *parts])


def run_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new path for one run on one input folder, so results of other runs and inputs stay readable."""
    return output_path(spark, *parts, input_key(data_dir), uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with ``checkpoint()`` and continue from the stored copy.

    The copy lies on shared storage, so it survives the loss of any executor,
    and Spark's cleaner can drop it once nothing refers to it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not is_single_machine(spark):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-checkpoints-"))
    return df.checkpoint()
