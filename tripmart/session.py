"""A SparkSession configured for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from measured
# sizes (broadcasting small sides, splitting skewed partitions, coalescing
# small ones); zone-less timestamps stay zone-less.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def at_once(*steps: Callable) -> list:
    """Run steps that start Spark jobs at the same time, as small jobs mostly wait; returns their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def keep_unions_apart(spark: SparkSession) -> None:
    """Let Spark append the tables of a union, however each of them is partitioned.

    It would otherwise line up partitions of joins on one key, and fails if
    adaptive execution has since given one of these joins more partitions.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(app: str = "tripmart", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests."""
    b = SparkSession.builder.master(f"local[{cores}]").appName(app)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.ui.enabled", "false")
    for k, v in JOB_SETTINGS.items():
        b = b.config(k, v)
    return b.getOrCreate()
