"""Helpers for creating a Spark session, choosing partition counts and running independent steps concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance. Every job gives the same results with Spark's defaults.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``settings``, applying ``RECOMMENDED_SETTINGS`` for any keys left unset."""
    builder = SparkSession.builder.appName("ratingflow")
    if master is not None:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a stage that is much more compute-intensive than its input size suggests."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(configured_partitions or 0))


def get_partitions_for_size(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return enough partitions to split ``total_size`` by ``max_per_task``, and at least ``get_shuffle_partitions``."""
    return max(get_shuffle_partitions(spark), -(-total_size // max_per_task))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run each step in its own thread so their Spark jobs run concurrently, and return the results in order."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        # Each thread needs its own copy of the caller's local properties, because Spark mutates them per query.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
