"""SparkSession configuration and helpers for the jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # A run issues many short queries on the same tables. These settings cut per-query overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from ``settings`` or spark-submit."""
    builder = SparkSession.builder.appName("bintally")
    return builder.config(map={**_DEFAULT_SPARK_CONF, **(settings or {})}).getOrCreate()


def enable_skew_join_splitting(spark: SparkSession) -> None:
    """Let adaptive query execution split skewed join partitions even if it adds a shuffle.

    Without this, a join followed by an aggregation on the same key processes a hot key in one task.
    The extra shuffle is cheap because it only carries partial aggregates. A value already set on
    the session is not overridden.
    """
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to make use of otherwise idle cores.

    Returns the results in argument order. If any action fails, the first exception in that order
    is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
