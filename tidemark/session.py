"""SparkSession setup for the CLI and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rolling windows cost far more per byte than AQE assumes when coalescing small partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Tables have at most one partition per day or hour, so listing on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tidemark").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Results are returned in step order. All steps finish before the first error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session that inherits the config of ``spark`` and applies ``settings``, leaving ``spark`` intact."""
    session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in (*inherited_settings, *settings.items()):
        session.conf.set(key, value)
    return session
