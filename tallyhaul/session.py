"""Helpers for creating a local Spark session and running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16


def get_local_session(
    cores: int = 8, memory: str = "8g", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a local session. On a cluster, use the session that ``spark-submit`` configures instead."""
    defaults = {
        "spark.driver.memory": memory,
        # A single report compiles more classes than the default codegen cache holds.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("tallyhaul")
    return builder.config(map={**defaults, **(conf or {})}).getOrCreate()


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run ``job`` on each item concurrently, in the caller's job group, so that small jobs are not blocked."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
