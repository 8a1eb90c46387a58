"""SparkSession setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning for large runs. These settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("starreel")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Results are returned in the order of ``jobs``. If a job fails, its exception is raised after
    the remaining jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
