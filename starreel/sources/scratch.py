"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of the plan that made it, lets later
steps read single columns, and tells the optimizer its true size.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starreel.session import run_concurrently
from starreel.sources.filesystem import TemporaryFolder
from starreel.sources.tables import write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_application_folders_lock = Lock()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def shared_location(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


def application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return this application's scratch folder, which is deleted on exit."""
    parent = shared_location(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _application_folders_lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, parent)
            _application_folders[cache_key].remove_at_exit()
        return _application_folders[cache_key]


def new_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the enclosing scope or otherwise on exit."""
    folder = _scope_folder.get() or application_folder(spark)
    return f"{folder.location}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits."""
    folder = TemporaryFolder(spark, application_folder(spark).location)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back to avoid recomputation."""
    return write_table(rows, new_location(rows.sparkSession, "table"))


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_steps(
    spark: SparkSession, pipeline: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step pipeline and clean up its intermediate files.

    Each step's shuffle files are deleted as soon as its table is written. The intermediate tables
    are deleted at the end.
    """
    location = new_location(spark, "table")
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with scratch_scope(spark):
            return write_table(pipeline(), location)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
