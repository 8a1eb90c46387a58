"""Versioned Parquet tables with atomic multi-table commits (write-audit-publish).

::

    <location>/tables/<table>/<write id>/part-*.parquet
    <location>/versions/<number>.json

Data is always written to new folders. Each version has a manifest that lists the paths of every
table, and creating it is the single step that commits a change. If a job fails before that step,
readers stay on the previous version and the job can be rerun without cleanup.

This module never deletes data files, so readers of older versions are unaffected.
:meth:`Store.unused_folders` lists the folders that a retention job can remove.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from starreel.operators.joins import lookup
from starreel.schema import STAR, Table
from starreel.session import run_concurrently
from starreel.sources.filesystem import Folder
from starreel.sources.scratch import scratch_scope
from starreel.sources.tables import empty_table, table_like
from starreel.warehouse import Warehouse

# A data file's path relative to the store is tables/<table>/<write id>/<file>.
_FILE_DEPTH = 4

SMALL_FILE_BYTES = 16 * 2**20

_CLUSTERED = {table.name: table for table in STAR if table.clustering}


class ConcurrentPublishError(RuntimeError):
    """Another job published during this transaction. Nothing was committed; retry the job."""


def _version_file(version: int) -> str:
    return f"versions/{version:010d}.json"


class Snapshot:
    """A view of the tables at a given version. Version 0 is the empty store."""

    def __init__(self, spark: SparkSession, folder: Folder, version: int):
        self.spark = spark
        self.version = version
        self._folder = folder
        manifest = (
            json.loads(folder.read_text(_version_file(version))) if version else {}
        )
        self._paths: dict[str, list[str]] = manifest.get("tables", {})
        self._batches: dict[str, int] = manifest.get("batches", {})

    @property
    def table_names(self) -> list[str]:
        return sorted(self._paths)

    def locations(self, table_name: str) -> list[str]:
        """Return the paths of a table's Parquet files and folders, readable by external tools."""
        return self._absolute(self._paths.get(table_name, []))

    def read(self, table: Table) -> DataFrame:
        """Read a table, returning an empty DataFrame if it has never been written."""
        return self._read(table, self._paths.get(table.name, []))

    def read_as_written(self, table_name: str) -> DataFrame:
        """Read a table, such as a report, using the merged schema of its files."""
        if not self._paths.get(table_name):
            raise LookupError(f"{self._folder.location} has no data for {table_name}")
        return self.spark.read.parquet(*self.locations(table_name), mergeSchema=True)

    def warehouse(self) -> Warehouse:
        """Return a point-in-time view of the star schema, isolated from later changes."""
        paths = dict(self._paths)
        return Warehouse(lambda table: self._read(table, paths.get(table.name, [])))

    def has_batch(self, stream_name: str, batch_id: int) -> bool:
        """Return whether this version already includes a streaming batch."""
        return batch_id <= self._batches.get(stream_name, -1)

    def _absolute(self, paths: list[str]) -> list[str]:
        return [f"{self._folder.location}/{path}" for path in paths]

    def _read(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, table)
        return self.spark.read.schema(table.ddl).parquet(*self._absolute(paths))


class Draft(Snapshot):
    """The uncommitted next version. It reads its own writes, which other readers cannot see.

    Different tables may be modified from different threads.
    """

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        self._paths.setdefault(table.name, [])

    def clear(self, table: Table) -> None:
        self._paths[table.name] = []

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self._paths[table.name] = [self._write(table, df)]
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return only the new rows, read back from storage."""
        path = self._write(table, df)
        self._paths[table.name] = [*self._paths.get(table.name, []), path]
        return self._read(table, [path])

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``, a materialized single-column DataFrame."""
        self._rewrite(table, keys, additions=None)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert a materialized DataFrame, matching rows on the table's key."""
        self._rewrite(table, df.select(table.key), df.select(table.columns))

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact each table's small files, leaving large files untouched."""
        for name in self.table_names:
            if len(self._paths[name]) < 2:
                continue
            listing = self.spark.read.format("binaryFile").load(self.locations(name))
            file_sizes = dict(
                listing.select(_relative_path("path"), "length").collect()
            )
            small_files = sorted(
                file for file, size in file_sizes.items() if size < small_bytes
            )
            if len(small_files) > 1:
                df = self.spark.read.parquet(
                    *self._absolute(small_files), mergeSchema=True
                )
                table = _CLUSTERED.get(name) or table_like(name, df)
                merged_path = self._write(
                    table, df if table.clustering else df.hint("rebalance")
                )
                self._paths[name] = [
                    *sorted(file_sizes.keys() - small_files),
                    merged_path,
                ]

    def restore(self, version: int) -> None:
        """Restore all tables to an earlier version without copying data."""
        self._paths = Snapshot(self.spark, self._folder, version)._paths

    def mark_batch(self, stream_name: str, batch_id: int) -> None:
        """Record a streaming batch ID in the same commit as its data, to detect replays."""
        self._batches[stream_name] = batch_id

    def publish(self) -> None:
        manifest = json.dumps(
            {"tables": self._paths, "batches": self._batches}, indent=1
        )
        try:
            self._folder.create_file(_version_file(self.version + 1), manifest.encode())
        except FileExistsError as error:
            raise ConcurrentPublishError(
                f"{error} was published by another job"
            ) from error

    def _write(self, table: Table, df: DataFrame) -> str:
        path = f"tables/{table.name}/{uuid4().hex}"
        cast_exprs = [f"CAST(`{field.name}` AS {field.type})" for field in table.fields]
        df = df.selectExpr(*cast_exprs)
        if cluster_columns := table.clustering:
            df = df.repartitionByRange(*cluster_columns).sortWithinPartitions(
                *cluster_columns
            )
        df.write.parquet(f"{self._folder.location}/{path}")
        return path

    def _rewrite(
        self, table: Table, keys: DataFrame, additions: DataFrame | None
    ) -> None:
        """Rewrite only the files matching ``keys`` (copy-on-write) to keep small changes cheap."""
        (join_key,) = keys.columns
        existing_df = self.read(table)
        files = {
            "/".join(file.split("/")[-_FILE_DEPTH:])
            for file in existing_df.inputFiles()
        }
        affected_files = (
            _find_files_with_keys(existing_df, keys, table.key) if files else set()
        )
        if not affected_files:
            if additions is not None:
                self.append(table, additions)
            return
        df = self._read(table, sorted(affected_files))
        df = lookup(df, keys, join_key, row_id=table.key, how="left_anti")
        if additions is not None:
            df = df.unionByName(additions)
        self._paths[table.name] = [
            *sorted(files - affected_files),
            self._write(table, df),
        ]


def _relative_path(uri_col: str) -> Column:
    return substring_index(uri_col, "/", -_FILE_DEPTH)


def _find_files_with_keys(df: DataFrame, keys: DataFrame, row_id: str) -> set[str]:
    (join_key,) = keys.columns
    with_file_path = df.withColumn("_file", _relative_path("_metadata.file_path"))
    matches = lookup(with_file_path, keys, join_key, row_id=row_id, how="left_semi")
    return {file for (file,) in matches.select("_file").distinct().collect()}


class Store:
    """A store of versioned tables, designed for one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location

    def latest_version(self) -> int:
        """Find the latest version by binary search. Consecutive versions need no file listing."""

        def is_missing(version: int) -> bool:
            return not self._folder.has(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the given version, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        return Snapshot(self.spark, self._folder, version)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def warehouse(self) -> Warehouse:
        return self.snapshot().warehouse()

    @contextmanager
    def transaction(self) -> Iterator[Draft]:
        """Atomically publish all changes made in the block, or none if it raises."""
        draft = Draft(self.spark, self._folder, self.latest_version())
        with scratch_scope(self.spark):
            yield draft
        draft.publish()

    def replace(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite the given tables in one transaction, leaving other tables unchanged."""
        with self.transaction() as draft:
            writes = [partial(draft.replace, table, df) for table, df in tables.items()]
            run_concurrently(self.spark, writes)

    def compact(self) -> None:
        """Compact the small files of every table."""
        with self.transaction() as draft:
            draft.compact()

    def restore(self, version: int) -> None:
        """Roll back to ``version`` by republishing its tables as a new version.

        Streams do not reapply the batches that were rolled back.
        """
        if not 1 <= version <= self.latest_version():
            raise LookupError(f"{self.location} has no version {version}")
        with self.transaction() as draft:
            draft.restore(version)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders not referenced by the last ``keep_versions`` versions.

        These hold expired data or output orphaned by failed jobs. Folders of in-progress writes
        are also listed, because they have not been published yet.
        """
        latest = self.latest_version()
        referenced_paths = set()
        for version in range(max(latest - keep_versions, 0) + 1, latest + 1):
            snapshot = self.snapshot(version)
            for name in snapshot.table_names:
                for location in snapshot.locations(name):
                    referenced_paths.update((location, location.rpartition("/")[0]))
        data_folders = [
            f"{self.location}/tables/{name}/{write_id}"
            for name in self._folder.names("tables")
            for write_id in self._folder.names(f"tables/{name}")
        ]
        return [folder for folder in data_folders if folder not in referenced_paths]
