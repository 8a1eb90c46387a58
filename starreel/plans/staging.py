"""Import CSV exports into the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, lit

from starreel.schema import SOURCE_COLUMNS, Field, Table
from starreel.sources.csv_exports import (
    IMPORTED_STAGING,
    read_exports,
    read_exports_by_header,
)
from starreel.sources.store import Store

# Files from the latest import whose header has extra or missing columns.
DRIFTED_FILES = Table(
    "drifted_files",
    (
        Field("file_name"),
        Field("extra_columns", "array<string>"),
        Field("absent_columns", "array<string>"),
    ),
    key="file_name",
)


def import_exports(store: Store, export_dir: str, whole_files: bool = False) -> None:
    """Overwrite staging with the exports in ``export_dir``, so the import is idempotent."""
    with store.transaction() as txn:
        txn.replace(
            IMPORTED_STAGING, read_exports(store.spark, export_dir, whole_files)
        )
        txn.clear(DRIFTED_FILES)


def import_exports_by_header(store: Store, export_dir: str) -> None:
    """Overwrite staging, mapping export columns by header, and record files with schema drift."""
    with store.transaction() as txn:
        records, headers = read_exports_by_header(store.spark, export_dir)
        txn.replace(IMPORTED_STAGING, records)
        txn.replace(DRIFTED_FILES, _find_drifted_files(headers))


def _find_drifted_files(headers: DataFrame) -> DataFrame:
    expected_columns = lit(SOURCE_COLUMNS)
    return headers.select(
        "file_name",
        array_except("header", expected_columns).alias("extra_columns"),
        array_except(expected_columns, "header").alias("absent_columns"),
    ).filter("size(extra_columns) + size(absent_columns) > 0")
