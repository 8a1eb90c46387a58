"""Query I/O helpers. Writes go to scratch locations so that input tables are never modified."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starreel.schema import EXPORT_LINES, Table
from starreel.sources.csv_exports import write_exports
from starreel.sources.namespace import TABLES, Namespace
from starreel.sources.scratch import new_location
from starreel.sources.store import Store
from starreel.sources.tables import write_table
from starreel.warehouse import Warehouse


def open_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the latest published snapshot, falling back to a directory of ``<table>.parquet``."""
    snapshot = Store(spark, data_dir).snapshot()
    return (
        snapshot.warehouse()
        if snapshot.version
        else Warehouse.from_folder(spark, data_dir)
    )


def create_store(spark: SparkSession) -> Store:
    return Store(spark, new_location(spark, "store"))


def copy_to_new_store(spark: SparkSession, data_dir: str, *tables: Table) -> Store:
    """Create a store and publish copies of the given tables to it."""
    source = open_tables(spark, data_dir)
    store = create_store(spark)
    store.replace({table: source[table] for table in tables})
    return store


def copy_to_new_namespace(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = TABLES
) -> Namespace:
    """Create a database in the Spark catalog and copy the given tables into it."""
    namespace = Namespace(
        spark, f"catalog_{uuid4().hex}", new_location(spark, "namespace")
    )
    namespace.create()
    namespace.append_all(open_tables(spark, data_dir), tables)
    return namespace


def save_result(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new scratch table and return the stored data."""
    return write_table(df, new_location(df.sparkSession, name))


def restore_exports(spark: SparkSession, data_dir: str) -> str:
    """Write the archived exports as CSV files to a new directory and return its path."""
    export_dir = new_location(spark, "exports")
    write_exports(open_tables(spark, data_dir)[EXPORT_LINES], export_dir)
    return export_dir
