"""Warehouse setup and ingestion of CSV exports into staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starreel.plans.duplicates import first_listings, with_title_key
from starreel.plans.staging import import_exports, import_exports_by_header
from starreel.plans.views import store_definitions, titles_by_label
from starreel.queries.workspace import (
    copy_to_new_namespace,
    create_store,
    open_tables,
    restore_exports,
    copy_to_new_store,
)
from starreel.schema import CONTENT, FACTS, SOURCE_COLUMNS, STAGING, STAR
from starreel.sources.csv_exports import IMPORTED_STAGING
from starreel.sources.namespace import TABLES
from starreel.sources.scratch import materialize, new_location


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the tables to a new namespace and list each column with its table's row count."""
    namespace = copy_to_new_namespace(spark, data_dir)
    row_counts = namespace.warehouse().row_counts(*TABLES, name="table_rows")
    return namespace.columns().join(row_counts, "table_name")


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated namespace for a fresh load and return row counts before and after."""
    namespace = copy_to_new_namespace(spark, data_dir)
    namespace.reset()
    column_counts = (
        namespace.columns()
        .groupBy("table_name")
        .agg(F.max("ordinal").alias("columns_after"))
    )
    return (
        open_tables(spark, data_dir)
        .row_counts(*TABLES, name="rows_before")
        .join(
            namespace.warehouse().row_counts(*TABLES, name="rows_after"), "table_name"
        )
        .join(column_counts, "table_name")
    )


def publish_semantic_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the views and duration classifier in a new namespace and query from another session.

    Returns title counts per label before and after deduplicating the fact table, which shows that
    the persisted definitions reflect changes to the underlying tables.
    """
    namespace = copy_to_new_namespace(spark, data_dir, STAR)
    store_definitions(namespace)
    other_session = spark.newSession()

    def snapshot_title_counts(name: str) -> DataFrame:
        location = new_location(spark, name)
        titles_by_label(other_session, namespace).write.parquet(location)
        return spark.read.parquet(location).withColumnRenamed("titles", name)

    counts_before = snapshot_title_counts("titles_before")
    tables = namespace.warehouse()
    deduped_facts = materialize(
        first_listings(with_title_key(tables[FACTS], tables[CONTENT]))
    )
    deduped_facts.write.insertInto(namespace.qualified(FACTS), overwrite=True)
    return counts_before.join(
        snapshot_title_counts("titles_after"), ["object_name", "label"], "left"
    ).fillna(0)


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exports by column position and return rows with file name and record number."""
    store = create_store(spark)
    import_exports(store, restore_exports(spark, data_dir))
    return store.read(IMPORTED_STAGING).select(
        "file_name", "record_no", *SOURCE_COLUMNS
    )


def csv_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the exports, mapping columns by each file's header to avoid misaligned values."""
    store = create_store(spark)
    import_exports_by_header(store, restore_exports(spark, data_dir))
    return store.read(IMPORTED_STAGING).select(
        "file_name", "record_no", *SOURCE_COLUMNS
    )


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the exports twice into an existing staging table, overwriting it each time."""
    store = copy_to_new_store(spark, data_dir, STAGING)
    exports = restore_exports(spark, data_dir)
    import_exports(store, exports)
    import_exports(store, exports)
    return store.read(STAGING).select("src_ord", "show_id", "type", "title")
