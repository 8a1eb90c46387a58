"""End-to-end star schema loads and their individual steps."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starreel.plans import cleaning, dimensions, facts, load
from starreel.plans.deliveries import feed_to_staging
from starreel.plans.report_run import country_preview
from starreel.plans.views import NAME_COLUMNS, define_views, with_dimension_names
from starreel.queries.workspace import (
    create_store,
    open_tables,
    restore_exports,
    save_result,
    copy_to_new_store,
)
from starreel.schema import (
    CONTENT,
    COUNTRIES,
    DATES,
    DIRECTORS,
    FACTS,
    FEED,
    GENRES,
    QUARANTINE,
    STAGING,
    STAR,
    Table,
)
from starreel.sources.scratch import new_location


class SimulatedLoadFailure(Exception):
    """Raised to deliberately abort a load when testing recovery."""


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging into an empty warehouse and return the published facts with dimension values."""
    store = create_store(spark)
    load.full_load(store, open_tables(spark, data_dir)[STAGING])
    warehouse = store.warehouse()
    define_views(warehouse)
    show_id = col(CONTENT.natural_key).alias("show_id")
    enriched_facts = with_dimension_names(warehouse[FACTS], warehouse, show_id, "title")
    return enriched_facts.select(
        "fact_id", "release_year", "show_id", "title", *NAME_COLUMNS
    )


def csv_to_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV exports into the star schema and return the top ten countries by title count."""
    load.load_exports(
        spark, restore_exports(spark, data_dir), new_location(spark, "warehouse")
    )
    top_countries = country_preview(spark, rows=10)
    return top_countries.select(
        "pais", col("total_titulos").alias("total_producciones")
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's new titles and return the new facts that remain after deduplication."""
    store = copy_to_new_store(spark, data_dir, *STAR)
    load.incremental_load(store, feed_to_staging(open_tables(spark, data_dir)[FEED]))
    warehouse = store.warehouse()
    enriched_facts = with_dimension_names(warehouse[load.LOADED_ROWS], warehouse)
    return enriched_facts.join(warehouse[FACTS], FACTS.key, "left_semi").select(
        "fact_id",
        col("src_ord").alias("feed_id"),
        "show_id",
        "release_year",
        *NAME_COLUMNS,
    )


def published_fact_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging, then the feed, and return fact row and file counts per release year."""
    store = create_store(spark)
    tables = open_tables(spark, data_dir)
    load.full_load(store, tables[STAGING])
    initial_counts = store.warehouse().fact_counts("release_year")
    load.incremental_load(store, feed_to_staging(tables[FEED]))
    return (
        facts.count_files_per_year(store.read(FACTS))
        .join(
            initial_counts.withColumnRenamed("facts", "first_load_facts"),
            "release_year",
            "left",
        )
        .select("release_year", "first_load_facts", "facts", "files", "total_files")
        .fillna({"first_load_facts": 0})
    )


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test recovery by aborting a reload before the fact step, restarting it and rerunning it.

    Returns each table's row count as seen by readers after each of the three runs.
    """
    store = copy_to_new_store(spark, data_dir, *STAR)
    staging = open_tables(spark, data_dir)[STAGING]

    def fail_before_fact_load(step: str) -> None:
        if step == "dimensions":
            raise SimulatedLoadFailure

    with suppress(SimulatedLoadFailure):
        load.full_load(store, staging, on_step=fail_before_fact_load)
    counts = store.warehouse().row_counts(*STAR, name="rows_while_stopped")
    for column in ("rows_after_restart", "rows_after_rerun"):
        load.full_load(store, staging)
        counts = counts.join(
            store.warehouse().row_counts(*STAR, name=column), "table_name"
        )
    return counts


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop misaligned staging rows and fill defaults for missing rating, director and country."""
    return save_result(
        cleaning.clean(open_tables(spark, data_dir)[STAGING]), "catalog_clean"
    )


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staging into accepted and quarantined rows and return each row's outcome."""
    store = create_store(spark)
    cleaning.split_staging(store, open_tables(spark, data_dir)[STAGING])
    accepted = store.read(cleaning.ACCEPTED_STAGING).withColumn(
        "outcome", lit(cleaning.ACCEPTED)
    )
    return accepted.unionByName(store.read(QUARANTINE)).select(
        "src_ord", "show_id", "outcome"
    )


def build_dim_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content dimension after inserting new titles from staging."""
    return _extend_dimension(spark, data_dir, CONTENT)


def build_dim_director(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director dimension after inserting new director lists from staging."""
    return _extend_dimension(spark, data_dir, DIRECTORS)


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension after inserting new country lists from staging."""
    return _extend_dimension(spark, data_dir, COUNTRIES)


def build_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre dimension after inserting new genre lists from staging."""
    return _extend_dimension(spark, data_dir, GENRES)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after inserting new valid dates from staging."""
    return _extend_dimension(spark, data_dir, DATES)


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fact per cleaned staging row, assigning surrogate keys as in an initial load."""
    return save_result(
        facts.build_facts_from_staging(open_tables(spark, data_dir)[STAGING]),
        FACTS.name,
    )


def insert_new_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically insert valid new titles into the content dimension and return the new rows."""
    store = copy_to_new_store(spark, data_dir, CONTENT)
    validated = cleaning.validate_staging(
        open_tables(spark, data_dir)[STAGING], cleaning.CONTENT_REQUIRED
    )
    new_titles = dimensions.get_new_titles(validated, store.read(CONTENT))
    content_rows = new_titles.withColumnsRenamed(dimensions.CONTENT_COLUMN_MAPPING)
    return load.insert_rows(store, CONTENT, content_rows, "src_ord")


def add_delivered_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre dimension after inserting the feed's genre lists, skipping existing ones."""
    store = copy_to_new_store(spark, data_dir, GENRES)
    return dimensions.load_dimension(
        store, GENRES, feed_to_staging(open_tables(spark, data_dir)[FEED])
    )


def _extend_dimension(
    spark: SparkSession, data_dir: str, dimension: Table
) -> DataFrame:
    store = copy_to_new_store(spark, data_dir, dimension)
    return dimensions.load_dimension(
        store, dimension, open_tables(spark, data_dir)[STAGING]
    )
