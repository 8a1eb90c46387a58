"""Maintenance of an existing warehouse: deliveries, corrections, deletes and file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starreel.plans import backlog, corrections, deliveries, duplicates, facts, removals
from starreel.queries.workspace import (
    create_store,
    open_tables,
    save_result,
    copy_to_new_store,
)
from starreel.schema import (
    CONTENT,
    FACTS,
    FEED,
    OPTIONAL_DIMENSIONS,
    REMOVAL_REQUESTS,
    STAR,
)
from starreel.sources.scratch import new_location


def publish_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or reject each delivery atomically; return its status and visible row count."""
    store = create_store(spark)
    deliveries.publish_deliveries(store, open_tables(spark, data_dir)[FEED])
    return deliveries.build_delivery_report(store.snapshot())


def content_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the content dimension and return each row with its merge action."""
    store = copy_to_new_store(spark, data_dir, CONTENT)
    deliveries.merge_content(store, open_tables(spark, data_dir)[FEED])
    return deliveries.get_merged_content(store.snapshot())


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed corrections across the star schema and return the denormalized facts."""
    store = copy_to_new_store(spark, data_dir, *STAR)
    corrections.apply_corrections(store, open_tables(spark, data_dir)[FEED])
    return corrections.get_corrected_facts(store.snapshot())


def retry_pending_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unmatched records to the backlog, load their titles and retry; return the outcomes."""
    store = copy_to_new_store(spark, data_dir, *STAR)
    feed_df = open_tables(spark, data_dir)[FEED]
    backlog.add_to_backlog(
        store, backlog.find_unmatched_records(feed_df, store.read(CONTENT))
    )
    deliveries.merge_content(store, feed_df)
    backlog.retry_backlog(store)
    return backlog.build_backlog_report(store.snapshot())


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the age rating history (SCD Type 2) of each title in the feed."""
    return save_result(
        deliveries.build_rating_history(open_tables(spark, data_dir)[FEED]),
        "rating_history",
    )


def dedupe_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and return the fact table, keeping the first fact for each listing."""
    store = copy_to_new_store(spark, data_dir, FACTS)
    duplicates.remove_duplicate_facts(store, open_tables(spark, data_dir)[CONTENT])
    return store.read(FACTS)


def delete_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after a cascading delete of the titles in the removal requests."""
    store = copy_to_new_store(spark, data_dir, CONTENT, FACTS)
    removals.delete_titles(store, open_tables(spark, data_dir)[REMOVAL_REQUESTS])
    return store.read(FACTS)


def delete_set_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested optional dimension rows; return facts with those foreign keys nulled."""
    store = copy_to_new_store(spark, data_dir, *OPTIONAL_DIMENSIONS, FACTS)
    removals.delete_optional_dimension_rows(
        store, open_tables(spark, data_dir)[REMOVAL_REQUESTS]
    )
    return store.read(FACTS)


def repair_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop facts with no content row, null other orphaned foreign keys and return the facts."""
    store = copy_to_new_store(spark, data_dir, *STAR)
    removals.repair_orphaned_keys(store)
    return store.read(FACTS)


def cluster_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the facts clustered by release year and content; summarize the layout per year."""
    location = new_location(spark, FACTS.name)
    facts.write_clustered(open_tables(spark, data_dir)[FACTS], location)
    return facts.summarize_layout_by_year(facts.read_clustered(spark, location))
