"""Backfills that replay the stored feed or exports through each streaming job.

The input is split into batches. The job starts once per batch and stops after processing all
available data, so every run after the first resumes from the previous run's checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from starreel.queries.workspace import create_store, open_tables, copy_to_new_store
from starreel.schema import DIRECTORS, EXPORT_LINES, FEED
from starreel.sources.csv_exports import write_exports
from starreel.sources.scratch import new_location
from starreel.streaming import exports, loading, monitoring, versions
from starreel.streaming.runner import split_into_batches, read_feed

NUM_REPLAY_BATCHES = 2


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export files into staging as they arrive and return the cleaned records."""
    landing_dir = new_location(spark, "inbox")
    staging_dir = new_location(spark, "staging")
    lines = open_tables(spark, data_dir)[EXPORT_LINES]
    for batch in split_into_batches(lines, F.hash("file_name"), NUM_REPLAY_BATCHES):
        write_exports(batch, landing_dir)
        exports.start_export_staging(spark, landing_dir, staging_dir).awaitTermination()
    return exports.read_streamed_staging(spark, staging_dir)


def stream_dedupe_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by title, director and release year, keeping the first record."""
    store = create_store(spark)
    _replay_feed(spark, data_dir, loading.start_first_listings, store)
    return store.read(loading.FIRST_LISTINGS).drop("listing")


def stream_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the director lists that the feed adds to the dimension, with their surrogate keys."""
    store = copy_to_new_store(spark, data_dir, DIRECTORS)
    _replay_feed(spark, data_dir, loading.start_dimension_load, store, DIRECTORS)
    return store.read(loading.with_first_feed_id(DIRECTORS)).dropna(
        subset="first_feed_id"
    )


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each feed record's dimension keys; mark it ``pending`` if its title is not loaded."""
    store = create_store(spark)
    warehouse = open_tables(spark, data_dir)
    _replay_feed(spark, data_dir, loading.start_fact_lookup, store, warehouse)
    return store.read(loading.RESOLVED_RECORDS)


def stream_content_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed records and return the current version of each title."""
    store = create_store(spark)
    _replay_feed(spark, data_dir, versions.start_current_titles, store)
    return versions.current_titles(store.snapshot()).drop("show_key", "exported_at")


def stream_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles, films and series per country, using the current version of each feed title."""
    store = create_store(spark)
    warehouse = open_tables(spark, data_dir)
    _replay_feed(spark, data_dir, versions.start_country_summary, store, warehouse)
    return store.read(versions.LIVE_COUNTRY_SUMMARY)


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records, late arrivals and common data quality issues per export date."""
    store = create_store(spark)
    _replay_feed(spark, data_dir, monitoring.start_daily_quality, store)
    return store.read(monitoring.DAILY_QUALITY)


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    *args,
) -> None:
    landing_dir = new_location(spark, "inbox")
    for batch in split_into_batches(
        open_tables(spark, data_dir)[FEED], col(FEED.key), NUM_REPLAY_BATCHES
    ):
        batch.write.mode("append").parquet(landing_dir)
        start_query(read_feed(spark, landing_dir), *args).awaitTermination()
