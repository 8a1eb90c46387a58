"""Test that job results are unaffected by shuffle output loss, as on executor failure."""

from __future__ import annotations

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from starreel.queries import (
    ingest,
    ingest_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
)
from tests.support.duck import assert_matches_sql

FAILURE_INTERVAL_SECONDS = 1.5


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output from the map output tracker at increasing intervals."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def inject_shuffle_loss():
        interval_seconds = FAILURE_INTERVAL_SECONDS
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.2

    thread = Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (ingest.csv_ingest, ingest_sql.RECORDS_BY_POSITION),
        (loading.warehouse_full_load, loading_sql.LOADED_FACTS),
        (quality.duplicate_clusters, quality_sql.STAGED_CLUSTERS),
    ],
    ids=["record numbers", "surrogate keys", "components"],
)
def test_query_recovers_from_lost_shuffle_output(
    shuffling_spark, awkward_dir, query, sql
):
    with losing_shuffle_output(shuffling_spark):
        result_df = query(shuffling_spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, sql)
