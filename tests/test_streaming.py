"""Tests for streaming jobs across restarts, batch replays and redelivered records."""

from __future__ import annotations

import os
import time
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starreel.plans.deliveries import REJECTED_RECORDS
from starreel.schema import CONTENT, COUNTRIES, DIRECTORS, FEED, SOURCE_COLUMNS
from starreel.sources.store import Draft
from starreel.streaming import exports, loading, monitoring, versions
from starreel.streaming.runner import read_feed
from tests.support.tables import (
    make_dataframe,
    sorted_rows,
    title,
    to_arrow,
    make_warehouse,
)

EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 1, 11)


@pytest.fixture
def deliver(spark, store, tmp_path, monkeypatch):
    """Return a helper that writes input records and runs a job over all available data.

    With ``crash``, the first attempt fails just before or just after publishing, so Spark
    replays the batch on the second attempt.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_publish = Draft.publish

    def write_and_process(start_job, records, *job_args, crash=None):
        file_index = len(list(input_dir.iterdir()))
        pq.write_table(to_arrow(FEED, records), input_dir / f"{file_index}.parquet")

        def inject_publish_failure(txn):
            if crash == "after":
                original_publish(txn)
            raise InterruptedError

        if crash:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Draft, "publish", inject_publish_failure)
                start_job(
                    read_feed(spark, str(input_dir)), store, *job_args
                ).awaitTermination()
        start_job(read_feed(spark, str(input_dir)), store, *job_args).awaitTermination()

    return write_and_process


def test_drops_late_arriving_duplicates(store, deliver):
    job = loading.start_first_listings
    deliver(job, [title(2, title="t1"), title(1)], crash="before")
    deliver(
        job, [title(1), title(3, title="T1", type="TV Show"), title(4)], crash="after"
    )
    assert sorted_rows(store.read(loading.FIRST_LISTINGS), "feed_id") == [(1,), (4,)]


def test_dimension_keys_are_stable_across_batches_and_compaction(
    spark, store, deliver, monkeypatch
):
    monkeypatch.setattr("starreel.streaming.runner.BATCHES_PER_COMPACTION", 2)
    store.replace({DIRECTORS: make_dataframe(spark, DIRECTORS, [(7, "ANA RAMOS")])})
    job = loading.start_dimension_load
    deliver(
        job, [title(1), title(3, director="Bo"), title(2, director="")], crash="after"
    )
    deliver(
        job, [title(3, director="Bo"), title(4, director="BÓ"), title(5, director="Li")]
    )
    assert sorted_rows(store.read(loading.with_first_feed_id(DIRECTORS))) == [
        (7, "ANA RAMOS", None),
        (8, "Unknown", 2),
        (9, "Bo", 3),
        (10, "Li", 5),
    ]
    assert len(store.snapshot().locations(DIRECTORS.name)) == 1


def test_pending_records_keep_all_columns_and_are_deduplicated(spark, store, deliver):
    warehouse = make_warehouse(
        spark, {CONTENT: [(4, "S1")], DIRECTORS: [(6, "Unknown")]}
    )
    unmatched_record = title(2, director=None)
    deliver(
        loading.start_fact_lookup,
        [title(1), unmatched_record, unmatched_record],
        warehouse,
        crash="before",
    )
    deliver(
        loading.start_fact_lookup, [unmatched_record, title(3, show_id="s1")], warehouse
    )
    resolved_df = store.read(loading.RESOLVED_RECORDS)
    assert sorted_rows(
        resolved_df, "feed_id", "contenido_id", "director_id", "pending"
    ) == [
        (1, 4, None, False),
        (2, None, 6, True),
        (3, 4, None, False),
    ]
    pending_df = store.read(loading.PENDING_RECORDS)
    assert sorted_rows(pending_df) == sorted_rows(
        make_dataframe(spark, FEED, [unmatched_record])
    )


def test_older_version_does_not_overwrite_newer_version(store, deliver):
    job = versions.start_current_titles
    invalid_record = title(3, type="Short")
    deliver(job, [title(1), title(2, exported_at=None), invalid_record], crash="after")
    deliver(
        job,
        [
            title(4, show_id="S1", exported_at=EARLY),
            title(5, show_id="S2"),
            invalid_record,
        ],
    )
    deliver(job, [title(2, exported_at=None)])
    current_df = versions.current_titles(store.snapshot())
    assert sorted_rows(current_df, "feed_id", "show_id") == [(1, "s1"), (5, "S2")]
    assert sorted_rows(store.read(REJECTED_RECORDS), "feed_id", "outcome") == [
        (3, "bad_type")
    ]


def test_correction_moves_title_between_countries(spark, store, deliver):
    warehouse = make_warehouse(
        spark, {COUNTRIES: [(1, "Spain"), (2, "Chad"), (3, "Peru")]}
    )
    job = versions.start_country_summary
    summary_table = versions.LIVE_COUNTRY_SUMMARY
    deliver(job, [title(1, country="spain, Chad"), title(2)], warehouse)
    assert sorted_rows(store.read(summary_table)) == [
        ("Chad", 1, 1, 0),
        ("Spain", 2, 2, 0),
    ]

    corrected_record = title(
        3, show_id="S1", country="Peru", type="TV Show", exported_at=LATE
    )
    stale_record = title(4, show_id="s2", country="Chad", exported_at=EARLY)
    deliver(job, [corrected_record, stale_record, title(2)], warehouse, crash="after")
    assert sorted_rows(store.read(summary_table)) == [
        ("Peru", 1, 0, 1),
        ("Spain", 1, 1, 0),
    ]


def test_summary_plan_has_no_python_udfs(spark, store, tmp_path, capsys):
    input_dir = tmp_path / "feed"
    input_dir.mkdir()
    pq.write_table(
        to_arrow(FEED, [title(number) for number in range(50)]), input_dir / "0.parquet"
    )
    warehouse = make_warehouse(spark, {COUNTRIES: [(1, "Spain")]})
    query = versions.start_country_summary(
        read_feed(spark, str(input_dir)), store, warehouse
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan
    assert not any(operator in plan for operator in ("Pandas", "Python", "Arrow"))
    assert sorted_rows(store.read(versions.LIVE_COUNTRY_SUMMARY)) == [
        ("Spain", 50, 50, 0)
    ]


def test_correction_retracts_only_previous_version(spark, store, deliver, monkeypatch):
    monkeypatch.setattr("starreel.streaming.runner.BATCHES_PER_COMPACTION", 3)
    warehouse = make_warehouse(
        spark, {COUNTRIES: [(1, "Spain"), (2, "Chad"), (3, "Peru")]}
    )
    job = versions.start_country_summary
    summary_table = versions.LIVE_COUNTRY_SUMMARY
    deliver(
        job,
        [title(9, show_id="s1", exported_at=None), title(2, country=None)],
        warehouse,
    )
    deliver(job, [title(3, show_id="s1", country="Chad")], warehouse, crash="before")
    deliver(
        job, [title(4, show_id="s1", country="Peru"), title(5, show_id="s2")], warehouse
    )
    assert sorted_rows(store.read(summary_table)) == [
        ("Peru", 1, 1, 0),
        ("Spain", 1, 1, 0),
    ]
    assert sorted_rows(store.read(versions.COUNTED_VERSIONS), "feed_id") == [(4,), (5,)]

    deliver(job, [title(6, show_id="s1", type=None)], warehouse)
    assert sorted_rows(store.read(summary_table)) == [("Spain", 2, 1, 0)]


def test_daily_quality_metrics_count_each_record_once(store, deliver):
    job = monitoring.start_daily_quality
    deliver(job, [title(1, director=""), title(2, exported_at=None)], crash="after")
    deliver(job, [title(1, director=""), title(65, rating="74 min")], crash="before")
    deliver(job, [title(3, exported_at=EARLY, country=None)])
    assert sorted_rows(store.read(monitoring.DAILY_QUALITY)) == [
        (date(2024, 1, 1), 1, 1, 0, 0, 0, 1),
        (date(2025, 1, 10), 3, 0, 1, 1, 1, 0),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (loading.start_first_listings, loading.FIRST_LISTINGS),
        (loading.start_fact_lookup, loading.RESOLVED_RECORDS),
        (versions.start_current_titles, versions.TITLE_VERSIONS),
    ],
    ids=["listings", "lookup", "titles"],
)
def test_small_batch_does_not_read_or_rewrite_existing_files(
    spark, store, deliver, job, table
):
    job_args = [make_warehouse(spark, {})] if job is loading.start_fact_lookup else []
    deliver(job, [title(number) for number in range(2000)], *job_args)
    files = [
        Path(file.removeprefix("file://")) for file in store.read(table).inputFiles()
    ]
    original_contents = {file: file.read_bytes() for file in files}
    for file in files:
        file.write_bytes(b"unreadable on purpose")
    deliver(job, [title(5), title(2000, show_id="s7", exported_at=LATE)], *job_args)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert {f"file://{file}" for file in files} < set(store.read(table).inputFiles())
    assert store.read(table).count() == 2001


def test_compaction_removes_superseded_versions(store, deliver, monkeypatch):
    monkeypatch.setattr("starreel.streaming.runner.BATCHES_PER_COMPACTION", 2)
    deliver(versions.start_current_titles, [title(1), title(2)])
    deliver(versions.start_current_titles, [title(3, show_id="s1")])
    assert sorted_rows(store.read(versions.TITLE_VERSIONS), "feed_id") == [(2,), (3,)]


def test_dimension_keys_are_sequential_across_batches_in_one_run(
    spark, store, tmp_path
):
    input_dir = tmp_path / "backlog"
    input_dir.mkdir()
    for number, name in enumerate(["Bo", "BÓ", "Li"]):
        file = input_dir / f"{number}.parquet"
        pq.write_table(to_arrow(FEED, [title(number, director=name)]), file)
        os.utime(file, (time.time() + number,) * 2)
    loading.start_dimension_load(
        read_feed(spark, str(input_dir), 1), store
    ).awaitTermination()
    assert sorted_rows(store.read(DIRECTORS)) == [(1, "Bo"), (2, "Li")]


@pytest.mark.parametrize("records", [2, 500])
def test_streamed_export_without_crlf_requires_whole_file_mode(
    spark, tmp_path, records
):
    input_dir = tmp_path / "inbox"
    split_output = str(tmp_path / "split")
    whole_file_output = str(tmp_path / "whole")
    input_dir.mkdir()
    (input_dir / "unix.csv").write_text(
        ",".join(SOURCE_COLUMNS) + "\ns1,Movie" * records
    )
    with pytest.raises(StreamingQueryException, match="unix.csv has no CRLF"):
        exports.start_export_staging(
            spark, str(input_dir), split_output
        ).awaitTermination()
    exports.start_export_staging(
        spark, str(input_dir), whole_file_output, whole_files=True
    ).awaitTermination()
    assert exports.read_streamed_staging(spark, whole_file_output).count() == records


def test_stages_exports_on_arrival_and_resumes_after_restart(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    staging_dir = str(tmp_path / "staging")
    input_dir.mkdir()

    def write_export(name, record):
        (tmp_path / name).write_bytes(
            f"{','.join(SOURCE_COLUMNS)}\r\n{record}\r\n".encode()
        )
        (input_dir / name).hardlink_to(tmp_path / name)

    query = exports.start_export_staging(
        spark, str(input_dir), staging_dir, every="100 milliseconds"
    )
    for name in ("a.csv", "b.csv"):
        write_export(name, "s1,Movie")
        query.processAllAvailable()
    query.stop()
    write_export("c.csv", "s2,Movie")
    exports.start_export_staging(spark, str(input_dir), staging_dir).awaitTermination()

    staged_df = exports.read_streamed_staging(spark, staging_dir)
    assert sorted_rows(staged_df, "file_name", "show_id", "rating") == [
        ("a.csv", "s1", "UR"),
        ("b.csv", "s1", "UR"),
        ("c.csv", "s2", "UR"),
    ]
