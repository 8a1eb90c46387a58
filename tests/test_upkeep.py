"""Tests for deliveries, merges, deletes and clustering, including audit tables and idempotency."""

from __future__ import annotations

from datetime import datetime

import pyarrow.parquet as pq

from starreel.plans import deliveries, duplicates, facts, removals
from starreel.schema import CONTENT, COUNTRIES, DIRECTORS, FACTS, FEED, REMOVAL_REQUESTS
from tests.support.tables import make_dataframe, sorted_rows, title

TITLES = [
    (1, "s1", "Movie", "T1", "PG", "90 min", "x"),
    (5, "s2", "Movie", "T2", "PG", None, "x"),
]


def test_delivery_is_atomically_published_once_or_rejected_with_violations(
    spark, store
):
    initial_records = [
        title(1, delivery_id=1, rating=None),
        title(1, delivery_id=1, rating=None),
        title(2, delivery_id=1, rating="74 min"),
        title(3, delivery_id=2),
        title(4, delivery_id=2, type="Short"),
        title(5, delivery_id=3, show_id="s9"),
        title(6, delivery_id=3, show_id="S9"),
    ]
    deliveries.publish_deliveries(store, make_dataframe(spark, FEED, initial_records))
    deliveries.publish_deliveries(
        store, make_dataframe(spark, FEED, [*initial_records, title(7, delivery_id=4)])
    )

    published_df = store.read(deliveries.PUBLISHED_RECORDS)
    assert sorted_rows(published_df, "feed_id", "rating") == [(1, "UR"), (7, "PG")]
    assert sorted_rows(
        store.read(deliveries.REJECTED_RECORDS), "feed_id", "outcome"
    ) == [
        (3, None),
        (4, "bad_type"),
        (5, "conflict"),
        (6, "conflict"),
    ]
    assert sorted_rows(deliveries.build_delivery_report(store.snapshot())) == [
        (1, 2, 1, 0, 0, True, 1),
        (2, 2, 0, 1, 0, False, 0),
        (3, 2, 0, 0, 1, False, 0),
        (4, 1, 0, 0, 0, True, 1),
    ]


def test_late_record_for_processed_delivery_is_rejected_once(spark, store):
    initial_records = [title(1), title(2, rating="74 min")]
    for records in (
        initial_records,
        [*initial_records, title(3), title(3)],
        [title(3)],
    ):
        deliveries.publish_deliveries(store, make_dataframe(spark, FEED, records))
    assert sorted_rows(store.read(deliveries.PUBLISHED_RECORDS), "feed_id") == [(1,)]
    rejected_df = store.read(deliveries.REJECTED_RECORDS)
    assert sorted_rows(rejected_df, "feed_id", "outcome") == [(3, "too_late")]


def test_merge_content_is_idempotent(spark, store):
    store.replace({CONTENT: make_dataframe(spark, CONTENT, TITLES)})
    records = [
        title(1),
        title(2, title="Newest", description=None, exported_at=datetime(2025, 2, 1)),
        title(3, show_id="S2", title="Late"),
        title(4),
        title(5, title=None),
    ]
    for expected_actions in (["unchanged", "updated", "inserted"], ["unchanged"] * 3):
        deliveries.merge_content(store, make_dataframe(spark, FEED, records))
        merged_df = deliveries.get_merged_content(store.snapshot())
        assert sorted_rows(
            merged_df, "contenido_id", "title", "description", "action"
        ) == [
            (1, "T1", "x", expected_actions[0]),
            (5, "Newest", None, expected_actions[1]),
            (6, "T4", "x", expected_actions[2]),
        ]
        rejected_df = store.read(deliveries.REJECTED_RECORDS)
        assert sorted_rows(rejected_df, "feed_id", "outcome") == [(5, "missing_value")]


def test_deletes_across_dimensions_and_facts_are_atomic_and_idempotent(spark, store):
    tables = {
        CONTENT: TITLES,
        DIRECTORS: [(1, "Bo"), (2, "Li")],
        COUNTRIES: [(1, "Spain")],
        FACTS: [
            (1, 1, 2, 1, None, None, 2000),
            (2, 5, 1, 1, None, None, 2000),
            (3, 9, 9, 1, None, None, 2000),
        ],
    }
    store.replace(
        {table: make_dataframe(spark, table, rows) for table, rows in tables.items()}
    )
    now = datetime(2025, 1, 1)
    requests_df = make_dataframe(
        spark, REMOVAL_REQUESTS, [(1, now, 1, 1), (2, now, 1, None), (3, now, 9, 9)]
    )
    for expected_version in (3, 5):
        removals.delete_titles(store, requests_df)
        removals.delete_optional_dimension_rows(store, requests_df)
        assert store.latest_version() == expected_version
        assert {table: sorted_rows(store.read(table)) for table in tables} == {
            CONTENT: TITLES[1:],
            DIRECTORS: [(2, "Li")],
            COUNTRIES: [(1, "Spain")],
            FACTS: [(2, 5, None, 1, None, None, 2000), (3, 9, 9, 1, None, None, 2000)],
        }


def test_fact_deduplication_is_idempotent(spark, store):
    rows = [
        (fact_id, content_id, *[None] * 4, 2000)
        for fact_id, content_id in enumerate([1, 1, 9, 9])
    ]
    store.replace({FACTS: make_dataframe(spark, FACTS, rows)})
    for _ in range(2):
        duplicates.remove_duplicate_facts(store, make_dataframe(spark, CONTENT, TITLES))
        assert sorted_rows(store.read(FACTS), "fact_id") == [(0,), (2,), (3,)]


def test_clustering_splits_skewed_year_partition_into_sorted_ranges(spark, tmp_path):
    rows = [
        (n, n * 7 % 900, None, None, None, None, 2020 if n % 4 else -1)
        for n in range(900)
    ]
    facts.write_clustered(make_dataframe(spark, FACTS, rows), str(tmp_path / "facts"))
    assert sorted_rows(facts.read_clustered(spark, str(tmp_path / "facts"))) == rows

    files = (tmp_path / "facts" / "release_year=2020").glob("*.parquet")
    ids_by_file = sorted(
        pq.ParquetFile(file).read()["contenido_id"].to_pylist() for file in files
    )
    ids_in_file_order = [
        content_id for content_ids in ids_by_file for content_id in content_ids
    ]
    assert len(ids_by_file) > 3 and ids_in_file_order == sorted(ids_in_file_order)
