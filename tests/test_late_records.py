"""Tests for retries and corrections on a small synthetic warehouse with hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starreel.plans import backlog, corrections, deliveries
from starreel.schema import CONTENT, DIRECTORS, FACTS, FEED, STAR
from tests.support.tables import make_dataframe, sorted_rows, title

ADDED = date(2019, 3, 4)
NO_FACT = (None,) * 7


@pytest.fixture
def standing(spark, store):
    """Seed three titles by one director. Fact 12 duplicates fact 11; fact 40 has no content row."""
    fact_rows = [
        (11, 1, 2018),
        (12, 1, 2018),
        (20, 2, 2001),
        (30, 3, 2002),
        (40, 99, 2003),
    ]
    tables = {
        CONTENT: [(n, f"s{n}", "Movie", f"T{n}", "PG") for n in (1, 2, 3)],
        DIRECTORS: [(7, "Ana Ramos")],
        FACTS: [
            (fact_id, content_id, 7, None, None, None, year)
            for fact_id, content_id, year in fact_rows
        ],
    }
    store.replace(
        {table: make_dataframe(spark, table, rows) for table, rows in tables.items()}
    )
    return store


def fail(*arguments):
    raise RuntimeError("stopped")


def test_pending_records_become_facts_once_their_title_is_loaded(
    spark, standing, monkeypatch
):
    pending_records = [title(5, show_id=None), title(6, type="Podcast", director=None)]
    records = [
        title(1),
        title(4, rating="74 min"),
        *pending_records,
        title(7, release_year=None),
        title(8, title="t1"),
        *[title(9, title="Old name", director="Bo Li", country=", Peru")] * 2,
        title(10, show_id="S9", title="New name", director="BO LÍ"),
    ]
    feed_df = make_dataframe(spark, FEED, records)
    unmatched_df = backlog.find_unmatched_records(feed_df, standing.read(CONTENT))
    backlog.add_to_backlog(standing, unmatched_df)
    deliveries.merge_content(standing, feed_df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(backlog, "audit_new_rows", fail)
        backlog.retry_backlog(standing)
    assert standing.read(backlog.PENDING_RECORDS).count() == 6

    backlog.retry_backlog(standing)
    first_snapshot = standing.snapshot()
    backlog.add_to_backlog(standing, unmatched_df)
    backlog.retry_backlog(standing)
    second_snapshot = standing.snapshot()
    assert all(
        second_snapshot.locations(table.name) == first_snapshot.locations(table.name)
        for table in STAR
    )
    assert sorted_rows(backlog.build_backlog_report(second_snapshot)) == [
        (5, "pending", *NO_FACT),
        (6, "pending", *NO_FACT),
        (7, "rejected", *NO_FACT),
        (8, "duplicate", *NO_FACT),
        (9, "loaded", 42, 6, 2018, "Bo Li", None, "Dramas", ADDED),
        (10, "duplicate", *NO_FACT),
    ]
    assert sorted_rows(second_snapshot.read(FACTS), "fact_id") == [
        (11,),
        (12,),
        (20,),
        (30,),
        (40,),
        (42,),
    ]
    expected_pending = sorted_rows(make_dataframe(spark, FEED, pending_records))
    assert (
        sorted_rows(second_snapshot.read(backlog.PENDING_RECORDS)) == expected_pending
    )
    rejected_df = second_snapshot.read(backlog.REJECTED_RETRIES)
    assert sorted_rows(rejected_df, "feed_id", "title", "outcome") == [
        (7, "T7", "missing_value")
    ]


def test_latest_valid_record_corrects_title_and_facts(spark, standing, monkeypatch):
    overrides = {"title": "Same", "director": "Bo Li", "country": ", Peru"}
    records = [
        title(1, show_id="S2", exported_at=datetime(2025, 2, 1), **overrides),
        title(2, director="Outdated"),
        title(3, **overrides),
        title(4, show_id="s2", exported_at=datetime(2025, 3, 1), release_year=None),
        title(5, director="Of an unknown title"),
    ]
    feed_df = make_dataframe(spark, FEED, records * 2)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(corrections, "audit_new_rows", fail)
        corrections.apply_corrections(standing, feed_df)
    assert standing.latest_version() == 1

    corrections.apply_corrections(standing, feed_df)
    first_snapshot = standing.snapshot()
    corrections.apply_corrections(standing, feed_df)
    second_snapshot = standing.snapshot()
    assert all(
        second_snapshot.locations(t.name) == first_snapshot.locations(t.name)
        for t in (CONTENT, FACTS)
    )
    assert sorted_rows(corrections.get_corrected_facts(second_snapshot)) == [
        (11, 1, None, 2018, "T1", "Ana Ramos", None, None, None),
        (20, 2, 1, 2018, "Same", "Bo Li", None, "Dramas", ADDED),
        (40, 99, None, 2003, None, "Ana Ramos", None, None, None),
    ]
    assert sorted_rows(second_snapshot.read(DIRECTORS)) == [
        (7, "Ana Ramos"),
        (8, "Bo Li"),
    ]
    rejected_df = second_snapshot.read(deliveries.REJECTED_RECORDS)
    assert sorted_rows(rejected_df, "feed_id", "outcome") == [(4, "missing_value")]
