"""Tests for load reconciliation, using synthetic exports that include deliberate errors."""

from __future__ import annotations

import pytest

from starreel.plans import load
from starreel.plans.duplicates import first_listings
from starreel.plans.reconciliation import UnaccountedRecordsError, load_and_reconcile
from starreel.schema import FACTS
from tests.support.tables import make_dataframe, sorted_rows
from tests.test_csv_exports import HEADER, export


def film_csv_record(number: int, rating: str = "PG") -> str:
    return f's{number},Movie,T{number},Ana,Spain,"March 4, 2019",2018,{rating},90 min,Dramas,"a\nb"'


def test_every_record_in_every_file_has_exactly_one_outcome(store, tmp_path):
    export_dir = tmp_path / "exports"
    lines = [
        film_csv_record(1),
        film_csv_record(2, rating="74 min"),
        "s3,Movie",
        f"{film_csv_record(4)},surplus",
        film_csv_record(1),
    ]
    export(export_dir, "a.csv", HEADER, *lines)
    export(export_dir, "b.csv", HEADER.upper(), *lines, end="\n")
    export(export_dir, "c.csv", f"{HEADER},cast", film_csv_record(5), end="\n")
    export(export_dir, "d.csv", "title,show_id")
    assert sorted_rows(load_and_reconcile(store, str(export_dir))) == [
        ("a.csv", True, 5, 1, 1, 1, 1, 1, 2),
        ("b.csv", True, 5, 1, 1, 1, 1, 3, 0),
        ("c.csv", False, 1, 0, 0, 0, 0, 0, 1),
        ("d.csv", False, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert store.read(FACTS).count() == 3 and store.latest_version() == 1


def test_load_with_missing_fact_is_not_published(store, tmp_path, monkeypatch):
    monkeypatch.setattr(
        load, "first_listings", lambda df: first_listings(df).filter("fact_id != 2")
    )
    export(tmp_path / "exports", "a.csv", HEADER, film_csv_record(1))
    with pytest.raises(UnaccountedRecordsError, match="first in b.csv"):
        load_and_reconcile(
            store, export(tmp_path / "exports", "b.csv", HEADER, film_csv_record(2))
        )
    assert store.latest_version() == 0


def test_load_with_no_facts_leaves_populated_warehouse_unchanged(
    spark, store, tmp_path
):
    store.replace({FACTS: make_dataframe(spark, FACTS, [(1, 1)])})
    with pytest.raises(load.EmptyImportError):
        load_and_reconcile(
            store, export(tmp_path / "exports", "a.csv", HEADER, "s1,Movie")
        )
    assert store.latest_version() == 1
