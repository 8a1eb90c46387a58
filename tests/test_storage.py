"""Tests for the versioned store, the scratch directory and the SQL namespace."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from starreel.schema import COUNTRIES, FACTS, GENRES, STAGING
from starreel.sources import scratch
from starreel.sources.namespace import TABLES, Namespace
from starreel.sources.store import ConcurrentPublishError
from tests.support.tables import (
    make_dataframe,
    collect_rows,
    sorted_rows,
    title,
    make_warehouse,
)


@pytest.fixture
def countries(spark):
    return lambda *rows: make_dataframe(spark, COUNTRIES, rows).coalesce(1)


def test_transaction_commits_atomically(spark, store, countries):
    store.replace({COUNTRIES: countries((1, "Spain"))})
    warehouse_before_commit = store.warehouse()
    with store.transaction() as txn:
        txn.append(COUNTRIES, countries((2, "Chad")))
        txn.replace(GENRES, make_dataframe(spark, GENRES, [(1, "Dramas")]))
        assert txn.read(COUNTRIES).count() == 2
        assert (store.read(COUNTRIES).count(), store.read(GENRES).count()) == (1, 0)
    assert (store.read(COUNTRIES).count(), store.read(GENRES).count()) == (2, 1)
    assert collect_rows(warehouse_before_commit[COUNTRIES]) == [(1, "Spain")]


def test_failed_transaction_publishes_nothing_and_its_folders_are_listed_as_unused(
    store, countries
):
    store.replace({COUNTRIES: countries((1, "Spain"))})
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.replace(COUNTRIES, countries((2, "Chad")))
        raise ZeroDivisionError
    assert collect_rows(store.read(COUNTRIES)) == [(1, "Spain")]
    assert store.unused_folders() == txn.locations(COUNTRIES.name)


def test_second_concurrent_commit_is_rejected(store, countries):
    with pytest.raises(ConcurrentPublishError), store.transaction() as stale_txn:
        stale_txn.replace(COUNTRIES, countries((1, "Spain")))
        store.replace({COUNTRIES: countries((2, "Chad"))})
    assert collect_rows(store.read(COUNTRIES)) == [(2, "Chad")]


def test_restores_earlier_version(spark, store, countries):
    store.replace({COUNTRIES: countries((1, "Spain"))})
    store.replace(
        {COUNTRIES: countries(), GENRES: make_dataframe(spark, GENRES, [(1, "Dramas")])}
    )
    store.restore(1)
    assert (collect_rows(store.read(COUNTRIES)), collect_rows(store.read(GENRES))) == (
        [(1, "Spain")],
        [],
    )
    with pytest.raises(LookupError, match="no version 4"):
        store.restore(4)


def test_latest_version_increments_with_each_commit(store):
    for version in range(20):
        assert store.latest_version() == version
        with store.transaction() as txn:
            txn.create(FACTS)


def test_only_files_with_changed_rows_are_rewritten(store, countries):
    with store.transaction() as txn:
        unaffected_files = txn.append(
            COUNTRIES, countries((1, "Spain"), (2, "Chad"))
        ).inputFiles()
        affected_files = txn.append(
            COUNTRIES, countries((3, "Peru"), (4, "Mali"))
        ).inputFiles()
    with store.transaction() as txn:
        txn.upsert(COUNTRIES, countries((3, "Perú"), (5, "Fiji")))
        txn.delete(COUNTRIES, countries((4, ""), (99, "")).select(COUNTRIES.key))
    stored_df = store.read(COUNTRIES)
    assert sorted_rows(stored_df) == [
        (1, "Spain"),
        (2, "Chad"),
        (3, "Perú"),
        (5, "Fiji"),
    ]
    assert set(stored_df.inputFiles()) & {*unaffected_files, *affected_files} == set(
        unaffected_files
    )
    for folder in store.unused_folders():
        assert not any(folder in file for file in stored_df.inputFiles())


def test_compaction_merges_small_files_and_keeps_earlier_versions(store, countries):
    with store.transaction() as txn:
        large_df = txn.append(
            COUNTRIES, countries(*((key, str(key)) for key in range(3, 3000)))
        )
        for key in range(3):
            txn.append(COUNTRIES, countries((key, "Spain")))
    with store.transaction() as txn:
        txn.compact(small_bytes=5000)
    files = store.read(COUNTRIES).inputFiles()
    assert len(files) == 2 and large_df.inputFiles()[0] in files
    assert sorted_rows(store.read(COUNTRIES)) == sorted_rows(
        store.snapshot(1).read(COUNTRIES)
    )
    assert (len(store.unused_folders()), store.unused_folders(keep_versions=2)) == (
        3,
        [],
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(checkpoint_dir)
    assert not file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_location(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_namespace_create_preserves_rows_and_reset_preserves_staging(spark, tmp_path):
    namespace = Namespace(spark, "catalog_under_test", str(tmp_path / "it's here"))
    namespace.create()
    namespace.append_all(
        make_warehouse(spark, {STAGING: [title(1)], COUNTRIES: [(1, "Spain")]})
    )

    def get_nonzero_row_counts():
        row_counts_df = namespace.warehouse().row_counts(*TABLES, name="rows")
        return sorted_rows(row_counts_df.filter("rows > 0"))

    namespace.create()
    assert get_nonzero_row_counts() == [("catalog_raw", 1), ("dim_paises", 1)]
    spark.sql(f"DROP TABLE {namespace.qualified(FACTS)}")
    for _ in range(2):
        namespace.reset()
        assert get_nonzero_row_counts() == [("catalog_raw", 1)]
