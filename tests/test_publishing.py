"""Tests for the published fact table's file layout and the formatted reports."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq

from starreel.plans import load, presentation
from starreel.plans.facts import count_files_per_year
from starreel.queries.loading import published_fact_layout
from starreel.schema import CONTENT, FACTS, FEED, STAGING
from starreel.sources.store import Store
from tests.support.tables import (
    make_dataframe,
    sorted_rows,
    title,
    make_warehouse,
    write_folder,
)


def read_clustering_values(store: Store) -> list[list[tuple]]:
    """Read the clustering column values of each fact file with PyArrow, bypassing Spark."""
    paths = [urlparse(file).path for file in store.read(FACTS).inputFiles()]
    rows_by_file = [
        pq.read_table(path, columns=list(FACTS.clustering)).to_pylist()
        for path in paths
    ]
    return sorted(
        [tuple(row.values()) for row in rows] for rows in rows_by_file if rows
    )


def assert_range_clustered(store: Store) -> None:
    rows_by_file = read_clustering_values(store)
    rows = [row for file_rows in rows_by_file for row in file_rows]
    assert len(rows_by_file) > 1 and rows == sorted(rows)


def test_loads_deletes_and_compaction_preserve_range_clustering(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    store = Store(session, str(tmp_path))
    titles = [title(n, release_year=1990 + n * 7 % 13) for n in range(200)]
    load.full_load(store, make_dataframe(session, STAGING, titles[:120]))
    assert_range_clustered(store)

    load.incremental_load(store, make_dataframe(session, STAGING, titles[120:]))
    rows_by_file = read_clustering_values(store)
    files_per_year = {
        year: sum(f[0][0] <= year <= f[-1][0] for f in rows_by_file)
        for year in range(1990, 2003)
    }
    layout = sorted_rows(
        count_files_per_year(store.read(FACTS)), "release_year", "files", "total_files"
    )
    assert layout == [(year, count, 8) for year, count in files_per_year.items()]
    assert max(files_per_year.values()) <= 4

    store.compact()
    assert_range_clustered(store)
    with store.transaction() as txn:
        txn.delete(FACTS, txn.read(FACTS).filter("fact_id % 3 = 0").select("fact_id"))
    assert_range_clustered(store)


def test_layout_counts_facts_after_each_load(spark, tmp_path):
    staging_rows = [
        title(n, release_year=year) for n, year in enumerate([-5, 2000, 2000, 2020])
    ]
    feed_rows = [
        title(n, release_year=year) for n, year in [(1, 1), (7, 2000), (8, 2010)]
    ]
    data_dir = write_folder(tmp_path, {STAGING: staging_rows, FEED: feed_rows})
    assert sorted_rows(published_fact_layout(spark, data_dir)) == [
        (-5, 1, 1, 1, 2),
        (2000, 2, 3, 2, 2),
        (2010, 0, 1, 2, 2),
        (2020, 1, 1, 1, 2),
    ]
    assert count_files_per_year(
        Store(spark, str(tmp_path / "unwritten")).read(FACTS)
    ).isEmpty()


def test_present_reports_formats_headings_and_decimals_and_overwrites_output(
    spark, store
):
    presentation.present_reports(make_warehouse(spark, {}), store.location)
    tables = {
        CONTENT: [(1, "s1", "Movie", "A", "PG", "92 min")]
        + [(n, f"s{n}", "TV Show", "B", "PG") for n in (2, 3, 4)],
        FACTS: [(n, n, None, None, None, None, 2018) for n in (1, 2, 3, 4)],
    }
    formatted_reports = presentation.present_reports(
        make_warehouse(spark, tables), store.location
    )
    assert sorted_rows(
        presentation.unpivot_reports(formatted_reports).filter("report IN (1, 3, 8)")
    ) == [
        (1, 1, 1, "Tipo de Contenido", "Movie"),
        (1, 1, 2, "Total Títulos", "1"),
        (1, 1, 3, "Porcentaje %", "25.00"),
        (1, 2, 1, "Tipo de Contenido", "TV Show"),
        (1, 2, 2, "Total Títulos", "3"),
        (1, 2, 3, "Porcentaje %", "75.00"),
        (3, 1, 1, "Total Contenido con Sello Español", "0"),
        (3, 1, 2, "Producción 100% Española", None),
        (3, 1, 3, "Co-producción Internacional", None),
        (8, 1, 1, "Año de Estreno", "2018"),
        (8, 1, 2, "Duración Media (Minutos)", "92.0"),
    ]
