"""Tests for load guarantees: atomicity, idempotency and quarantining of invalid rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from starreel.plans import cleaning, dimensions, load
from starreel.plans.integrity import IntegrityError, audit_new_rows
from starreel.schema import (
    CONTENT,
    COUNTRIES,
    DIMENSIONS,
    DIRECTORS,
    FACTS,
    QUARANTINE,
    STAGING,
    STAR,
)
from starreel.sources.scratch import materialize
from starreel.sources.store import Store
from tests.support.tables import make_dataframe, sorted_rows, title, make_warehouse

ROWS_WITH_ERRORS = [
    title(1),
    title(2, rating="74 min"),
    title(3, release_year=None),
    title(4, type="Short"),
    title(5, title="t" * 251, director=None),
    title(6, show_id="S1", title="Another"),
    title(7, show_id="S1", title="t1"),
]
EXPECTED_REJECTIONS = [
    (2, "misplaced_duration"),
    (3, "missing_value"),
    (4, "bad_type"),
    (5, "too_long"),
    (6, "conflict"),
]


def contents(store, *tables) -> dict:
    return {table.name: sorted_rows(store.read(table)) for table in tables}


def test_interrupted_load_commits_nothing_and_rerun_completes(spark, store):
    load.full_load(store, make_dataframe(spark, STAGING, [title(9, country="Chad")]))
    before = contents(store, *STAR, QUARANTINE)
    steps = []

    def interrupt_before_commit(step):
        steps.append(step)
        assert contents(store, *STAR, QUARANTINE) == before
        if step == "audit":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load.full_load(
            store,
            make_dataframe(spark, STAGING, ROWS_WITH_ERRORS),
            interrupt_before_commit,
        )
    assert steps == ["screening", "dimensions", "facts", "audit"]
    assert contents(store, *STAR, QUARANTINE) == before

    load.full_load(store, make_dataframe(spark, STAGING, ROWS_WITH_ERRORS))
    assert sorted_rows(store.read(FACTS)) == [(1, 1, 1, 1, 1, 1, 2018)]
    assert sorted_rows(store.read(COUNTRIES)) == [(1, "Spain")]
    assert (
        sorted_rows(store.read(QUARANTINE), "src_ord", "outcome") == EXPECTED_REJECTIONS
    )
    assert sorted_rows(store.read(load.LOADED_ROWS), "fact_id", "src_ord") == [
        (1, 1),
        (2, 7),
    ]


def test_load_writes_valid_descriptions_once_without_shuffle(
    spark, store, monkeypatch, capsys
):
    staging_df = materialize(
        make_dataframe(spark, STAGING, [*ROWS_WITH_ERRORS, *map(title, range(10, 50))])
    )
    original_write = DataFrameWriter.parquet
    written_counts = []
    exchanges = []

    def count_descriptions(writer, path):
        original_write(writer, path)
        if "description" in writer._df.columns:
            written_counts.append(
                spark.read.parquet(path).dropna(subset="description").count()
            )
        if CONTENT.name in path:
            writer._df.explain("formatted")
            exchanges.extend(
                re.findall(r"\) Exchange\nInput.*description", capsys.readouterr().out)
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", count_descriptions)
    load.full_load(store, staging_df)
    assert sorted_rows(store.read(CONTENT), "description") == [("x",)] * 41
    assert sorted_rows(store.read(QUARANTINE), "description") == [("x",)] * len(
        EXPECTED_REJECTIONS
    )
    assert (sorted(written_counts), exchanges) == (
        [len(EXPECTED_REJECTIONS), len(EXPECTED_REJECTIONS), 41],
        [],
    )


def test_validation_shuffles_only_rows_with_duplicate_ids(shuffling_spark):
    rows = [title(number) for number in range(6000)]
    rows += [title(n, src_ord=6000 + n, description="xy"[n % 2]) for n in range(2000)]
    staging_df = materialize(make_dataframe(shuffling_spark, STAGING, rows).coalesce(1))
    # The threshold allows broadcasting the 2,000 duplicate IDs, but not their row versions.
    shuffling_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "60k")
    validated_df = cleaning.validate_staging(staging_df).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = sorted_rows(validated_df, "src_ord", "outcome", "opens_title", "task")
    assert [row[:3] for row in actual] == [
        (n, "conflict" if n >= 6000 and n % 2 else "accepted", n < 6000)
        for n in range(8000)
    ]
    assert len({partition_id for *_, partition_id in actual[2000:6000]}) == 1


@pytest.mark.parametrize("position", [200, 70], ids=["unique", "repeated"])
def test_every_fact_references_correct_title(spark, store, position):
    rows = [
        title(70),
        title(3),
        title(9, src_ord=position),
        title(3, src_ord=99, director="Bo"),
    ]
    load.full_load(store, make_dataframe(spark, STAGING, rows))
    joined_df = store.read(load.LOADED_ROWS).join(store.read(CONTENT), CONTENT.key)
    assert sorted_rows(joined_df, "show_id", CONTENT.natural_key) == [
        (show_id, show_id) for show_id in ("s3", "s3", "s70", "s9")
    ]


def test_incremental_load_preserves_keys_and_is_idempotent(spark, store):
    existing_tables = {
        CONTENT: [(10, "s0", "Movie", "T1", "PG", None, None)],
        DIRECTORS: [(30, "ANA RAMOS"), (20, "Ána Ramos")],
        FACTS: [
            (50, 10, 20, None, None, None, 2018),
            (60, 3, 4, None, None, None, 2018),
        ],
    }
    store.replace(
        {
            table: make_dataframe(spark, table, rows)
            for table, rows in existing_tables.items()
        }
    )
    staging_df = make_dataframe(
        spark,
        STAGING,
        [title(0, title="Changed"), *ROWS_WITH_ERRORS, title(8, director="Bo")],
    )

    load.incremental_load(store, staging_df)
    assert sorted_rows(store.read(FACTS)) == [
        *existing_tables[FACTS],
        (63, 12, 31, 1, 1, 1, 2018),
    ]
    assert sorted_rows(store.read(CONTENT), "contenido_id", "title") == [
        (10, "T1"),
        (11, "T1"),
        (12, "T8"),
    ]
    after_first_load = contents(store, *STAR, QUARANTINE)
    load.incremental_load(store, staging_df)
    assert contents(store, *STAR, QUARANTINE) == after_first_load


def test_incremental_load_rewrites_only_fact_files_with_duplicates(spark, store):
    with store.transaction() as txn:
        txn.append(
            CONTENT, make_dataframe(spark, CONTENT, [(1, "s0", "Movie", "Old", "PG")])
        )
        original_df, duplicate_df = (
            txn.append(
                FACTS,
                make_dataframe(spark, FACTS, [(key, 1, *[None] * 4, 1999)]).coalesce(1),
            )
            for key in (1, 2)
        )
    load.incremental_load(store, make_dataframe(spark, STAGING, [title(1)]))
    files = set(store.read(FACTS).inputFiles())
    assert set(original_df.inputFiles()) < files and files.isdisjoint(
        duplicate_df.inputFiles()
    )
    assert sorted_rows(store.read(FACTS), "fact_id") == [(1,), (3,)]
    load.incremental_load(store, make_dataframe(spark, STAGING, [title(1)]))
    assert set(store.read(FACTS).inputFiles()) == files


def test_loaded_facts_are_clustered_by_release_year(shuffling_spark, tmp_path):
    store = Store(shuffling_spark, str(tmp_path))
    rows = [title(number, release_year=1950 + number % 40) for number in range(800)]
    load.full_load(store, make_dataframe(shuffling_spark, STAGING, rows))
    facts_df = store.read(FACTS)
    assert len(facts_df.inputFiles()) == 8
    assert (
        facts_df.filter("release_year = 1971")
        .select("_metadata.file_name")
        .distinct()
        .count()
        <= 2
    )


@pytest.mark.parametrize("dimension", DIMENSIONS, ids=lambda dimension: dimension.name)
def test_load_dimension_is_idempotent(spark, store, dimension):
    staging_df = make_dataframe(spark, STAGING, ROWS_WITH_ERRORS)
    assert (
        not dimensions.load_dimension(store, dimension, staging_df)
        .filter("added")
        .isEmpty()
    )
    after_first_load = contents(store, dimension, QUARANTINE)
    assert (
        dimensions.load_dimension(store, dimension, staging_df)
        .filter("added")
        .isEmpty()
    )
    assert contents(store, dimension, QUARANTINE) == after_first_load


def test_content_dimension_load_does_not_require_release_year(spark, store):
    dimensions.load_dimension(
        store, CONTENT, make_dataframe(spark, STAGING, ROWS_WITH_ERRORS)
    )
    assert sorted_rows(store.read(CONTENT), "show_id_original") == [("s1",), ("s3",)]
    rejections = sorted_rows(store.read(QUARANTINE), "src_ord", "outcome")
    assert rejections == [row for row in EXPECTED_REJECTIONS if row[0] != 3]


def test_split_staging_preserves_every_row_exactly_once(spark, store):
    staging_df = make_dataframe(spark, STAGING, ROWS_WITH_ERRORS)
    cleaning.split_staging(store, staging_df)
    combined_df = store.read(cleaning.ACCEPTED_STAGING).union(
        store.read(QUARANTINE).drop("outcome")
    )
    assert sorted_rows(combined_df) == sorted_rows(staging_df)


def test_constraint_violation_rejects_entire_insert(spark, store):
    def insert_countries(*names):
        df = spark.createDataFrame(
            list(enumerate(names)), "place bigint, country_name string"
        )
        load.insert_rows(store, COUNTRIES, df, "place")

    insert_countries("Spain", "Chad")
    with pytest.raises(IntegrityError, match="dim_paises.country_name: unique"):
        insert_countries("Peru", "SPÁIN")
    insert_countries("Peru")
    assert sorted_rows(store.read(COUNTRIES)) == [
        (1, "Spain"),
        (2, "Chad"),
        (3, "Peru"),
    ]


def test_audit_detects_each_violation_type_in_new_rows_only(spark):
    warehouse = make_warehouse(
        spark,
        {
            CONTENT: [
                (1, "old", "Odd", "A", "R"),
                (2, "OLD", "Odd", "B", "R"),
                (11, "s", "Short"),
            ],
            COUNTRIES: [(1, "Spain"), (11, "spain"), (12, "c" * 101), (12, "Chad")],
            FACTS: [(1, 5, 5, 5, 5, 5, 1999), (11, 1, 64, 2, None, None, 1999)],
        },
    )
    with pytest.raises(IntegrityError) as exc_info:
        audit_new_rows(warehouse, dict.fromkeys(STAR, 10))
    assert sorted(map(tuple, exc_info.value.violations)) == [
        ("dim_contenido", "rating", "required", 1),
        ("dim_contenido", "tipo", "allowed", 1),
        ("dim_contenido", "title", "required", 1),
        ("dim_directores", "director_id", "link", 1),
        ("dim_paises", "country_name", "unique", 1),
        ("dim_paises", "country_name", "width", 1),
        ("dim_paises", "pais_id", "link", 1),
        ("dim_paises", "pais_id", "unique", 1),
    ]
    audit_new_rows(warehouse, dict.fromkeys(STAR, 12))
