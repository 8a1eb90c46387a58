"""Tests for physical plan properties that determine whether queries scale to a large catalog."""

from __future__ import annotations

import pytest

from starreel.plans import facts
from starreel.queries import catalog_lookups, credits, quality, reporting, trends
from starreel.schema import CONTENT, FACTS
from starreel.sources.namespace import Namespace
from starreel.sources.scratch import materialize
from starreel.warehouse import Warehouse
from tests.support.tables import make_dataframe, sorted_rows

ANALYSES = [
    reporting.view_full_catalog,
    reporting.type_share,
    reporting.top_countries,
    reporting.top_directors,
    reporting.runtime_by_year,
    reporting.rating_mix,
    reporting.duration_segments,
    reporting.top_genres_by_country,
    credits.substring_credit_audit,
    credits.coproduction_rates,
    credits.genre_affinity,
    credits.director_careers,
    quality.check_foreign_key,
    quality.find_duplicates,
    trends.release_to_add_lag,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", ANALYSES, ids=lambda query: query.__name__)
def test_plan_avoids_cross_joins_python_udfs_and_description_column(
    shuffling_spark, sample_dir, plan_of, query
):
    plan = plan_of(query(shuffling_spark, sample_dir))
    for forbidden in (
        "CartesianProduct",
        "NestedLoopJoin",
        "EvalPython",
        "description",
    ):
        assert forbidden not in plan


@pytest.mark.parametrize(
    "query", [reporting.view_full_catalog, quality.check_foreign_key]
)
def test_dimensions_are_broadcast_only_if_small(
    spark, shuffling_spark, sample_dir, plan_of, query
):
    assert "SortMergeJoin" not in plan_of(query(spark, sample_dir))
    assert "Broadcast" not in plan_of(query(shuffling_spark, sample_dir))


@pytest.mark.parametrize(
    "query", [credits.top_directors_by_country, catalog_lookups.longest_films_by_year]
)
def test_top_n_per_group_applies_limit_before_shuffle(
    spark, sample_dir, plan_of, query
):
    assert "row_number(), 3, Partial" in plan_of(query(spark, sample_dir))


def test_top_n_report_avoids_global_sort(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        reporting.top_directors(spark, sample_dir)
    )


def test_year_range_check_uses_predicate_pushdown(spark, sample_dir, plan_of):
    pushed_filter = "Or(LessThan(release_year,1895),GreaterThan(release_year,2026))"
    assert pushed_filter in plan_of(quality.check_year_range(spark, sample_dir))


def test_clustered_facts_are_pruned_by_year_and_content(spark, tmp_path, plan_of):
    location = str(tmp_path / "facts")
    facts.write_clustered(
        make_dataframe(spark, FACTS, [(1, 7, 1, 1, 1, 1, 2020)]), location
    )
    filtered_df = facts.read_clustered(spark, location).filter(
        "release_year = 2020 AND contenido_id = 7"
    )
    plan = plan_of(filtered_df)
    assert (
        "PartitionFilters: [isnotnull(release_year" in plan
        and "EqualTo(contenido_id,7)" in plan
    )


def test_bucketed_facts_join_content_without_shuffle(
    shuffling_spark, sample_dir, plan_of
):
    source = Warehouse.from_folder(shuffling_spark, sample_dir)
    namespace = Namespace(shuffling_spark, "bucketed_catalog", buckets=4)
    namespace.create()
    namespace.append_all(source)
    joined_df = namespace.warehouse().facts_with_content("title")
    assert "Exchange" not in plan_of(joined_df)
    assert sorted_rows(joined_df) == sorted_rows(source.facts_with_content("title"))


def test_catalog_preview_avoids_shuffle(shuffling_spark, sample_dir, plan_of):
    plan = plan_of(catalog_lookups.first_catalog_rows(shuffling_spark, sample_dir))
    assert "hashpartitioning" not in plan and "In(contenido_id" in plan


def test_descriptions_are_not_broadcast_based_on_compressed_size(spark, plan_of):
    content_df = spark.range(2000).selectExpr(
        "id contenido_id", "repeat('x', 20000) description"
    )
    tables = {
        CONTENT: materialize(content_df),
        FACTS: make_dataframe(spark, FACTS, [(1, 7)]),
    }
    joined_df = Warehouse(tables.get).facts_with_content("description")
    assert "SortMergeJoin" in plan_of(joined_df) and joined_df.count() == 1
