"""Test reports against hand-computed results for a synthetic catalog of twelve edge cases."""

from __future__ import annotations

import pytest

from starreel.plans import duplicates, integrity, load, reports, views
from starreel.plans.credits import Match
from starreel.plans.report_run import catalog_preview, write_reports
from starreel.schema import CONTENT, FACTS, STAGING
from starreel.sources.namespace import Namespace
from starreel.sources.store import Store
from tests.support.tables import (
    make_dataframe,
    collect_rows,
    sorted_rows,
    title,
    make_warehouse,
)

EDGE_CASES = [
    title(1),
    title(2, duration="89 min", director="Ram"),
    title(3, duration="120 min", country="Spain, Andorra"),
    title(4, duration="121 min", country=", Spain"),
    title(5, country="Spain,"),
    title(6, rating="74 min", duration=None),
    title(7, rating=None, director="", country=None),
    title(8, title="t1", director="ANA RÁMOS"),
    title(
        9,
        type="TV Show",
        duration="2 Seasons",
        listed_in="TV Dramas",
        date_added=" July 15, 2020",
    ),
    title(10, date_added="", duration=None),
    title(11, country="Niger", listed_in=" Dramas"),
    title(12, country="Nigeria", director="x" * 151),
]

EXPECTED = {
    views.country_summary: [
        ("Spain", 6, 5, 1),
        ("Niger", 2, 2, 0),
        ("Nigeria", 1, 1, 0),
    ],
    reports.type_share: [("Movie", 10, 100.0), ("TV Show", 1, 10.0)],
    reports.top_countries: [("Spain", 6), ("Niger", 2), ("Nigeria", 1)],
    reports.coproductions: [(6, 4, 2)],
    reports.added_by_year: [(2020, 1), (2019, 8)],
    reports.month_seasonality: [(3, "March", 8, 1), (7, "July", 1, 2)],
    reports.top_directors: [("Ram", 8), ("Ana Ramos", 7)],
    reports.top_genres: [("Dramas", 9), ("TV Dramas", 1)],
    reports.runtime_by_year: [(2018, 97.5)],
    reports.rating_mix: [("PG", 8, 1, 9), ("UR", 1, 0, 1)],
    reports.market_formats: [("Spain", 5, 1, 6)],
    reports.top_genres_by_country: [],
    duplicates.duplicate_facts: [],
    integrity.broken_links: [],
    integrity.repeated_key_values: [],
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("edge_cases")))
    load.full_load(store, make_dataframe(spark, STAGING, EDGE_CASES))
    return store.warehouse()


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(warehouse, report):
    assert collect_rows(report(warehouse)) == EXPECTED[report]


def test_deduplication_drops_fact_but_keeps_content_row(warehouse):
    assert (warehouse[CONTENT].count(), warehouse[FACTS].count()) == (11, 10)
    unreferenced_keys = sorted_rows(
        integrity.find_unreferenced_rows(warehouse), "natural_key"
    )
    assert unreferenced_keys == [("s8",), ("x" * 150,)]


def test_report_parameters(warehouse):
    assert collect_rows(reports.top_countries(warehouse, count=1)) == [("Spain", 6)]
    assert collect_rows(reports.coproductions(warehouse, "Japan")) == [(0, None, None)]
    assert collect_rows(reports.market_formats(warehouse, ["NÍGER"])) == [
        ("Niger", 2, 0, 2)
    ]
    top_genres_df = reports.top_genres_by_country(warehouse, ["Spain"], count=1)
    assert collect_rows(top_genres_df) == [("Spain", "Dramas", 6)]
    year_violations_df = (
        integrity.find_implausible_years(warehouse, first=2019)
        .select("side")
        .distinct()
    )
    assert collect_rows(year_violations_df) == [("too_early",)]


@pytest.mark.parametrize(
    ("low", "high", "priority"),
    [
        (2, 5, "Prioridad Alta en Servidores"),
        (6, 6, "Prioridad Media"),
        (7, 9, "Prioridad Baja"),
    ],
)
def test_medium_priority_bounds_are_inclusive(warehouse, low, high, priority):
    largest_segment, *other_segments = collect_rows(
        reports.duration_segments(warehouse, low, high)
    )
    assert largest_segment == ("Película Estándar (90-120 min)", 6, priority)
    assert [row[1:] for row in other_segments] == [(1, "Prioridad Baja")] * 4


def test_items_mode_matches_only_whole_list_items(warehouse):
    countries_df = reports.top_countries(warehouse, match=Match.ITEMS)
    assert collect_rows(countries_df) == [
        ("Spain", 6),
        ("Andorra", 1),
        ("Niger", 1),
        ("Nigeria", 1),
    ]
    directors_df = reports.top_directors(warehouse, match=Match.ITEMS)
    assert collect_rows(directors_df) == [("Ana Ramos", 7), ("Ram", 1)]


def test_registers_sql_tables_views_and_functions(spark, warehouse):
    views.register_sql_objects(warehouse, headings=True)
    tv_shows_df = spark.sql("""
        SELECT `Título`, f_clasificar_duracion(Tipo, `Duración`), release_year, `Total Títulos`
        FROM v_catalogo_completo JOIN fact_catalogo USING (fact_id)
        JOIN v_resumen_paises USING (`País`)
        WHERE fold_text(Tipo) = 'tv show'""")
    assert collect_rows(tv_shows_df) == [("T9", "Serie de TV", 2018, 6)]


def test_persistent_views_and_function_are_visible_to_new_session(spark, warehouse):
    namespace = Namespace(spark, "shared_catalog")
    namespace.create()
    namespace.append_all(warehouse)
    views.store_definitions(namespace)
    new_session = spark.newSession()
    new_session.catalog.setCurrentDatabase("shared_catalog")
    assert (
        collect_rows(new_session.table("v_resumen_paises"))
        == EXPECTED[views.country_summary]
    )
    catalog_df = new_session.table("v_catalogo_completo")
    assert sorted_rows(catalog_df) == sorted_rows(views.full_catalog(warehouse))
    segment_df = catalog_df.filter("titulo = 'T9'").selectExpr(
        "f_clasificar_duracion(tipo, duracion)"
    )
    assert collect_rows(segment_df) == [("Serie de TV",)]


def test_preview_skips_facts_without_matching_content(spark):
    fact_rows = [(fact_id, int(fact_id >= 60)) for fact_id in range(70)]
    warehouse = make_warehouse(spark, {FACTS: fact_rows, CONTENT: [(1, "s1")]})
    assert collect_rows(catalog_preview(warehouse, rows=3), "fact_id") == [
        (60,),
        (61,),
        (62,),
    ]


def test_rerunning_reports_overwrites_previous_output(spark, warehouse, store):
    write_reports(make_warehouse(spark, {}), store.location)
    assert write_reports(warehouse, store.location).count() == 14
    snapshot = store.snapshot()
    assert collect_rows(snapshot.read_as_written("q03_coproductions")) == [(6, 4, 2)]
    assert collect_rows(snapshot.read_as_written("q04_added_by_year")) == [
        (2020, 1),
        (2019, 8),
    ]
