"""Test analyses and quality checks against hand-computed results on a flawed synthetic catalog."""

from __future__ import annotations

from datetime import date

import pytest

from starreel.queries import (
    catalog_lookups,
    credits,
    loading,
    quality,
    staging_lookups,
    trends,
)
from starreel.schema import CONTENT, COUNTRIES, DATES, DIRECTORS, FACTS, GENRES, STAGING
from tests.support.tables import sorted_rows, title, write_folder

TABLES = {
    CONTENT: [
        (1, "s1", "Movie", "A", "R"),
        (2, "s2", "TV Show", "B", "G"),
        (3, "s3", "MOVIE", "a", "UR"),
    ],
    DIRECTORS: [(1, "Ana"), (2, "Ana, Anabel"), (3, "Unknown")],
    COUNTRIES: [(1, "Niger"), (2, "Nigeria, niger"), (3, "Nigeria")],
    GENRES: [(1, "Dramas"), (2, "Dramas, Sagas"), (3, "Sagas")],
    DATES: [
        (1, date(2020, 1, 6), 2020, 1, "January", 1, "Monday"),
        (2, date(2021, 1, 4), 2021, 1, "January", 1, "Monday"),
    ],
    # Fact 3 duplicates fact 1. Fact 4 has an orphaned content key, a null date and an invalid year.
    FACTS: [
        (1, 1, 1, 1, 1, 1, 2010),
        (2, 2, 2, 2, 2, 2, 2021),
        (3, 3, 1, 3, 1, 2, 2010),
        (4, 9, 3, 1, 1, None, 1800),
    ],
    STAGING: [
        title(1),
        title(2, show_id="S1", type="Short", country=", Spain", duration="95"),
        title(3, title=None, country=None, date_added="soon", duration=" 2 Seasons"),
        title(4, rating="74 min", duration=""),
        title(5, show_id="s2", rating="r" * 21, duration=None),
    ],
}

EXPECTED_CUBE = {
    2020: [("Movie", 1, 1), (None, 1, 1)],
    2021: [("Movie", 1, 1), ("TV Show", 1, 1), (None, 2, 2)],
    None: [("Movie", 2, 1), ("TV Show", 1, 1), (None, 3, 2)],
}

EXPECTED = {
    trends.catalog_growth: [
        (date(2020, 1, 1), 1, 1, None, None),
        *((date(2020, month, 1), 0, 1, None, None) for month in range(2, 13)),
        (date(2021, 1, 1), 2, 3, 1, 1.0),
    ],
    trends.audience_groups: [
        (2020, "adult", 1, 1, 0, 1.0),
        (2021, "children", 1, 0, 1, 0.5),
        (2021, "other", 1, 1, 0, 0.5),
    ],
    trends.additions_cube: [
        (year, quarter, day, *cell)
        for year, cells in EXPECTED_CUBE.items()
        for quarter in (1, None)
        for day in ("Monday", None)
        for cell in cells
    ],
    trends.release_to_add_lag: [
        (2020, "Movie", 1, 0, 10.0, 10, 10),
        (2021, "Movie", 1, 0, 11.0, 11, 11),
        (2021, "TV Show", 1, 1, 0.0, 0, 0),
    ],
    credits.country_genre_matrix: [
        ("Niger", "Dramas", 3, 1.0, 1),
        ("Niger", "Sagas", 1, 1 / 3, 2),
        ("Nigeria", "Dramas", 2, 1.0, 1),
        ("Nigeria", "Sagas", 1, 0.5, 2),
    ],
    credits.coproduction_rates: [
        ("Niger", 3, 2, 1, 1 / 3, 1, "Nigeria"),
        ("Nigeria", 2, 1, 1, 0.5, 1, "Niger"),
    ],
    credits.genre_affinity: [
        ("Dramas", "Sagas", 1, 0.25, 1.0),
        ("Sagas", "Dramas", 1, 1.0, 1.0),
    ],
    credits.top_directors_by_country: [
        ("Niger", "Ana", 2, 1),
        ("Niger", "Anabel", 1, 2),
        ("Nigeria", "Ana", 2, 1),
        ("Nigeria", "Anabel", 1, 2),
    ],
    credits.director_careers: [
        ("Ana", 3, 2, 1, 1, 2010, 2021, 11),
        ("Anabel", 1, 0, 1, 1, 2021, 2021, None),
    ],
    credits.substring_credit_audit: [
        ("dim_categorias", "Dramas", 4, True, 4),
        ("dim_categorias", "Sagas", 1, True, 1),
        ("dim_directores", "Ana", 3, True, 3),
        ("dim_directores", "Anabel", 1, False, 0),
        ("dim_paises", "Niger", 3, True, 4),
        ("dim_paises", "Nigeria", 2, True, 2),
    ],
    credits.item_bridge: [
        (1, "dim_categorias", "Dramas", 1, 1.0),
        (1, "dim_directores", "Ana", 1, 1.0),
        (1, "dim_paises", "Niger", 1, 1.0),
        (2, "dim_categorias", "Dramas", 1, 0.5),
        (2, "dim_categorias", "Sagas", 2, 0.5),
        (2, "dim_directores", "Ana", 1, 0.5),
        (2, "dim_directores", "Anabel", 2, 0.5),
        (2, "dim_paises", "Niger", 2, 0.5),
        (2, "dim_paises", "Nigeria", 1, 0.5),
        (3, "dim_categorias", "Dramas", 1, 1.0),
        (3, "dim_directores", "Ana", 1, 1.0),
        (3, "dim_paises", "Nigeria", 1, 1.0),
        (4, "dim_categorias", "Dramas", 1, 1.0),
        (4, "dim_paises", "Niger", 1, 1.0),
    ],
    catalog_lookups.genres_of_leading_markets: [
        ("Niger", "Dramas", 3, 1.0),
        ("Niger", "Sagas", 1, 1 / 3),
        ("Nigeria", "Dramas", 2, 1.0),
        ("Nigeria", "Sagas", 1, 0.5),
    ],
    staging_lookups.supplied_countries: [
        (1, "Spain", "Spain"),
        (2, ", Spain", "Spain"),
        (3, None, "Unknown"),
        (4, "Spain", "Spain"),
        (5, "Spain", "Spain"),
    ],
    staging_lookups.duration_amounts: [
        (1, "90 min", 90),
        (2, "95", 95),
        (3, " 2 Seasons", 2),
        (4, "", 0),
        (5, None, None),
    ],
    loading.build_fact: [
        (1, 1, 1, 1, 1, 1, 1, 2018),
        (2, 2, 1, 1, None, 1, 1, 2018),
        (3, 3, 2, 1, 2, 1, None, 2018),
        (4, 5, 3, 1, 1, 1, 1, 2018),
    ],
    quality.staging_profile: [
        ("country", 5, 1, 0, 0, 1, 2, 7),
        ("date_added", 5, 0, 0, 0, 4, 2, 13),
        ("description", 5, 0, 0, 0, 0, 1, 1),
        ("director", 5, 0, 0, 0, 0, 1, 9),
        ("duration", 5, 1, 1, 1, 0, 4, 10),
        ("listed_in", 5, 0, 0, 0, 0, 1, 6),
        ("rating", 5, 0, 0, 0, 0, 3, 21),
        ("show_id", 5, 0, 0, 0, 0, 4, 2),
        ("title", 5, 1, 0, 0, 0, 4, 2),
        ("type", 5, 0, 0, 0, 0, 2, 5),
    ],
    quality.reload_changes: [
        ("s1", 1, 1, "changed"),
        ("s2", 2, None, "dropped"),
        ("s3", 3, None, "dropped"),
    ],
    quality.lookup_miss_audit: [
        ("country", "leading_comma", 1, 2),
        ("date_added", "bad_date", 1, 3),
    ],
    quality.find_duplicates: [(3, "a", 2)],
    quality.check_unique: [("catalog_raw", "show_id", "S1", 2)],
    quality.check_not_null: [(3, "title", "s3")],
    quality.check_domain: [(2, "S1", "Short")],
    quality.check_length: [(5, "rating", 21, 20)],
    quality.check_foreign_key: [(4, "contenido_id", 9)],
    quality.check_year_range: [(4, None, 1800, "too_early")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert sorted_rows(query(spark, folder)) == EXPECTED[query]


def test_chain_and_star_graphs_each_form_one_connected_component(spark, tmp_path):
    director_lists = [f"A{n:03}, A{n + 1:03}" for n in range(100)] + [
        f"Hub, B{n:03}" for n in range(200)
    ]
    chain_rows = [
        title(n, show_id=f"s{n // 2}", title=f"T{(n + 1) // 2}") for n in range(100)
    ]
    star_rows = [
        title(n, show_id="hub" if n % 2 else None, title=f"U{n // 2}")
        for n in range(100, 300)
    ]
    tables = {
        DIRECTORS: list(enumerate(director_lists)),
        FACTS: [(key, key, key) for key in range(len(director_lists))],
        STAGING: chain_rows + star_rows,
    }
    folder = write_folder(tmp_path, tables)
    networks = sorted_rows(
        credits.director_networks(spark, folder), "network", "network_size"
    )
    assert networks == [("A000", 101)] * 101 + [("B000", 201)] * 201
    clusters = sorted_rows(
        quality.duplicate_clusters(spark, folder), "cluster_id", "cluster_size"
    )
    assert clusters == [(0, 100)] * 100 + [(100, 200)] * 200
