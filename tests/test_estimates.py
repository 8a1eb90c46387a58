"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from starreel.queries import estimation
from starreel.queries.shared_sql import (
    COUNTRY_ITEMS,
    DIRECTOR_ITEMS,
    IS_FILM,
    MINUTES,
    key,
)
from tests.support.duck import run_sql
from tests.support.tables import plain, collect_rows


@pytest.fixture(params=["large", "awkward_dir", "empty_dir"])
def data_dir(request, data_root):
    if request.param == "large":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(request.param)


def test_director_estimates_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT c.item, anio_added, count(DISTINCT fact_id), count(DISTINCT d.item)
            FROM fact_catalogo JOIN dim_dates USING (date_id)
            JOIN {COUNTRY_ITEMS} c USING (pais_id) JOIN {DIRECTOR_ITEMS} d USING (director_id)
            GROUP BY GROUPING SETS ((c.item, anio_added), (c.item))""",
    )
    estimated = collect_rows(estimation.approx_directors_by_country(spark, data_dir))
    assert len(estimated) == len(exact)
    assert {row[:3]: row[3] for row in estimated} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_runtime_quantile_rank_error_is_within_one_percent(spark, data_dir):
    runtimes_by_decade = dict(
        run_sql(
            data_dir,
            f"""SELECT release_year // 10 * 10, list_sort(list({MINUTES}))
                FROM fact_catalogo JOIN dim_contenido USING (contenido_id)
                WHERE {IS_FILM} AND contains({key("duration")}, 'min') AND {MINUTES} > 0
                  AND release_year BETWEEN 1895 AND 2026
                GROUP BY 1""",
        )
    )
    estimated = collect_rows(estimation.approx_runtime_quantiles(spark, data_dir))
    assert sorted(row[0] for row in estimated) == sorted(runtimes_by_decade)
    for decade, num_films, *quantiles in estimated:
        runtimes = runtimes_by_decade[decade]
        assert num_films == len(runtimes) and quantiles == sorted(quantiles)
        for fraction, value in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(runtimes, value) + 1
            max_rank = bisect_right(runtimes, value)
            tolerance = 0.01 * num_films + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= fraction * num_films <= max_rank + tolerance
            )


def test_frequent_names_include_all_heavy_hitters_and_exclude_rare_items(
    spark, data_dir
):
    columns = ("director", "country", "listed_in")
    staged_rows = run_sql(data_dir, f"SELECT {', '.join(columns)} FROM catalog_raw")
    exact_counts = Counter(
        (column, item)
        for row in staged_rows
        for column, value in zip(columns, row)
        for item in {part.strip(" ") for part in plain(value or "").split(",")}
        - {"", "unknown"}
    )
    estimated = collect_rows(estimation.approx_frequent_names(spark, data_dir))
    approx_counts = {row[:2]: row[2] for row in estimated}
    assert {
        name for name, count in exact_counts.items() if count >= 0.01 * len(staged_rows)
    } <= approx_counts.keys()
    for name, estimate in approx_counts.items():
        assert exact_counts[name] >= 0.005 * len(staged_rows)
        assert abs(estimate - exact_counts[name]) <= 0.002 * len(staged_rows)
