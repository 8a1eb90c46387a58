"""Tests for the models: baseline comparisons on holdout data, and synthetic edge cases."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from starreel.models import classifiers, runtime
from starreel.models.forecast import forecast_additions
from starreel.models.market_types import market_types
from starreel.models.training import is_holdout
from starreel.queries import estimation
from starreel.queries.credits_sql import COUNTRY_GENRE_MATRIX
from starreel.queries.shared_sql import IS_FILM, MINUTES, key
from starreel.queries.trends_sql import AUDIENCE
from starreel.schema import CONTENT, COUNTRIES, DATES, FACTS, GENRES
from starreel.warehouse import Warehouse
from tests.support.duck import run_sql
from tests.support.tables import collect_rows, sorted_rows, make_warehouse

LABELS = {
    estimation.predict_audience: f"""
        SELECT contenido_id, nullif({AUDIENCE}, 'other') FROM dim_contenido""",
    estimation.predict_genre: f"""
        SELECT fact_id, [trim(piece, ' ') FOR piece IN string_split({key("categoria_name")}, ',')
                         IF trim(piece, ' ') <> ''][1]
        FROM fact_catalogo JOIN dim_contenido USING (contenido_id)
        LEFT JOIN dim_categorias USING (categoria_id)""",
    estimation.predict_runtime: f"""
        SELECT fact_id, CASE WHEN contains({key("duration")}, 'min') THEN nullif({MINUTES}, 0) END
        FROM fact_catalogo JOIN dim_contenido USING (contenido_id) WHERE {IS_FILM}""",
}


@pytest.fixture
def sample(spark, sample_dir):
    return Warehouse.from_folder(spark, sample_dir)


@pytest.mark.parametrize("query", LABELS, ids=lambda query: query.__name__)
def test_edge_case_rows_have_expected_labels_and_valid_predictions(
    spark, awkward_dir, query
):
    rows = sorted_rows(query(spark, awkward_dir))
    assert [row[:2] for row in rows] == sorted(run_sql(awkward_dir, LABELS[query]))
    assert (
        0.1
        <= mean(held_out for _, label, held_out, _ in rows if label is not None)
        <= 0.3
    )
    train_labels = {label for _, label, held_out, _ in rows if not held_out} - {None}
    for _, label, held_out, predicted in rows:
        assert label is not None or not held_out
        assert (
            0 < predicted < math.inf
            if isinstance(predicted, float)
            else predicted in train_labels
        )


@pytest.mark.parametrize(
    "query",
    [*LABELS, estimation.forecast_additions, estimation.market_clusters],
    ids=lambda query: query.__name__,
)
def test_empty_warehouse_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    ("predict", "margin"),
    [(classifiers.predict_audience, 0.15), (classifiers.predict_genre, 0.25)],
)
def test_classifier_beats_majority_class_baseline(
    spark, sample, tmp_path, predict, margin
):
    holdout_rows = collect_rows(predict(sample, str(tmp_path)).filter("held_out"))
    accuracy = mean(label == predicted for _, label, _, predicted in holdout_rows)
    baseline = max(Counter(row[1] for row in holdout_rows).values()) / len(holdout_rows)
    assert accuracy >= baseline + margin
    (score,) = collect_rows(spark.read.parquet(str(tmp_path / "score")))
    assert score == pytest.approx((len(holdout_rows), accuracy, baseline))
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_holdout_labels_do_not_leak_into_predictions(sample, tmp_path):
    first_df = classifiers.predict_audience(sample, str(tmp_path / "first"))
    relabelled_df = sample[CONTENT].join(first_df, CONTENT.key)
    relabelled_df = relabelled_df.withColumn(
        "rating", expr("if(held_out, 'G', rating)")
    )
    second_df = classifiers.predict_audience(
        Warehouse(lambda _: relabelled_df), str(tmp_path / "second")
    )
    assert sorted_rows(second_df.drop("audience")) == sorted_rows(
        first_df.drop("audience")
    )


def test_single_training_class_is_predicted_for_all_titles(spark, tmp_path):
    titles = [(1, "a", "Movie", "A", "G"), (2, "b", "Movie", "B", "UR")]
    warehouse = make_warehouse(spark, {CONTENT: titles})
    predictions_df = classifiers.predict_audience(warehouse, str(tmp_path))
    assert collect_rows(predictions_df, "predicted") == [("children",)] * 2
    assert PipelineModel.load(str(tmp_path / "model")).stages


def test_audience_classifier_learns_from_duration(spark, tmp_path):
    titles = [
        (n, "s", "Movie", "T", "GR"[n % 80 // 40], f"{40 + n % 80} min")
        for n in range(400)
    ]
    warehouse = make_warehouse(spark, {CONTENT: titles})
    predictions_df = classifiers.predict_audience(warehouse, str(tmp_path))
    assert predictions_df.filter("audience != predicted").isEmpty()


def test_large_vocabulary_retains_predictive_terms(spark, tmp_path):
    def make_description(topic: int) -> str:
        return ",\n".join(f"w{topic}x{word}" for word in range(30))

    titles = [
        (n, "s", "Movie", "T", "GR"[n % 2], None, make_description(n % 300))
        for n in range(6000)
    ]
    warehouse = make_warehouse(spark, {CONTENT: titles})
    predictions_df = classifiers.predict_audience(warehouse, str(tmp_path))
    assert len(PipelineModel.load(str(tmp_path / "model")).stages[0].vocabulary) > 8000
    assert predictions_df.filter("audience != predicted").isEmpty()


@pytest.mark.parametrize("hot_group", range(8))
def test_skewed_group_does_not_distort_holdout_split(spark, hot_group):
    df = spark.range(3000).selectExpr(f"if(id < 1000, {hot_group}, id div 2) AS g")
    assignments = collect_rows(df, "g", is_holdout(df, "g"))
    assert 0.1 <= mean(held_out for _, held_out in assignments) <= 0.3
    assert len(set(assignments)) == len(dict(assignments))


def test_runtime_model_beats_mean_baseline(spark, sample, tmp_path):
    rows = runtime.predict_runtime(sample, str(tmp_path)).dropna().collect()
    train_mean = mean(row.minutes for row in rows if not row.held_out)
    mae = mean(abs(row.minutes - row.predicted) for row in rows if row.held_out)
    baseline_mae = mean(abs(row.minutes - train_mean) for row in rows if row.held_out)
    assert mae <= 0.9 * baseline_mae
    (score,) = collect_rows(spark.read.parquet(str(tmp_path / "score")))
    assert score[1:] == pytest.approx((mae, baseline_mae))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_backtest_error_is_comparable_to_seasonal_naive_baseline(
    spark, data_root, tmp_path, scale
):
    data_dir = str(data_root / scale)
    monthly_counts = run_sql(
        data_dir,
        f"""SELECT {key("tipo")}, year(fecha_real), month(fecha_real), count(*)
            FROM fact_catalogo JOIN dim_contenido USING (contenido_id)
            JOIN dim_dates USING (date_id) GROUP BY ALL""",
    )
    additions = Counter({row[:3]: row[3] for row in monthly_counts})
    rows = collect_rows(
        forecast_additions(Warehouse.from_folder(spark, data_dir), str(tmp_path))
    )
    assert [actual is None for _, _, actual, _ in rows] == (
        [False] * 12 + [True] * 12
    ) * 2

    model_error, baseline_error = Counter(), Counter()
    for title_type, month, actual, forecast in rows:
        assert 0 <= forecast < math.inf
        if actual is not None:
            assert actual == additions[title_type.lower(), month.year, month.month]
            model_error[title_type] += abs(actual - forecast)
            baseline_error[title_type] += abs(
                actual - additions[title_type.lower(), month.year - 1, month.month]
            )
    assert all(
        model_error[title_type] <= 1.25 * baseline_error[title_type]
        for title_type in model_error
    )


def film_forecasts(spark, output_dir, december_additions: list[int]) -> list[float]:
    dates = [
        (index, date(2010 + index, 12, 1)) for index in range(len(december_additions))
    ]
    date_ids = [
        index for index, count in enumerate(december_additions) for _ in range(count)
    ]
    facts = [
        {"fact_id": n, "contenido_id": 1, "date_id": date_id}
        for n, date_id in enumerate(date_ids)
    ]
    warehouse = make_warehouse(
        spark, {CONTENT: [(1, "s1", "Movie")], DATES: dates, FACTS: facts}
    )
    forecasts_df = forecast_additions(warehouse, str(output_dir))
    assert forecasts_df.count() == 48
    return [
        forecast
        for (forecast,) in collect_rows(forecasts_df.filter("forecast > 0"), "forecast")
    ]


@pytest.mark.parametrize(
    ("added", "forecasts"),
    [
        ([100, 200, 300, 400, 500], [470, 570]),
        ([100, 200, 300, 400, 420], [470, 420]),
        ([1, 2, 3, 4, 5], [4, 5]),
    ],
    ids=["steady", "slowing after the backtest", "within noise"],
)
def test_forecast_extrapolates_only_sustained_growth(spark, tmp_path, added, forecasts):
    assert film_forecasts(spark, tmp_path, added) == pytest.approx(forecasts)


def test_old_history_contributes_to_forecast_seasonality(spark, tmp_path):
    dates = [(0, date(2005, 6, 1)), (1, date(2020, 12, 1))]
    facts = [{"fact_id": n, "contenido_id": 1, "date_id": n % 2} for n in range(20)]
    warehouse = make_warehouse(
        spark, {CONTENT: [(1, "s1", "Movie")], DATES: dates, FACTS: facts}
    )
    future_df = forecast_additions(warehouse, str(tmp_path)).filter(
        "actual IS NULL AND forecast > 0"
    )
    assert collect_rows(future_df, "month_start") == [
        (date(2021, 6, 1),),
        (date(2021, 12, 1),),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_every_country_is_assigned_to_nearest_centroid(
    request, spark, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    matrix = run_sql(data_dir, COUNTRY_GENRE_MATRIX)
    genres = sorted({row[1] for row in matrix})
    profiles = defaultdict(lambda: np.zeros(len(genres)))
    title_counts = {}
    for country, genre, titles, share, _ in matrix:
        profiles[country][genres.index(genre)] = share
        title_counts[country] = round(titles / share)

    rows = market_types(Warehouse.from_folder(spark, data_dir), str(tmp_path)).collect()
    assert {row.country: row.titles for row in rows} == {
        c: n for c, n in title_counts.items() if n >= 20
    }
    points = np.array([profiles[row.country] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == set(range(5))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    min_distances = np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
    assert [row.distance for row in rows] == pytest.approx(min_distances, abs=1e-9)
    assert (min_distances**2).sum() <= 0.9 * ((points - points.mean(axis=0)) ** 2).sum()

    for cluster, genre, share in collect_rows(
        spark.read.parquet(str(tmp_path / "cluster_profiles"))
    ):
        assert share == pytest.approx(centroids[cluster][genres.index(genre)])


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_few_distinct_profiles_produce_one_cluster_each(spark, tmp_path, profiles):
    tables = {
        COUNTRIES: [(n, f"Country {n}") for n in range(30)],
        GENRES: [(n, f"Genre {n}") for n in range(profiles)],
        FACTS: [
            {"pais_id": n, "categoria_id": min(n, profiles - 1)} for n in range(30)
        ],
    }
    clusters_df = market_types(
        make_warehouse(spark, tables), str(tmp_path), min_titles=1
    )
    assert set(collect_rows(clusters_df, "cluster", "distance")) == {
        (n, 0.0) for n in range(profiles)
    }
