"""Sketches, models and forecasts. Results are approximate, so there is no reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starreel.models import classifiers, forecast, runtime
from starreel.models.market_types import market_types
from starreel.plans import estimates
from starreel.queries.workspace import open_tables, save_result
from starreel.schema import STAGING
from starreel.sources.scratch import new_location


def approx_directors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct directors per country, by year added and overall, from stored sketches."""
    sketches = estimates.director_sketches(open_tables(spark, data_dir))
    return estimates.estimate_distinct_directors(
        save_result(sketches, "director_sketches")
    )


def approx_runtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate film runtime quantiles per release decade."""
    return estimates.estimate_runtime_quantiles(open_tables(spark, data_dir))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent directors, countries and genres in the staging table."""
    return estimates.find_frequent_names(open_tables(spark, data_dir)[STAGING])


def predict_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's audience with a classifier trained on descriptions."""
    output_dir = new_location(spark, "audience_model")
    return classifiers.predict_audience(open_tables(spark, data_dir), output_dir)


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fact's primary genre with a classifier trained on descriptions."""
    output_dir = new_location(spark, "genre_model")
    return classifiers.predict_genre(open_tables(spark, data_dir), output_dir)


def predict_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the runtime for each film fact."""
    output_dir = new_location(spark, "runtime_model")
    return runtime.predict_runtime(open_tables(spark, data_dir), output_dir)


def forecast_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's monthly film and series additions, with a backtest."""
    output_dir = new_location(spark, "forecast")
    return forecast.forecast_additions(open_tables(spark, data_dir), output_dir)


def market_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into five market types by genre distribution."""
    return market_types(
        open_tables(spark, data_dir), new_location(spark, "market_types")
    )
