"""Queries for catalog trends over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starreel.plans import trends
from starreel.queries.workspace import open_tables, save_result


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly catalog size and the year-over-year change in additions."""
    return trends.catalog_growth(open_tables(spark, data_dir))


def audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adult, teen and children's shares of each year's additions."""
    return trends.audience_groups(open_tables(spark, data_dir))


def additions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a dashboard cube of additions by year, quarter, weekday and format."""
    return save_result(
        trends.additions_cube(open_tables(spark, data_dir)), "additions_cube"
    )


def release_to_add_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag in years from release to catalog addition for films and series."""
    return trends.release_to_add_lag(open_tables(spark, data_dir))
