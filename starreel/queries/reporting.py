"""The two views and the twelve standard reports, with their default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from starreel.functions.sql import SEGMENT_FUNCTION, register_functions
from starreel.plans import presentation, reports, views
from starreel.plans.report_run import write_reports
from starreel.queries.workspace import open_tables
from starreel.schema import CONTENT
from starreel.sources.scratch import new_location


def view_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the denormalized catalog view and return its rows."""
    catalog = views.full_catalog(open_tables(spark, data_dir))
    catalog.createOrReplaceTempView(views.FULL_CATALOG_VIEW)
    return spark.table(views.FULL_CATALOG_VIEW)


def view_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the country summary view and return its rows by descending title count."""
    summary = views.country_summary(open_tables(spark, data_dir))
    summary.createOrReplaceTempView(views.COUNTRY_SUMMARY_VIEW)
    return spark.table(views.COUNTRY_SUMMARY_VIEW).orderBy(
        desc("total_titulos"), "pais"
    )


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of films and series in the catalog."""
    return reports.type_share(open_tables(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten countries with most productions."""
    return reports.top_countries(open_tables(spark, data_dir))


def coproductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Spain's domestic productions and international co-productions."""
    return reports.coproductions(open_tables(spark, data_dir))


def added_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year."""
    return reports.added_by_year(open_tables(spark, data_dir))


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by the number of titles added."""
    return reports.month_seasonality(open_tables(spark, data_dir))


def top_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directors by title count."""
    return reports.top_directors(open_tables(spark, data_dir))


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen genres by title count."""
    return reports.top_genres(open_tables(spark, data_dir))


def runtime_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average film runtime per release year."""
    return reports.runtime_by_year(open_tables(spark, data_dir))


def rating_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films, series and total titles per age rating."""
    return reports.rating_mix(open_tables(spark, data_dir))


def market_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare films and series in the five strategic markets."""
    return reports.market_formats(open_tables(spark, data_dir))


def duration_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title count and server priority for each duration segment."""
    return reports.duration_segments(open_tables(spark, data_dir))


def top_genres_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three genres in each of the three largest markets."""
    return reports.top_genres_by_country(open_tables(spark, data_dir))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both previews and all twelve reports, and return the size of each."""
    return write_reports(open_tables(spark, data_dir), new_location(spark, "reports"))


def present_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the twelve reports with Spanish headers in display order and return them unpivoted."""
    warehouse = open_tables(spark, data_dir)
    output_dir = new_location(spark, "reports")
    return presentation.unpivot_reports(
        presentation.present_reports(warehouse, output_dir)
    )


def classify_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each title a duration segment using the function registered for SQL users."""
    register_functions(spark)
    segment_expr = f"{SEGMENT_FUNCTION}(tipo, duration) AS segmento"
    content = open_tables(spark, data_dir)[CONTENT]
    return content.selectExpr("contenido_id", "tipo", "duration", segment_expr)
