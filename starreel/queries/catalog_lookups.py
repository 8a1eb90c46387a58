"""Common drill-down queries on the current catalog that complement the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, count, desc, lit, when

from starreel.functions.dates import decade
from starreel.functions.numbers import rounded_mean, rounded_ratio
from starreel.functions.sql import MAX_STANDARD_MINUTES, MIN_STANDARD_MINUTES
from starreel.functions.text import contains, equals, is_one_of
from starreel.functions.titles import (
    AUDIENCE_RATINGS,
    format_counts,
    leading_number,
    title_format,
)
from starreel.operators.groups import top_n_per_group
from starreel.plans import reports, views
from starreel.plans.credits import Match
from starreel.plans.report_run import catalog_preview
from starreel.queries.workspace import open_tables
from starreel.schema import CONTENT, DATES, FACTS, LAST_PLAUSIBLE_YEAR, SERIES

INCOMPLETE_VIEW = "v_incomplete_listings"


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every title with both IDs. The description column, most of the table, is pruned."""
    content = open_tables(spark, data_dir)[CONTENT]
    return content.select("contenido_id", "show_id_original", "tipo", "title")


def listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label like ``Title (2019)`` for each fact to distinguish remakes."""
    label = concat("title", lit(" ("), col("release_year").cast("string"), lit(")"))
    facts = open_tables(spark, data_dir).facts_with_content("title")
    return facts.select("fact_id", label.alias("label"))


def fact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact's director, country, genre and date, even if its content row is missing."""
    warehouse = open_tables(spark, data_dir)
    enriched_facts = views.with_dimension_names(warehouse[FACTS], warehouse)
    return enriched_facts.select("fact_id", "director", "pais", "genero", "fecha")


def dated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts counted by the yearly and monthly reports, with their date attributes."""
    facts = open_tables(spark, data_dir).facts_with({DATES: DATES.columns[1:]})
    return facts.select("fact_id", "release_year", *DATES.columns[1:])


def added_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose release year is plausible but later than the year they were added."""
    year = col("release_year")
    is_prerelease = (year > col("anio_added")) & (year <= LAST_PLAUSIBLE_YEAR)
    return (
        dated_facts(spark, data_dir)
        .filter(is_prerelease)
        .select("fact_id", year, "fecha_real")
    )


def childrens_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles rated for children."""
    has_child_rating = is_one_of("rating", AUDIENCE_RATINGS["children"])
    titles = open_tables(spark, data_dir)[CONTENT].filter(has_child_rating)
    return titles.select("contenido_id", "tipo", "title", "rating")


def first_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a five-row preview of the full catalog view."""
    return catalog_preview(open_tables(spark, data_dir))


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full catalog sorted by date added descending, nulls last."""
    catalog = views.full_catalog(open_tables(spark, data_dir))
    return catalog.orderBy(desc("fecha_incorporacion"), "fact_id")


def incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a temporary view of listings missing a director, country, genre or date."""
    incomplete_df = views.full_catalog(open_tables(spark, data_dir)).filter(
        "director IS NULL OR pais IS NULL OR genero IS NULL OR fecha_incorporacion IS NULL"
    )
    incomplete_df.createOrReplaceTempView(INCOMPLETE_VIEW)
    return spark.table(INCOMPLETE_VIEW)


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the fact count and the non-null count of each optional foreign key."""
    foreign_keys = ("director_id", "pais_id", "categoria_id", "date_id")
    non_null_counts = [count(key).alias(f"with_{key}") for key in foreign_keys]
    return open_tables(spark, data_dir)[FACTS].agg(
        count("*").alias("facts"), *non_null_counts
    )


def added_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per day of the week."""
    return _count_additions(spark, data_dir, "dia_semana")


def added_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles added per year and quarter."""
    return _count_additions(spark, data_dir, "anio_added", "trimestre")


def ranked_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank years by number of titles added. Ties share a rank and leave a gap."""
    rank = F.rank().over(Window.orderBy(desc("titles"))).cast("bigint")
    return _count_additions(spark, data_dir, "anio_added").withColumn("ranking", rank)


def busiest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten days with the most titles added."""
    daily_counts = _count_additions(spark, data_dir, "fecha_real")
    return daily_counts.orderBy(desc("titles"), "fecha_real").limit(10)


def formats_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films and series per release decade. Implausible years fall under a null decade."""
    warehouse = open_tables(spark, data_dir)
    facts = warehouse.facts_with_content(title_format("tipo").alias("format"))
    return facts.groupBy(decade("release_year").alias("decade")).agg(*format_counts())


def seasons_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of seasons per series for each release year."""
    has_seasons = equals("tipo", SERIES) & contains("duration", "season")
    seasons = when(has_seasons, leading_number("duration")).alias("seasons")
    facts = open_tables(spark, data_dir).facts_with_content(seasons)
    grouped_by_year = facts.dropna(subset="seasons").groupBy("release_year")
    return grouped_by_year.agg(rounded_mean("seasons", places=2).alias("mean_seasons"))


def runtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count films per ten-minute runtime bucket."""
    bucket = (col("minutes") - col("minutes") % 10).alias("from_minutes")
    return _read_films(spark, data_dir).groupBy(bucket).agg(count("*").alias("films"))


def standard_length_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films in the standard duration segment."""
    is_standard = col("minutes").between(MIN_STANDARD_MINUTES, MAX_STANDARD_MINUTES)
    return _read_films(spark, data_dir).filter(is_standard)


def longer_than_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films whose runtime exceeds the catalog mean."""
    films = _read_films(spark, data_dir)
    return films.filter(col("minutes") > films.agg(avg("minutes")).scalar())


def longest_films_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three longest films per release year, to help explain outliers in yearly means."""
    order_by = [desc("minutes"), "fact_id"]
    return top_n_per_group(_read_films(spark, data_dir), ["release_year"], order_by, 3)


def viewing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total film runtime in hours per release year, to two decimal places."""
    hours = rounded_ratio(
        F.sum(col("minutes").cast("decimal(19,0)")), lit(60), places=2
    )
    return (
        _read_films(spark, data_dir).groupBy("release_year").agg(hours.alias("hours"))
    )


def genres_of_leading_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share in the current top three countries, rather than a fixed list.

    Both country and genre counts include only facts that have a content row.
    """
    warehouse = open_tables(spark, data_dir)
    filtered_warehouse = warehouse.replacing({FACTS: warehouse.facts_with_content()})
    return spark.sql(
        """
        WITH markets AS (SELECT pais, total_producciones FROM {leaders}),
             mix AS (SELECT * FROM {pairs} JOIN markets USING (pais))
        SELECT pais, genero, total_titulos, total_titulos / total_producciones AS share FROM mix
        """,
        leaders=reports.top_countries(warehouse, count=3),
        pairs=reports.country_genre_counts(
            filtered_warehouse, Match.SUBSTRING, views.is_country
        ),
    )


def credited_country_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facts per genre for every country, using the standard reports' substring matching."""
    warehouse = open_tables(spark, data_dir)
    return reports.country_genre_counts(warehouse, Match.SUBSTRING, views.is_country)


def _count_additions(
    spark: SparkSession, data_dir: str, *date_columns: str
) -> DataFrame:
    return (
        dated_facts(spark, data_dir)
        .groupBy(*date_columns)
        .agg(count("*").alias("titles"))
    )


def _read_films(spark: SparkSession, data_dir: str) -> DataFrame:
    films = reports.get_films_with_runtime(open_tables(spark, data_dir))
    return films.select("fact_id", "contenido_id", "release_year", "minutes")
