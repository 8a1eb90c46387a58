"""Dry runs of individual load steps, for tracing how a load will process each staging row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, replace, struct

from starreel.functions.dates import calendar_attributes, parse_date
from starreel.functions.numbers import rounded_ratio
from starreel.functions.sql import SEGMENT_FUNCTION, register_functions
from starreel.functions.text import fold, is_blank
from starreel.functions.titles import MINUTE_UNIT, leading_number, title_format
from starreel.operators.groups import first_per_key, find_duplicate_rows
from starreel.operators.joins import lookup
from starreel.operators.numbering import number_rows
from starreel.plans import cleaning, dimensions
from starreel.queries.workspace import open_tables, save_result
from starreel.schema import CONTENT, COUNTRIES, DATES, FACTS, GENRES, STAGING


def slipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that cleaning drops because their rating column contains a duration."""
    misplaced_df = open_tables(spark, data_dir)[STAGING].filter(
        cleaning.has_misplaced_duration()
    )
    return misplaced_df.select("src_ord", "show_id", "rating", "duration")


def without_slipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a copy of staging without misplaced-duration rows. Unrated rows are kept."""
    staging_df = open_tables(spark, data_dir)[STAGING]
    return save_result(cleaning.drop_misplaced_durations(staging_df), "staging")


def with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a copy of staging, filling only missing ratings, directors and countries."""
    return save_result(
        cleaning.fill_missing(open_tables(spark, data_dir)[STAGING]), "staging"
    )


def broken_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row-level validation rule that each row fails, or null if it is valid."""
    return _select_staging_columns(
        spark, data_dir, "show_id", cleaning.broken_rule().alias("broken_rule")
    )


def undated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose date_added is null, empty or only spaces."""
    undated_df = open_tables(spark, data_dir)[STAGING].filter(is_blank("date_added"))
    return undated_df.select("src_ord", "show_id", "title", "date_added")


def as_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename staging columns to match the content dimension, so the two can be compared."""
    renamed_df = open_tables(spark, data_dir)[STAGING].withColumnsRenamed(
        dimensions.CONTENT_COLUMN_MAPPING
    )
    return renamed_df.select("src_ord", *CONTENT.columns[1:])


def supplied_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw genre value with the trimmed natural key derived from it."""
    natural_key = dimensions.extract_natural_key(GENRES).alias(GENRES.natural_key)
    return _select_staging_columns(spark, data_dir, "listed_in", natural_key)


def supplied_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw country with its natural key (no leading commas, Unknown if missing)."""
    natural_key = dimensions.extract_natural_key(COUNTRIES).alias(COUNTRIES.natural_key)
    staging_df = open_tables(spark, data_dir)[STAGING].withColumn(
        "cell", col("country")
    )
    return cleaning.fill_missing(staging_df).select(
        "src_ord", col("cell").alias("country"), natural_key
    )


def durations_without_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the minute unit from each duration. Remaining non-digits mark a nonstandard value."""
    without_unit = replace("duration", lit(f" {MINUTE_UNIT}"), lit(""))
    return _select_staging_columns(
        spark, data_dir, "duration", without_unit.alias("without_unit")
    )


def duration_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each duration's leading number regardless of unit, or 0 if there is none."""
    return _select_staging_columns(
        spark, data_dir, "duration", leading_number("duration").alias("amount")
    )


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw date_added with its parsed date, which is null if parsing fails."""
    return _select_staging_columns(
        spark, data_dir, "date_added", parse_date("date_added").alias("fecha_real")
    )


def calendar_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's reporting year, month and quarter."""
    calendar_df = parsed_dates(spark, data_dir).withColumns(
        calendar_attributes("fecha_real")
    )
    return calendar_df.select("src_ord", "anio_added", "mes_added", "trimestre")


def calendar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's reporting month and weekday names."""
    calendar_df = parsed_dates(spark, data_dir).withColumns(
        calendar_attributes("fecha_real")
    )
    return calendar_df.select("src_ord", "mes_nombre", "dia_semana")


def known_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each row's surrogate key in the current date dimension; null if not yet loaded."""
    key_tables = {
        DATES: dimensions.build_key_table(DATES, open_tables(spark, data_dir)[DATES])
    }
    staging_df = open_tables(spark, data_dir)[STAGING]
    return dimensions.resolve_keys(staging_df, key_tables, "src_ord", ["date_added"])


def known_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that an incremental load skips because their show_id is already loaded."""
    staging_df = _select_staging_columns(
        spark, data_dir, "show_id", "title", dimensions.wanted_key(CONTENT)
    )
    existing_df = dimensions.build_key_table(
        CONTENT, open_tables(spark, data_dir)[CONTENT]
    )
    join_key = dimensions.match_column(CONTENT)
    return lookup(
        staging_df, existing_df, join_key, row_id="src_ord", how="left_semi"
    ).drop(join_key)


def unknown_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that an incremental load processes because their show_id is new."""
    staging_df = _select_staging_columns(spark, data_dir, "show_id", "title")
    return dimensions.filter_unseen_titles(
        staging_df, open_tables(spark, data_dir)[CONTENT]
    )


def repeated_show_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that duplicate an earlier row's show_id, numbered from 2 within each ID."""
    staging_df = _select_staging_columns(
        spark, data_dir, "show_id", fold("show_id").alias("show_key")
    ).dropna()
    return find_duplicate_rows(staging_df, ["show_key"], "src_ord", "occurrence").drop(
        "show_key"
    )


def next_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact_id that each row would get if all were appended to the current fact table."""
    max_fact_id = open_tables(spark, data_dir).highest_ids(FACTS)[FACTS]
    return number_rows(
        _select_staging_columns(spark, data_dir, "show_id"),
        "src_ord",
        FACTS.key,
        max_fact_id,
    )


def staged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate (type, rating) pairs by normalized value, keeping the first row's spelling."""
    pair_key = struct(fold("type"), fold("rating")).alias("pair")
    staging_df = _select_staging_columns(spark, data_dir, "type", "rating")
    variants_df = staging_df.groupBy("type", "rating").agg(
        F.min("src_ord").alias("src_ord")
    )
    return first_per_key(variants_df.select("*", pair_key), ["pair"], "src_ord").drop(
        "pair"
    )


def staged_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows per duration segment using the registered SQL function."""
    register_functions(spark)
    segment_expr = f"{SEGMENT_FUNCTION}(type, duration)"
    return spark.sql(
        f"SELECT {segment_expr} AS segmento, count(*) AS staged_rows FROM {{rows}} GROUP BY {segment_expr}",
        rows=open_tables(spark, data_dir)[STAGING],
    )


def export_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging row counts per format, also as a percentage of the current fact count."""
    by_format = open_tables(spark, data_dir)[STAGING].groupBy(
        title_format("type").alias("format")
    )
    fact_count = open_tables(spark, data_dir)[FACTS].agg(count("*")).scalar()
    percent = rounded_ratio(col("staged_rows") * 100, col("facts"), places=2)
    counts_df = by_format.agg(count("*").alias("staged_rows")).withColumn(
        "facts", fact_count
    )
    return counts_df.select("format", "staged_rows", percent.alias("percent_of_facts"))


def _select_staging_columns(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    return open_tables(spark, data_dir)[STAGING].select("src_ord", *columns)
