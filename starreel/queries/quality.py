"""Read-only data quality checks and profiling for staging and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starreel.operators import constraints
from starreel.plans import duplicates, integrity, profiling
from starreel.plans.cleaning import FACT_REQUIRED
from starreel.queries.workspace import open_tables
from starreel.schema import CONTENT, STAGING


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per missing value in required staging columns that have no default."""
    violations = constraints.find_missing_values(
        open_tables(spark, data_dir)[STAGING], FACT_REQUIRED
    )
    return violations.select("src_ord", "column_name", "show_id")


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging rows whose type is neither film nor series."""
    staging = open_tables(spark, data_dir)[STAGING]
    violations = constraints.find_disallowed_values(staging, STAGING.field("type"))
    return violations.select("src_ord", "show_id", "type")


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staging values that the warehouse would reject or truncate as too long."""
    violations = constraints.find_overlong_values(
        open_tables(spark, data_dir)[STAGING], STAGING.fields
    )
    return violations.select("src_ord", "column_name", "actual_length", "max_length")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate warehouse primary and natural keys, and duplicate show_ids in staging."""
    staging = open_tables(spark, data_dir)[STAGING]
    return integrity.repeated_key_values(open_tables(spark, data_dir), staging)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact foreign keys with no matching dimension row."""
    return integrity.broken_links(open_tables(spark, data_dir))


def check_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts whose release year is outside the expected range."""
    return integrity.find_implausible_years(open_tables(spark, data_dir))


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dimension rows that no fact references."""
    return integrity.find_unreferenced_rows(open_tables(spark, data_dir))


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staging text columns for missing values, padding, lists, cardinality and length."""
    return profiling.profile_text_columns(open_tables(spark, data_dir)[STAGING])


def lookup_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staging rows whose dimension lookup would fail during a load, grouped by cause."""
    return profiling.count_lookup_misses(open_tables(spark, data_dir)[STAGING])


def reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the titles that a full load of staging would insert, update or delete."""
    tables = open_tables(spark, data_dir)
    return profiling.preview_reload_changes(tables[STAGING], tables[CONTENT])


def find_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facts that duplicate an earlier fact's title, director and release year."""
    return duplicates.duplicate_facts(open_tables(spark, data_dir))


def misspelled_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicates whose titles have an edit distance of one."""
    return duplicates.find_near_duplicate_listings(open_tables(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staging rows for the same work, matching transitively across title and ID changes."""
    return duplicates.cluster_staged_rows(open_tables(spark, data_dir)[STAGING])
