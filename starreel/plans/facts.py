"""Fact table construction from staging, and read-optimized file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    isnotnull,
    lit,
)

from starreel.operators.numbering import number_rows, compute_running_offsets
from starreel.plans.cleaning import clean
from starreel.plans.dimensions import build_initial_key_table, resolve_keys
from starreel.schema import DIMENSIONS, FACTS
from starreel.sources.scratch import materialize, materialize_all


def build_facts_from_staging(staging: DataFrame) -> DataFrame:
    """Build one fact per cleaned row with a show_id, assigning keys as if the warehouse were empty.

    Validation and deduplication are skipped, so this previews key assignment for a full export.
    """
    cleaned = clean(staging)
    key_tables = materialize_all(
        *(build_initial_key_table(dimension, cleaned) for dimension in DIMENSIONS)
    )
    rows_with_id = cleaned.filter(isnotnull("show_id"))
    resolved = resolve_keys(
        rows_with_id, dict(zip(DIMENSIONS, key_tables)), "src_ord", ["release_year"]
    )
    facts = number_rows(resolved, "src_ord", FACTS.key, positions=rows_with_id)
    return facts.select(FACTS.key, "src_ord", *FACTS.columns[1:])


def write_clustered(facts: DataFrame, path: str) -> None:
    """Write facts to a new path, partitioned by release year and sorted by content key.

    This enables partition pruning for year filters, and statistics-based file and page skipping
    for content lookups. Range partitioning spreads a skewed year or title across multiple tasks.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_columns = FACTS.clustering
    clustered = facts.repartitionByRange(
        num_partitions, *sort_columns
    ).sortWithinPartitions(*sort_columns)
    clustered.write.partitionBy("release_year").parquet(path)


def read_clustered(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FACTS.ddl).parquet(path)


def summarize_layout_by_year(clustered: DataFrame) -> DataFrame:
    """Summarize a stored fact table's row count, content key range and file count per release year.

    Distinct content keys and files are counted separately, because two distinct counts in one
    aggregation would make Spark duplicate every input row.
    """
    content_stats = clustered.groupBy("release_year").agg(
        count("*").alias("facts"),
        count_distinct("contenido_id").alias("contents"),
        F.min("contenido_id").alias("min_contenido_id"),
        F.max("contenido_id").alias("max_contenido_id"),
    )
    file_counts = clustered.groupBy("release_year").agg(
        count_distinct("_metadata.file_name").alias("files")
    )
    return content_stats.join(file_counts, "release_year").orderBy("release_year")


def count_files_per_year(stored_facts: DataFrame) -> DataFrame:
    """Count the ``facts`` and the ``files`` to scan per release year, alongside ``total_files``.

    A year filter must scan every file whose min/max range includes that year. This is the number
    of ranges that start in or before the year, minus those that end before it.
    """
    year_files = stored_facts.select("release_year", input_file_name().alias("file"))
    row_counts = materialize(year_files.groupBy("release_year", "file").count())
    file_ranges = row_counts.groupBy("file").agg(
        F.min("release_year").alias("low"), F.max("release_year").alias("high")
    )
    endpoints = file_ranges.selectExpr(
        "stack(2, low, 1, high, -1) AS (release_year, step)"
    )
    year_stats = materialize(
        row_counts.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("release_year")
        .agg(
            F.sum("count").alias("facts"),
            count_if(col("step") == 1).alias("begun"),
            coalesce(F.sum("step"), lit(0)).alias("step"),
        )
    )
    open_range_counts = compute_running_offsets(
        year_stats, "release_year", "step", "still_open", bits=32
    )
    return year_stats.join(open_range_counts, "release_year").select(
        "release_year",
        "facts",
        (col("still_open") + col("begun")).alias("files"),
        file_ranges.agg(count("*")).scalar().alias("total_files"),
    )
