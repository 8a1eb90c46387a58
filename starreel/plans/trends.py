"""Catalog trends over time."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    isnotnull,
    lead,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from starreel.functions.bitsets import bitset_mask, bitset_word_index
from starreel.functions.dates import is_plausible_year, month_index, month_start
from starreel.functions.titles import audience, format_counts, title_format
from starreel.operators.groups import summarize_histogram
from starreel.schema import CONTENT, DATES
from starreel.warehouse import Warehouse

# A title counts as fresh if it is added at most this many years after its release.
MAX_FRESH_LAG_YEARS = 1


def catalog_growth(warehouse: Warehouse) -> DataFrame:
    """Return monthly additions, cumulative catalog size and year-over-year growth in additions.

    The unpartitioned windows process only one row per calendar month.
    """
    month_window = Window.orderBy("month")
    month = col("month")
    active_months = (
        warehouse.facts_with({DATES: [month_index("fecha_real").alias("month")]})
        .groupBy("month")
        .count()
        .withColumn("until", coalesce(lead(month).over(month_window) - 1, month))
    )
    all_months = active_months.select(
        "count", posexplode(sequence(month, "until")).alias("idle_months", "month")
    ).withColumn("added", when(col("idle_months") == 0, col("count")).otherwise(0))
    prior_year_added = F.lag("added", 12).over(month_window)
    return all_months.select(
        month_start(month).alias("month_start"),
        "added",
        F.sum("added").over(month_window).alias("catalog_size"),
        prior_year_added.alias("added_year_before"),
        try_divide(col("added") - prior_year_added, prior_year_added).alias("growth"),
    )


def audience_groups(warehouse: Warehouse) -> DataFrame:
    """Return each audience's share of yearly additions. Undated facts fall under a null year."""
    content_columns = [
        coalesce(audience("rating"), lit("other")).alias("audience"),
        title_format("tipo").alias("format"),
    ]
    audience_counts = (
        warehouse.facts_with(
            {CONTENT: content_columns, DATES: ["anio_added"]}, optional=[DATES]
        )
        .groupBy(col("anio_added").alias("anio"), "audience")
        .agg(count("*").alias("titles"), *format_counts())
    )
    yearly_total = F.sum("titles").over(Window.partitionBy("anio"))
    return audience_counts.withColumn("share", col("titles") / yearly_total)


def additions_cube(warehouse: Warehouse) -> DataFrame:
    """Build a cube of fact and distinct director list counts by year, quarter, weekday and format.

    Distinct counts are not additive across subtotals, but ID bitsets can be merged. Facts are
    pre-aggregated into bitsets, so only those rows are expanded across the 16 grouping sets.
    """
    date_columns = ["anio_added", "trimestre", "dia_semana"]
    cube_columns = [*date_columns, "tipo"]
    format_col = coalesce(title_format("tipo"), lit("Other")).alias("tipo")
    base_aggregates = (
        warehouse.facts_with({CONTENT: [format_col], DATES: date_columns})
        .groupBy(*cube_columns, bitset_word_index("director_id").alias("word"))
        .agg(
            count("*").alias("titles"), bit_or(bitset_mask("director_id")).alias("bits")
        )
    )
    grouping_sets = [
        [*subset, "word"]
        for size in range(len(cube_columns) + 1)
        for subset in combinations(cube_columns, size)
    ]
    subtotals = base_aggregates.groupingSets(grouping_sets, *cube_columns, "word").agg(
        F.sum("titles").alias("titles"), bit_or("bits").alias("bits")
    )
    director_list_count = coalesce(F.sum(bit_count("bits")), lit(0))
    return subtotals.groupBy(*cube_columns).agg(
        F.sum("titles").alias("titles"), director_list_count.alias("director_lists")
    )


def release_to_add_lag(warehouse: Warehouse) -> DataFrame:
    """Summarize the lag from release to catalog addition for films and series, per year added.

    Lags are whole years, so exact percentiles can be computed from a small histogram.
    """
    lag, fact_count = col("lag"), col("count")
    histogram = (
        warehouse.facts_with(
            {CONTENT: [title_format("tipo").alias("tipo")], DATES: ["anio_added"]}
        )
        .filter(is_plausible_year("release_year") & isnotnull("tipo"))
        .withColumn("lag", col("anio_added").cast("bigint") - col("release_year"))
        .groupBy("anio_added", "tipo", "lag")
        .count()
    )
    return summarize_histogram(
        histogram,
        ["anio_added", "tipo"],
        "lag",
        {"median_lag": 50, "p90_lag": 90},
        F.sum(fact_count).alias("titles"),
        F.sum(when(lag <= MAX_FRESH_LAG_YEARS, fact_count).otherwise(0)).alias("fresh"),
        (F.sum(lag * fact_count) / F.sum(fact_count)).alias("mean_lag"),
    )
