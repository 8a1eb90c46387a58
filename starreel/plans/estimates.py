"""Fast aggregations where approximate results suffice: distinct counts, quantiles, frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
)

from starreel.functions.dates import decade
from starreel.functions.lists import item_keys
from starreel.plans.credits import DimensionItems
from starreel.plans.dimensions import SOURCE_COLUMN
from starreel.plans.reports import get_films_with_runtime
from starreel.schema import COUNTRIES, DATES, DIRECTORS, LIST_DIMENSIONS
from starreel.warehouse import Warehouse

# 2^14 registers give a standard error of about 0.8%.
SKETCH_PRECISION = 14

# A quantile's rank error is at most the number of films divided by this value.
QUANTILE_ACCURACY = 1000
RUNTIME_PERCENTILES = (10, 50, 90, 99)


def director_sketches(warehouse: Warehouse) -> DataFrame:
    """Compute exact title counts and HyperLogLog director sketches per country and year added."""
    countries = DimensionItems(warehouse, COUNTRIES)
    dimension_columns = {
        DIRECTORS: [DimensionItems(warehouse, DIRECTORS).keys("directors")],
        COUNTRIES: [countries.keys("countries")],
        DATES: ["anio_added"],
    }
    sketches = (
        warehouse.facts_with(dimension_columns)
        .withColumn("country", explode("countries"))
        .select("*", posexplode("directors").alias("position", "director"))
        .groupBy("country", "anio_added")
        .agg(
            count_if(col("position") == 0).alias("titles"),
            hll_sketch_agg("director", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return countries.spell(sketches, "country")


def estimate_distinct_directors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct directors per country and year from stored sketches.

    Each country also gets a rollup row covering all years, with a null year.
    """
    all_years = sketches.groupBy("country").agg(
        F.sum("titles").alias("titles"), hll_union_agg("sketch").alias("sketch")
    )
    return sketches.unionByName(all_years, allowMissingColumns=True).select(
        "country",
        "anio_added",
        "titles",
        hll_sketch_estimate("sketch").alias("directors"),
    )


def estimate_runtime_quantiles(warehouse: Warehouse) -> DataFrame:
    """Compute approximate film runtime percentiles per release decade."""
    probabilities = [percentile / 100 for percentile in RUNTIME_PERCENTILES]
    decade_stats = (
        get_films_with_runtime(warehouse)
        .withColumn("decade", decade("release_year"))
        .filter("minutes > 0 AND decade IS NOT NULL")
        .groupBy("decade")
        .agg(
            count("*").alias("films"),
            percentile_approx("minutes", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_columns = [
        col("quantiles")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(RUNTIME_PERCENTILES)
    ]
    return decade_stats.select("decade", "films", *quantile_columns)


def find_frequent_names(staging: DataFrame, min_support: float = 0.0075) -> DataFrame:
    """Find directors, countries and genres listed in at least a ``min_support`` fraction of rows.

    The ``estimated_rows`` counts are exact. Map-side aggregation already combines frequent names,
    and per-task frequent-items sketches would have to be merged in a single task.
    """
    list_columns = [SOURCE_COLUMN[dimension] for dimension in LIST_DIMENSIONS]
    unpivoted = staging.unpivot([], list_columns, "column_name", "cell")
    return (
        unpivoted.groupBy("column_name", "cell")
        .count()
        .withColumn("item", explode(item_keys("cell")))
        .groupBy("column_name", "item")
        .agg(F.sum("count").alias("estimated_rows"))
        .filter(col("estimated_rows") >= staging.agg(count("*") * min_support).scalar())
    )
