"""Director career summaries and co-director network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from starreel.functions.dates import is_plausible_year
from starreel.functions.titles import format_counts, title_format
from starreel.operators.graphs import connected_components, page_rank
from starreel.operators.joins import lookup
from starreel.plans.credits import DimensionItems
from starreel.schema import DIRECTORS
from starreel.sources.scratch import materialize
from starreel.warehouse import Warehouse


def summarize_careers(warehouse: Warehouse) -> DataFrame:
    """Summarize each director's work count, formats, active years and longest gap between releases.

    Only plausible release years are included, which also bounds the set collected per director.
    """
    directors = DimensionItems(warehouse, DIRECTORS)
    per_list_and_year = (
        warehouse.facts_with_content(title_format("tipo").alias("format"))
        .filter(is_plausible_year("release_year"))
        .groupBy(DIRECTORS.key, "release_year")
        .agg(count("*").alias("works"), *format_counts())
    )
    count_columns = ["works", "films", "series", "shared_works"]
    per_director = (
        per_list_and_year.join(directors.lists("directors"), DIRECTORS.key)
        .withColumn(
            "shared_works", when(size("directors") > 1, col("works")).otherwise(0)
        )
        .withColumn("director", explode("directors"))
        .groupBy("director")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            sort_array(collect_set("release_year")).alias("years"),
        )
    )
    gaps = transform("years", lambda year, index: year - get("years", index - 1))
    return directors.spell(per_director, "director").select(
        "director",
        *count_columns,
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
        array_max(gaps).alias("longest_gap"),
    )


def find_collaboration_networks(warehouse: Warehouse) -> DataFrame:
    """Return each director's co-director count and network (connected component).

    A network is labeled with the director name that sorts first. A director with no co-directors
    forms a network of size one.
    """
    directors = DimensionItems(warehouse, DIRECTORS)
    edges = materialize(directors.shared_facts("source", "target"))
    components = connected_components(edges)
    nodes = (
        directors.counted_lists("keys").select(explode("keys").alias("node")).distinct()
    )
    members = materialize(
        nodes.join(directors.spellings().toDF("node", "director"), "node")
        .join(edges.groupBy(col("source").alias("node")).count(), "node", "left")
        .join(components, "node", "left")
        .select(
            "director",
            coalesce("count", lit(0)).alias("partners"),
            coalesce("component", "node").alias("component"),
        )
    )
    networks = members.groupBy("component").agg(
        F.min("director").alias("network"), count("*").alias("network_size")
    )
    return lookup(members, networks, "component", row_id="director").drop("component")


def compute_influence(
    warehouse: Warehouse, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for directors with a co-director, weighting edges by shared fact count."""
    directors = DimensionItems(warehouse, DIRECTORS)
    edges = directors.shared_facts("source", "target").withColumnRenamed(
        "facts", "weight"
    )
    scores = page_rank(edges, iterations, damping).withColumnRenamed("node", "director")
    return directors.spell(scores, "director")
