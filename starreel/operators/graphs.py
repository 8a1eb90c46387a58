"""Connected components and PageRank over edge lists with ``source`` and ``target`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, xxhash64

from starreel.operators.joins import KeySkew, Lookup, lookup, apply_lookups
from starreel.sources.scratch import materialize

# The first contraction steps order by node id, which collapses stars and cliques immediately.
ORDERED_STEPS = 3

CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum node id of its connected component as ``component``.

    Edges are undirected, and nodes with only self-loops are excluded.

    The graph is contracted until no edges remain (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020): each node merges into its minimum neighbour, using a
    random order after the first steps. Each randomized step is expected to remove a fixed fraction
    of the nodes, so the number of steps is logarithmic in the graph's size, regardless of diameter.
    """
    return _compute_components(edges, step=0)


def _compute_components(edges: DataFrame, step: int) -> DataFrame:
    ordered = edges.selectExpr(
        "least(source, target) source", "greatest(source, target) target"
    )
    edges = materialize(ordered.filter("source != target").distinct())
    if edges.isEmpty():
        return edges.toDF("node", "component").limit(0)

    # Each edge yields four rows, making each endpoint a neighbour of the other and of itself.
    endpoints = explode(array("source", "target"))
    neighbours = edges.withColumn("node", endpoints).select(
        "node", endpoints.alias("neighbour")
    )
    # Use each random order for two steps: the second collapses the stars formed by the first.
    seed = lit((step - ORDERED_STEPS) // 2)
    rank = col("neighbour") if step < ORDERED_STEPS else xxhash64(seed, "neighbour")
    leaders = neighbours.groupBy("node").agg(min_by("neighbour", rank).alias("leader"))
    leaders = materialize(leaders)

    contracted = apply_lookups(
        edges.withColumn("edge", xxhash64("source", "target")),
        [
            Lookup(leaders.toDF(key, f"{key}_leader"), key)
            for key in ("source", "target")
        ],
        row_id="edge",
    ).selectExpr("source_leader AS source", "target_leader AS target")
    leader_components = _compute_components(contracted, step + 1).toDF(
        "leader", "component"
    )
    labelled = lookup(leaders, leader_components, "leader", row_id="node")
    labelled = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    # These few results are read only once, by the calling step, so skip materializing them.
    if 0 < step < ORDERED_STEPS:
        return labelled
    labelled = materialize(labelled)
    return _relabel_by_min_node(labelled) if step == ORDERED_STEPS else labelled


def _relabel_by_min_node(labelled: DataFrame) -> DataFrame:
    """Restore minimum-node labels after the randomized steps. Ordered steps always keep them."""
    min_nodes = materialize(
        labelled.groupBy("component").agg(F.min("node").alias("least"))
    )
    joined = lookup(labelled, min_nodes, "component", row_id="node")
    return materialize(joined.selectExpr("node", "least AS component"))


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return an undirected graph's weighted PageRank as ``node``, ``total_weight`` and ``score``.

    ``edges`` must list each edge once per direction, with its ``weight``. Scores start at 1 and
    their mean stays 1. Edges of high-degree nodes are salted across tasks, incoming contributions
    are summed before the shuffle, and scores are materialized periodically to truncate lineage.
    """
    edges = materialize(edges)
    skew = KeySkew(edges, ["source"])
    total_weight = F.sum("weight").alias("total_weight")
    scores = edges.groupBy("source").agg(total_weight, lit(1.0).alias("score"))
    contrib_sum = F.sum(col("score") * col("weight") / col("total_weight"))
    next_score = (1 - damping + damping * contrib_sum).alias("score")
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        contribs = skew.join(edges, scores, "source", row_id="target", how="inner")
        scores = contribs.groupBy(col("target").alias("source")).agg(
            total_weight, next_score
        )
    return scores.withColumnRenamed("source", "node")
