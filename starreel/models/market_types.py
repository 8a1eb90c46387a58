"""Clustering of countries into market types by genre mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from starreel.plans.markets import genre_profiles
from starreel.sources.scratch import materialize
from starreel.sources.tables import write_table
from starreel.warehouse import Warehouse

# K-means runs until no country changes cluster; these limits only guard against rounding noise.
TOLERANCE = 1e-9
MAX_ITERATIONS = 500
MAX_STARTS = 10


def market_types(
    warehouse: Warehouse, output_dir: str, clusters: int = 5, min_titles: int = 20
) -> DataFrame:
    """Return the ``cluster`` of each country with at least ``min_titles`` facts, and its
    ``distance`` from the cluster centroid.

    A country's profile is the share of its facts that list each genre. The result is written to
    ``predictions`` in ``output_dir``, and the centroids to ``cluster_profiles``.
    """
    shares = genre_profiles(warehouse).filter(col("country_titles") >= min_titles)
    profiles = materialize(_build_dense_profiles(materialize(shares)))
    features = profiles.withColumn("features", array_to_vector("share"))

    k = min(clusters, profiles.select("share").distinct().count())
    if k > 1:
        assigned = _fit_kmeans(features, k).transform(features)
    else:
        assigned = features.withColumn("cluster", lit(0))

    long_df = assigned.selectExpr(
        "country", "titles", "cluster", "inline(arrays_zip(genre, share))"
    )
    centroids = long_df.groupBy("cluster", "genre").agg(
        avg("share").alias("mean_share")
    )
    deviation = col("share") - col("mean_share")
    countries = (
        long_df.join(
            write_table(centroids, f"{output_dir}/cluster_profiles"),
            ["cluster", "genre"],
        )
        .groupBy("country", "titles", "cluster")
        .agg(sqrt(F.sum(deviation * deviation)).alias("distance"))
    )
    return write_table(countries, f"{output_dir}/predictions")


def _build_dense_profiles(shares: DataFrame) -> DataFrame:
    """Return one row per country, with parallel ``genre`` and ``share`` arrays over all genres."""
    genres = shares.agg(sort_array(collect_set("genre"))).scalar()
    share_by_genre = map_from_entries(collect_list(struct("genre", "share")))
    share = transform(
        "genre", lambda g: coalesce(try_element_at("listed", g), lit(0.0))
    )
    return (
        shares.groupBy("country", col("country_titles").alias("titles"))
        .agg(share_by_genre.alias("listed"))
        .withColumn("genre", genres)
        .select("country", "titles", "genre", share.alias("share"))
    )


def _fit_kmeans(features: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with more init steps on an empty cluster or failure to converge."""
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=k,
            seed=attempt,
            initSteps=2 + attempt,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster",
        ).fit(features)
        all_non_empty = sum(size > 0 for size in model.summary.clusterSizes) == k
        if all_non_empty and model.summary.numIter < MAX_ITERATIONS:
            return model
    raise RuntimeError(
        f"K-means did not settle on {k} clusters in {MAX_STARTS} starts."
    )
