"""Shared model utilities: holdout splitting, persistence, and reporting metrics against a baseline.

A model job writes ``model``, ``predictions`` and ``score`` to a new output directory.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, transform, xxhash64

from starreel.sources.tables import write_table

logger = logging.getLogger(__name__)

HOLDOUT_FRACTION = 0.2
HOLDOUT_TOLERANCE = 0.08
NUM_SPLIT_BUCKETS = 4096


def is_holdout(labelled: DataFrame, group_col: str) -> Column:
    """Flag about 20% of the rows as holdout, hashing only ``group_col`` so no group is split.

    Groups are hashed into a fixed number of buckets. The first 20% of the buckets are held out, so
    a title stays in the same split as the catalog grows. The cutoff moves only if a small dataset
    or a very large group puts the fraction out of tolerance. A bucket that alone would fill half
    of the holdout set stays in training, so that a single title cannot dominate the metrics.
    """
    bucket = pmod(xxhash64(group_col), lit(NUM_SPLIT_BUCKETS))
    sizes = np.zeros(NUM_SPLIT_BUCKETS)
    for bucket_id, size in labelled.groupBy(bucket).count().collect():
        sizes[bucket_id] = size
    total = max(sizes.sum(), 1)
    oversized_buckets = np.flatnonzero(sizes > max(total * HOLDOUT_FRACTION / 2, 1))
    sizes[oversized_buckets] = 0

    # deviations[n] is the distance from the target fraction if the first n buckets are held out.
    deviations = abs(np.append(0, sizes.cumsum()) / total - HOLDOUT_FRACTION)
    cutoff = int(NUM_SPLIT_BUCKETS * HOLDOUT_FRACTION)
    if deviations[cutoff] > HOLDOUT_TOLERANCE:
        cutoff = int(deviations.argmin())
    return (bucket < cutoff) & ~bucket.isin(oversized_buckets.tolist())


def hash_terms(terms: Column, num_buckets: int) -> Column:
    """Hash each term to a bucket, as ``terms``. This bounds model size without dropping terms."""
    hashed = transform(
        terms, lambda t: pmod(xxhash64(t), lit(num_buckets)).cast("string")
    )
    return hashed.alias("terms")


def build_constant_model(output_col: str, sql_expr: str) -> Transformer:
    """Build a fallback model that always predicts ``sql_expr``, for uninformative training data."""
    return SQLTransformer(
        statement=f"SELECT *, {sql_expr} AS {output_col} FROM __THIS__"
    )


def save_and_load(output_dir: str, *stages: Transformer) -> PipelineModel:
    """Save fitted stages as one model and return the reloaded copy, which is what gets deployed."""
    PipelineModel(list(stages)).save(f"{output_dir}/model")
    return PipelineModel.load(f"{output_dir}/model")


def report_score(metrics: DataFrame, output_dir: str) -> None:
    """Write and log evaluation metrics, which should be only one or two aggregate rows."""
    for row in write_table(metrics, f"{output_dir}/score").collect():
        logger.info("Score of %s: %s", output_dir, row.asDict())
