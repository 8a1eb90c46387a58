"""Skew-tolerant joins between a large DataFrame and a lookup table.

Adaptive query execution splits a skewed join only if both sides come straight from a shuffle and
the partition is already very large. These joins do not rely on it and use one of three strategies:

* if the lookup table is small enough, broadcast it;
* if the input is small enough, broadcast its keys to filter the table and avoid a full shuffle;
* otherwise, shuffle both sides and salt the hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from starreel.functions.columns import numeric_array_literal

# Count key frequencies in a fixed number of hash buckets to bound what the driver collects.
MIN_BUCKETS = 1024
MAX_BUCKETS = 16384
BUCKETS_PER_PARTITION = 16

# Target split size for a skewed bucket: a multiple of the mean bucket size, with a lower bound.
SPLIT_TO_MEAN_RATIO = 4
MIN_SPLIT_ROWS = 1000


class Lookup(NamedTuple):
    """Specification of a left, inner, left_semi or left_anti join to ``table`` on ``key``.

    Set ``wide`` if the table contains text of unbounded length.
    """

    table: DataFrame
    key: str
    how: str = "left"
    wide: bool = False


def can_broadcast(df: DataFrame, wide: bool = False) -> bool:
    """Whether the frame's size is within ``spark.sql.autoBroadcastJoinThreshold``.

    The size is the optimizer's, which comes from compressed files. It says nothing after an
    explode, so such a frame never fits; materialize it first. Long text may compress to almost
    nothing, so a ``wide`` frame that seems to fit is also measured.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = df._jdf.queryExecution().optimizedPlan()
    if (
        int(str(plan.stats().sizeInBytes())) > threshold
        or "Generate " in plan.treeString()
    ):
        return False
    size_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    return not wide or df.selectExpr(size_expr).first()[0] <= threshold


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *,
    row_id: str,
    how: str = "left",
    wide: bool = False,
) -> DataFrame:
    """Perform a skew-tolerant ``rows.join(table, key, how)`` on a table with few rows per key.

    ``row_id`` names a column that varies within a join key. Salts are derived from it, so
    partitioning is deterministic across task retries. Pass the join key itself to declare that it
    is unique in ``rows`` and needs no salting. Unless the table is broadcast, the key column of
    ``rows`` may be scanned twice, so ``rows`` should be cheap to read.
    """
    return apply_lookups(rows, [Lookup(table, key, how, wide)], row_id=row_id)


def apply_lookups(
    rows: DataFrame, lookups: Sequence[Lookup], *, row_id: str
) -> DataFrame:
    """Apply several lookups on different columns of ``rows``, measuring skew in one pass."""
    large_table_keys = [
        key for table, key, _, wide in lookups if not can_broadcast(table, wide)
    ]
    should_prefilter = bool(large_table_keys) and can_broadcast(rows)
    skew = KeySkew(
        rows,
        [] if should_prefilter else [key for key in large_table_keys if key != row_id],
    )
    joined_df = rows
    for table, key, how, wide in lookups:
        if key not in large_table_keys:
            joined_df = joined_df.join(broadcast(table), key, how)
            continue
        if should_prefilter:
            table = table.join(broadcast(rows.select(key).distinct()), key, "left_semi")
        # Without the hint, Spark would still broadcast a wide table based on its compressed size.
        table = table.hint("merge") if wide else table
        joined_df = skew.join(joined_df, table, key, row_id=row_id, how=how)
    return joined_df


class KeySkew:
    """Measures join key skew and mitigates it with a salted shuffle join.

    All rows are counted by the hash bucket of their key, so partial aggregation leaves very little
    to shuffle. Each bucket is split in proportion to its row count, and only the lookup rows in
    that bucket are replicated, which grows the lookup table by less than half overall.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._pieces: dict[str, list[int]] = {}
        if not keys:
            return
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(
            max(BUCKETS_PER_PARTITION * num_partitions, MIN_BUCKETS), MAX_BUCKETS
        )
        buckets_df = rows.select(
            posexplode(array(*(_slot(key, num_buckets) for key in keys)))
        )
        counts = [[0] * num_buckets for _ in keys]
        for key_index, bucket, count in (
            buckets_df.groupBy("pos", "col").count().collect()
        ):
            counts[key_index][bucket] = count
        for key, bucket_counts in zip(keys, counts):
            rows_per_split = max(
                SPLIT_TO_MEAN_RATIO * sum(bucket_counts) // num_buckets, MIN_SPLIT_ROWS
            )
            if max(bucket_counts) > rows_per_split:
                self._pieces[key] = [
                    1 + count // rows_per_split for count in bucket_counts
                ]

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        key: str,
        *,
        row_id: str,
        how: str = "left",
    ) -> DataFrame:
        """Join on ``key``, salting only if skewed. Assumes ``rows`` has the measured distribution."""
        if key not in self._pieces:
            return rows.join(table, key, how)
        splits_per_bucket = self._pieces[key]
        num_salts = numeric_array_literal(splits_per_bucket, "int")[
            _slot(key, len(splits_per_bucket))
        ]
        salted_df = rows.withColumn("_salt", pmod(F.hash(row_id), num_salts))
        replicated_df = table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _slot(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
