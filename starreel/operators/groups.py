"""Skew-tolerant deduplication and ranking within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, max_by, min_by, struct, when

from starreel.operators.numbering import get_block_id, exclusive_running_sum


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. Null keys compare equal.

    Uses an aggregation, so each task shuffles at most one row per key.
    """
    return _select_one_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Null keys compare equal."""
    return _select_one_per_key(df, keys, order_by, max_by)


def _select_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str | Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, order_by).alias("_row"))
        .select(*keys, "_row.*")
    )


def find_duplicate_keys(
    df: DataFrame, key: str, position_col: str, first: str
) -> DataFrame:
    """Return each duplicated non-null key, with its lowest position in the column ``first``."""
    return (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.min(position_col).alias(first), count("*").alias("_rows"))
        .filter("_rows > 1")
        .drop("_rows")
    )


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], position_col: str, output_col: str
) -> DataFrame:
    """Return all but the first row of each key, numbered 2, 3, ... in ``output_col``.

    Null keys compare equal, and ``position_col`` must be a unique bigint. Rows are numbered per
    block to spread a hot key across tasks; only its block counts share a window partition.
    """
    blocked_df = df.withColumns(
        {"_key": struct(*keys), "_block": get_block_id(position_col)}
    )
    offsets_df = (
        blocked_df.groupBy("_key", "_block")
        .agg(count("*").alias("_rows"))
        .withColumn("_offset", exclusive_running_sum("_rows", ["_key"], ["_block"]))
        .filter("_offset + _rows > 1")
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_key", "_block").orderBy(position_col)
    )
    return (
        blocked_df.join(offsets_df, ["_key", "_block"])
        .select(*df.columns, (col("_offset") + block_row_number).alias(output_col))
        .filter(col(output_col) > 1)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number as ``place``.

    Spark applies the limit in each task before the shuffle, so large groups are never shuffled whole.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def summarize_histogram(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    *aggregates: Column,
) -> DataFrame:
    """Compute exact percentiles per group from a ``count`` per group and distinct value.

    Uses the nearest-rank method: the smallest value whose cumulative count reaches the given
    percentage. Additional ``aggregates`` over the histogram are computed in the same pass.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "_reached": F.sum("count").over(window.orderBy(value_col)),
            "_all": F.sum("count").over(window),
        }
    )
    percentile_exprs = [
        F.min(
            when(col("_reached") * 100 >= col("_all") * percent, col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(*aggregates, *percentile_exprs)
