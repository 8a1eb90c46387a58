"""Consecutive row numbers and running sums without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    spark_partition_id,
)

from starreel.functions.bitsets import bitset_mask, bitset_word_index
from starreel.operators.joins import can_broadcast
from starreel.sources.scratch import materialize

# A position splits into a block ID and an offset; block IDs are grouped into levels. Positions are
# unique, so a block has at most 2^14 rows and a window partition has at most 2^17 counts.
BLOCK_OFFSET_BITS = 14
LEVEL_BITS = 17


def get_block_id(position_col: str) -> Column:
    """Return the ID of the block (a contiguous range of positions) that contains a position.

    The ID is never null, so joins on it add no null filters that would prevent shuffle reuse.
    """
    return expr(f"shiftright(coalesce(`{position_col}`, 0), {BLOCK_OFFSET_BITS})")


def exclusive_running_sum(
    value_col: str | Column, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``value_col`` over the preceding rows of a window partition; 0 for the first row."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def compute_running_offsets(
    df: DataFrame, key: str, value_col: str, output_col: str, bits: int
) -> DataFrame:
    """Return each ``key`` with the sum of ``value_col`` over all lower keys.

    ``key`` must be a unique integer of at most ``bits`` bits. Adjacent keys are summed in one
    window partition, and the partition totals are then summed recursively.
    """
    sum_template = f"sum(`{value_col}`) OVER ({{}} ORDER BY `{key}`) - `{value_col}`"
    if bits <= LEVEL_BITS:
        return df.coalesce(1).selectExpr(
            f"`{key}`", f"{sum_template.format('')} AS `{output_col}`"
        )
    parent_col = f"_parent_{bits}"
    offset_col = f"_earlier_{bits}"
    child_df = df.withColumn(parent_col, shiftright(key, LEVEL_BITS))
    totals_df = child_df.groupBy(parent_col).agg(F.sum(value_col).alias(value_col))
    offsets_df = compute_running_offsets(
        totals_df, parent_col, value_col, offset_col, bits - LEVEL_BITS
    )
    local_sum = sum_template.format(f"PARTITION BY {parent_col}")
    return child_df.join(offsets_df, parent_col).selectExpr(
        f"`{key}`", f"{offset_col} + {local_sum} AS `{output_col}`"
    )


def with_exclusive_running_sum(
    df: DataFrame, value_col: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all preceding rows in a unique ordering.

    Rows are summed within range partitions. Spark samples to choose the range boundaries, so the
    partitioned data is materialized before it is read twice.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    ranges_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))
    totals_df = ranges_df.groupBy("_range").agg(F.sum(value_col).alias(value_col))
    offsets_df = compute_running_offsets(
        totals_df, "_range", value_col, "_offset", bits=LEVEL_BITS
    )
    running_sum = col("_offset") + exclusive_running_sum(
        value_col, ["_range"], order_by
    )
    return ranges_df.join(offsets_df, "_range").select(
        *df.columns, running_sum.alias(output_col)
    )


def build_rank_index(df: DataFrame, position_col: str) -> DataFrame | None:
    """Materialize the positions as bitset words, each with the count of lower positions.

    Return None if the positions are too many or too sparse to broadcast, or if any is null or
    duplicated.
    """
    by_word = df.groupBy(
        get_block_id(position_col).alias("_block"),
        bitset_word_index(position_col).alias("_word"),
    )
    bits = bit_or(bitset_mask(position_col)).alias("_bits")
    words_df = materialize(by_word.agg(bits, count("*").alias("count")))
    invalid_df = words_df.filter("count IS DISTINCT FROM bit_count(_bits)")
    if not can_broadcast(words_df) or not invalid_df.isEmpty():
        return None
    offsets_df = _compute_block_offsets(
        words_df.groupBy("_block").agg(F.sum("count").alias("count"))
    )
    word_offset = (
        col("_offset") + exclusive_running_sum("count", ["_block"], ["_word"])
    ).alias("_lower")
    ranks = materialize(
        words_df.join(offsets_df, "_block").select("_word", "_bits", word_offset)
    )
    return ranks if can_broadcast(ranks) else None


def number_rows(
    df: DataFrame,
    position_col: str,
    output_col: str,
    after: int = 0,
    positions: DataFrame | None = None,
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, starting at ``after`` + 1.

    Rows are ordered by ``position_col``, which must be a unique bigint. They are numbered within
    their block and offset by the row count of preceding blocks, so the result is deterministic
    regardless of partitioning or task retries.

    Counting rows per block scans the positions a second time. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with the same ``positions``. If it is expensive to shuffle, pass
    ``ranks`` from :func:`build_rank_index` to number the rows with a broadcast join instead.
    """
    if ranks is not None:
        rank_in_word = f"bit_count(shiftleft(_bits, 63 - int(`{position_col}` & 63)))"
        row_number_expr = f"_lower + {rank_in_word} + {after} AS `{output_col}`"
        indexed_df = df.withColumn("_word", bitset_word_index(position_col)).join(
            broadcast(ranks), "_word"
        )
        return indexed_df.selectExpr("* EXCEPT (_word, _bits, _lower)", row_number_expr)
    block_id = get_block_id(position_col).alias("_block")
    offsets_df = _compute_block_offsets(
        (df if positions is None else positions).groupBy(block_id).count()
    )
    return (
        df.select("*", block_id)
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY _block ORDER BY `{position_col}`) AS _place",
        )
        .join(offsets_df, "_block")
        .selectExpr(
            "* EXCEPT (_block, _offset, _place)",
            f"_offset + _place + {after} AS `{output_col}`",
        )
    )


def _compute_block_offsets(counts_df: DataFrame) -> DataFrame:
    return compute_running_offsets(
        counts_df, "_block", "count", "_offset", bits=64 - BLOCK_OFFSET_BITS
    )
