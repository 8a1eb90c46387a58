"""Build SCD Type 2 validity periods from timestamped observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    when,
)

from starreel.functions.columns import prevent_inlining, numeric_array_literal
from starreel.operators.numbering import exclusive_running_sum
from starreel.sources.scratch import materialize

# The time range is partitioned into 2^10 slices.
SLICE_BITS = 10


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, value: Column
) -> DataFrame:
    """Return rows where a key's ``value`` changes, with ``version``, ``valid_from``, ``valid_to``.

    ``time_col`` must be a TIMESTAMP_NTZ that is unique within a key. The key, timestamp and value
    must be non-null. A key's first row starts version 1, and its last period is open-ended.

    A plain window would put a hot key's entire history in one task. Instead, time is split into
    slices with roughly equal row counts, and changes are detected within each slice. Only one
    summary row per slice enters the per-key window that resolves changes across slice boundaries.
    """
    # Avoid timestampdiff: it converts through the session time zone and can reorder timestamps.
    since_epoch = col(time_col) - expr("TIMESTAMP_NTZ '1970-01-01'")
    epoch_micros = (since_epoch.cast("decimal(19,6)") * 1_000_000).cast("bigint")
    observations_df = materialize(
        df.withColumns({"_value": value, "_moment": epoch_micros})
    )
    slice_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    has_changed = col("_value") != lag("_value").over(slice_window)
    sliced_df = observations_df.withColumn(
        "_slice", _get_slice_id(observations_df)
    ).withColumn("_differs", has_changed)

    # ``_differs`` is null on a slice's first row, which is compared with the previous slice.
    changes_df = sliced_df.join(
        _compute_slice_context(sliced_df, key, time_col), [key, "_slice"]
    ).filter(coalesce("_differs", "_opens_with_change"))
    return changes_df.select(
        *df.columns,
        (col("_earlier_periods") + row_number().over(slice_window))
        .cast("int")
        .alias("version"),
        col(time_col).alias("valid_from"),
        coalesce(lead(time_col).over(slice_window), "_next_start").alias("valid_to"),
    )


def _get_slice_id(df: DataFrame) -> Column:
    """Return the number of quantiles below a row's ``_moment``, using binary search.

    The quantiles only balance the load: any ascending boundaries produce the same periods.
    """
    epoch_micros = col("_moment")
    num_slices = 2**SLICE_BITS
    probabilities = numeric_array_literal(
        [i / num_slices for i in range(1, num_slices)], "double"
    )
    quantiles = df.agg(
        percentile_approx(epoch_micros, probabilities, num_slices)
    ).first()[0]
    boundaries = numeric_array_literal(quantiles or [], "bigint")

    def binary_search_step(acc: Column, step: Column) -> Column:
        return when(
            get(boundaries, acc + step - 1) < epoch_micros, acc + step
        ).otherwise(acc)

    steps = lit([2**bit for bit in reversed(range(SLICE_BITS))])
    return prevent_inlining(aggregate(steps, lit(0), binary_search_step))


def _compute_slice_context(sliced_df: DataFrame, key: str, time_col: str) -> DataFrame:
    summary_df = sliced_df.groupBy(key, "_slice").agg(
        F.min(time_col).alias("first_time"),
        min_by("_value", time_col).alias("first_value"),
        max_by("_value", time_col).alias("last_value"),
        count_if("_differs").alias("changes"),
        F.min(when(col("_differs"), col(time_col))).alias("first_change"),
    )
    key_window = Window.partitionBy(key)
    previous_value = lag("last_value").over(key_window.orderBy("_slice"))
    summary_df = summary_df.withColumn(
        "_opens_with_change", ~previous_value.eqNullSafe(col("first_value"))
    )

    starts_with_change = col("_opens_with_change")
    first_period_start = when(starts_with_change, col("first_time")).otherwise(
        col("first_change")
    )
    following_window = key_window.orderBy(desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_periods = col("changes") + starts_with_change.cast("int")
    return summary_df.select(
        key,
        "_slice",
        starts_with_change,
        exclusive_running_sum(num_periods, [key], ["_slice"]).alias("_earlier_periods"),
        F.min(first_period_start).over(following_window).alias("_next_start"),
    )
