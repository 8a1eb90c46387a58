"""Fuzzy matching of strings at edit distance 1, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    struct,
    substr,
    xxhash64,
)

from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, row_id: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return all row pairs whose texts differ by one inserted, deleted or substituted code point.

    Only rows with equal ``within`` columns (null-safe) are paired, and texts must be unique within
    each group. The result has ``left_id`` and ``right_id``, with the lower id first. ``df`` is
    scanned several times.

    Each text is expanded into itself and its single-character deletions. Two texts are one edit
    apart if and only if they share a variant with the same position deleted, or with one of them
    unmodified. The number of texts per variant is bounded by its length and the alphabet size,
    regardless of group size. Variants are shuffled as hashes; each pair is verified on the texts.
    """
    comparable = _drop_singleton_groups(df, row_id, within) if within else df
    position = col("cut")
    variant = concat(
        substr(text_col, lit(1), position - 1), substr(text_col, position + 1)
    )
    exploded = comparable.withColumn("cut", explode(sequence(lit(0), length(text_col))))
    variants = exploded.select(xxhash64(*within, variant), row_id, "cut")
    candidates = materialize(
        variants.toDF("variant", "left_id", "left_cut")
        .join(
            variants.toDF("variant", "right_id", "right_cut").hint("merge"), "variant"
        )
        .filter(
            "left_id < right_id AND (left_cut = right_cut OR least(left_cut, right_cut) = 0)"
        )
        .select("left_id", "right_id")
        .distinct()
    )
    texts = df.select(row_id, text_col, struct(*within))
    return (
        candidates.join(texts.toDF("left_id", "left_text", "left_group"), "left_id")
        .join(texts.toDF("right_id", "right_text", "right_group"), "right_id")
        .filter("left_group <=> right_group AND levenshtein(left_text, right_text) = 1")
        .select("left_id", "right_id")
    )


def _drop_singleton_groups(
    df: DataFrame, row_id: str, within: Sequence[str]
) -> DataFrame:
    """Drop single-row groups, which account for most rows, before exploding into variants."""
    grouped = df.withColumn("_group", xxhash64(*within))
    multi_row_groups = (
        grouped.groupBy("_group").count().filter("count > 1").select("_group")
    )
    return lookup(
        grouped, materialize(multi_row_groups), "_group", row_id=row_id, how="left_semi"
    )
