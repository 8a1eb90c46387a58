"""Substring matching between comma-separated lists and names, implemented as an equi-join.

``df.join(names_df, text.contains(name))`` compares every row with every name. Instead, each row
generates a few candidate substrings, which are equi-joined to the names. The cost scales with
the number of rows rather than rows times names.

A substring is a candidate if a name of the same length shares its first few bytes, called the
*anchor*. Anchors are hashed into a fixed number of buckets and the column width bounds the lengths,
so the index of lengths per bucket can be broadcast for any number of names. Matching uses UTF-8
bytes, which match exactly when the characters do and can be sliced without scanning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, explode, split, substr

from starreel.operators.joins import KeySkew, can_broadcast
from starreel.sources.scratch import materialize

NUM_ANCHOR_BUCKETS = 2**14

# Names shorter than this use their first byte as the anchor; the empty name has an empty anchor.
ANCHOR_BYTES = 4


def find_substring_matches(
    df: DataFrame, id_col: str, text_col: str, names_df: DataFrame, name_col: str
) -> DataFrame:
    """Return ``id_col`` and the columns of ``names_df`` for each name found in ``text_col``.

    ``name_col`` is the column of ``names_df`` to search for and must not contain commas. A name
    matches at most once per row, and the empty name matches every row.
    """
    # Repartition before exploding to distribute the work. If the names are broadcast, this also
    # keeps each row's matches in the same partition.
    df = df.repartition(id_col)
    candidates_df = (
        _explode_anchors(df, id_col, text_col)
        .join(broadcast(_build_anchor_index(names_df, name_col)), "_slot")
        .filter("_start + _length <= length(_piece) + 1")
        .withColumn("_bytes", substr("_piece", "_start", "_length"))
        .filter(f"(_name_bits & {_hash_bit('_bytes')}) != 0")
        .select(id_col, col("_bytes").cast("string").alias(name_col))
    )
    if can_broadcast(names_df):
        return candidates_df.join(broadcast(names_df), name_col).distinct()
    candidates_df = materialize(candidates_df)
    skew = KeySkew(candidates_df, [name_col])
    return skew.join(
        candidates_df, names_df, name_col, row_id=id_col, how="inner"
    ).distinct()


def _slot(anchor_expr: str) -> str:
    return f"pmod(hash({anchor_expr}), {NUM_ANCHOR_BUCKETS}) AS _slot"


def _hash_bit(value_expr: str) -> str:
    return f"shiftleft(1L, hash({value_expr}) & 63)"


def _build_anchor_index(names_df: DataFrame, name_col: str) -> DataFrame:
    """Build a 64-bit Bloom filter of the names for each anchor bucket and name length.

    Short names are few but have common anchors; the filter drops most of their false candidates
    before the shuffle.
    """
    name_bytes = f"binary(`{name_col}`)"
    anchor_width = f"if(length({name_bytes}) >= {ANCHOR_BYTES}, {ANCHOR_BYTES}, 1)"
    bucket_expr = _slot(f"substr({name_bytes}, 1, {anchor_width})")
    return (
        names_df.selectExpr(
            bucket_expr,
            f"length({name_bytes}) AS _length",
            f"{_hash_bit(name_bytes)} AS bit",
        )
        .groupBy("_slot", "_length")
        .agg(bit_or("bit").alias("_name_bits"))
    )


def _explode_anchors(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Explode each list item into one row per position and anchor width, with its hash bucket."""
    last_start = "if(_width = 0, 1, length(_piece) - _width + 1)"
    return (
        df.select(
            id_col, explode(split(text_col, ",").cast("array<binary>")).alias("_piece")
        )
        .selectExpr("*", f"explode(array(0, 1, {ANCHOR_BYTES})) AS _width")
        .filter("_width <= length(_piece)")
        .selectExpr("*", f"explode(sequence(1, {last_start})) AS _start")
        .selectExpr(id_col, "_piece", "_start", _slot("substr(_piece, _start, _width)"))
    )
