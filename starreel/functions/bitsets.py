"""Bitsets of ids stored as 64-bit words, for exact, mergeable distinct counts.

Group by :func:`bitset_word_index`, aggregate :func:`bitset_mask` with ``bit_or``, and sum
``bit_count``. Unlike Spark's 4 KB bitmaps, a word takes no more space than the id itself when ids
are sparse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, shiftright


def bitset_word_index(id_column: str) -> Column:
    """Return the index of the 64-bit word that contains the id's bit."""
    return shiftright(id_column, 6)


def bitset_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the id's bit set."""
    bit_position = col(id_column).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
