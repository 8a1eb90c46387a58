"""Parse comma-separated lists, such as the countries in ``"Spain, France"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_except, lit, split, transform, trim

from starreel.functions.text import fold, fold_value
from starreel.schema import UNKNOWN

# Comparison keys that represent a missing value.
PLACEHOLDER_VALUES = ["", fold_value(UNKNOWN)]


def pieces(cell: str | Column) -> Column:
    """Split a value on commas and trim spaces from each item."""
    return transform(split(cell, ","), lambda item: trim(item))


def item_key(item: str | Column) -> Column:
    """Return the comparison key for a single item, consistent with :func:`item_keys`."""
    return trim(fold(item))


def item_keys(cell: str | Column) -> Column:
    """Return a list's distinct comparison keys in first-seen order, excluding placeholders."""
    return array_except(pieces(fold(cell)), lit(PLACEHOLDER_VALUES))
