"""Small helpers for building column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, from_json, lit


def as_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it at each use."""
    return explode(array(expr))


def numeric_array_literal(values: list[float], element_type: str) -> Column:
    """Build a large array literal, passing it to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
