"""Table constraint checks. Each returns the violations without modifying the data."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starreel.functions.text import fold, is_one_of
from starreel.operators.joins import Lookup, apply_lookups
from starreel.schema import Field, Table


def findings(
    df: DataFrame, checks: Iterable[tuple[Column, Mapping[str, object]]]
) -> DataFrame:
    """Return one row per input row and failed check, in a single scan.

    Each check pairs a failure condition with the columns that describe the violation, which are
    appended to the row. Valid rows are filtered out before those columns are built.
    """
    any_failed, violations = lit(False), []
    for condition, details in checks:
        any_failed |= condition
        fields = [lit(value).alias(name) for name, value in details.items()]
        violations.append(when(condition, struct(*fields)))
    return df.filter(any_failed).select("*", inline(array_compact(array(*violations))))


def find_missing_values(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one row per null value in ``columns``, identified by ``column_name``."""
    return findings(df, [(isnull(name), {"column_name": name}) for name in columns])


def find_overlong_values(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Return one row per value exceeding its field width, with both lengths in code points."""
    checks = []
    for field in fields:
        if field.width:
            length = F.length(field.name)
            lengths = {"actual_length": length, "max_length": field.width}
            checks.append(
                (length > field.width, {"column_name": field.name, **lengths})
            )
    return findings(df, checks)


def find_disallowed_values(df: DataFrame, field: Field) -> DataFrame:
    """Return the rows whose value is not in the field's allowed values. Nulls are ignored."""
    return df.filter(~is_one_of(field.name, field.allowed))


def find_constraint_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per violation of a column ``rule``: required, width or allowed."""
    checks = []
    for field in table.fields:
        conditions = {}
        if field.required:
            conditions["required"] = isnull(field.name)
        if field.width:
            conditions["width"] = F.length(field.name) > field.width
        if field.allowed:
            conditions["allowed"] = ~is_one_of(field.name, field.allowed)
        for rule, condition in conditions.items():
            details = {
                "table_name": table.name,
                "column_name": field.name,
                "rule": rule,
            }
            checks.append((condition, details))
    return findings(df, checks).select("table_name", "column_name", "rule")


def extract_key_values(
    df: DataFrame, table: Table, column: str, *extra_cols: Column
) -> DataFrame:
    """Project a key column to a common schema, so that keys from many tables share one shuffle.

    Returns one row per non-null value: ``table_name``, ``column_name``, the stored ``key_value``,
    the normalized ``match_key``, and ``extra_cols``. Ids stay numeric; other keys become strings.
    """
    is_id = table.field(column).type == "bigint"
    value = col(column) if is_id else col(column).cast("string")
    return df.dropna(subset=column).select(
        lit(table.name).alias("table_name"),
        lit(column).alias("column_name"),
        value.alias("key_value"),
        (value if is_id else fold(value)).alias("match_key"),
        *extra_cols,
    )


def find_duplicate_values(key_values: DataFrame) -> DataFrame:
    """Count duplicate keys from :func:`extract_key_values`, reporting the minimum stored value."""
    min_value = F.min("key_value").cast("string")
    return (
        key_values.groupBy("table_name", "column_name", "match_key")
        .agg(min_value.alias("key_value"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
        .drop("match_key")
    )


def find_orphaned_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], row_id: str
) -> DataFrame:
    """Return one row per orphaned non-null foreign key, with ``column_name`` and ``missing_id``.

    ``parents`` maps each foreign key column to its parent table, where that column is unique.
    """
    lookups, checks = [], []
    for key, parent in parents.items():
        match_col = f"_has_{key}"
        lookups.append(Lookup(parent.select(key, lit(True).alias(match_col)), key))
        details = {"column_name": key, "missing_id": col(key)}
        checks.append((isnotnull(key) & isnull(match_col), details))
    violations = findings(apply_lookups(df, lookups, row_id=row_id), checks)
    return violations.select(*df.columns, "column_name", "missing_id")
