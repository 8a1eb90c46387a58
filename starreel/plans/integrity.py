"""Warehouse-wide integrity checks: key uniqueness, foreign keys, and the pre-publish load audit."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    when,
)

from starreel.functions.bitsets import bitset_mask, bitset_word_index
from starreel.operators.constraints import (
    find_constraint_violations,
    find_orphaned_keys,
    extract_key_values,
    find_duplicate_values,
)
from starreel.operators.groups import union_all
from starreel.operators.joins import lookup
from starreel.schema import (
    CONTENT,
    DIMENSIONS,
    FACTS,
    FIRST_PLAUSIBLE_YEAR,
    LAST_PLAUSIBLE_YEAR,
    STAGING,
    STAR,
    Table,
)
from starreel.session import run_concurrently
from starreel.warehouse import Warehouse


class IntegrityError(RuntimeError):
    """Raised when new rows violate warehouse constraints. Nothing is published."""

    def __init__(self, violations: list[Row]):
        self.violations = violations
        messages = (
            f"{v.table_name}.{v.column_name}: {v.rule} x{v['count']}"
            for v in violations
        )
        super().__init__("; ".join(sorted(messages)))


def repeated_key_values(
    warehouse: Warehouse, staging: DataFrame | None = None
) -> DataFrame:
    """Return duplicate primary and natural key values in the star schema and, if given, staging."""
    primary_keys = [
        extract_key_values(warehouse[table], table, table.key) for table in STAR
    ]
    natural_keys = [
        extract_key_values(warehouse[table], table, table.natural_key)
        for table in DIMENSIONS
    ]
    if staging is not None:
        natural_keys.append(extract_key_values(staging, STAGING, "show_id"))
    return union_all(
        find_duplicate_values(union_all(keys)) for keys in (primary_keys, natural_keys)
    )


def broken_links(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact and foreign key that has no matching dimension row."""
    parents = {dimension.key: warehouse[dimension] for dimension in DIMENSIONS}
    orphaned_keys = find_orphaned_keys(warehouse[FACTS], parents, row_id=FACTS.key)
    return orphaned_keys.select(FACTS.key, "column_name", "missing_id")


def find_implausible_years(
    warehouse: Warehouse,
    first: int = FIRST_PLAUSIBLE_YEAR,
    last: int = LAST_PLAUSIBLE_YEAR,
) -> DataFrame:
    """Return facts released before ``first`` or after ``last``, with ``side`` indicating which."""
    year = col("release_year")
    facts = warehouse[FACTS].filter(~year.between(first, last))
    titles = warehouse[CONTENT].select(CONTENT.key, "title")
    side = when(year < first, "too_early").otherwise("too_late")
    facts_with_titles = lookup(facts, titles, CONTENT.key, row_id=FACTS.key)
    return facts_with_titles.select("fact_id", "title", year, side.alias("side"))


def find_unreferenced_rows(warehouse: Warehouse) -> DataFrame:
    """Return dimension rows that no fact references, e.g. content whose facts were duplicates."""
    return union_all(
        warehouse[dimension]
        .join(
            warehouse[FACTS].select(dimension.key).distinct(),
            dimension.key,
            "left_anti",
        )
        .select(
            lit(dimension.name).alias("table_name"),
            col(dimension.key).alias("row_id"),
            col(dimension.natural_key).cast("string").alias("natural_key"),
        )
        for dimension in DIMENSIONS
    )


def audit_new_rows(warehouse: Warehouse, watermarks: Mapping[Table, int]) -> None:
    """Raise :class:`IntegrityError` if any newly added row violates a constraint.

    ``watermarks`` maps each changed table to its highest key before the change. Violations that
    involve only existing rows do not block a load; the other checks in this module report them.
    """
    new_rows = {
        table: warehouse[table].filter(col(table.key) > watermarks[table])
        for table in watermarks
    }

    def count_violations(check: Callable[[], DataFrame]) -> list[Row]:
        return check().groupBy("table_name", "column_name", "rule").count().collect()

    checks = [
        lambda: union_all(
            find_constraint_violations(df, table) for table, df in new_rows.items()
        ),
        lambda: _find_surrogate_key_violations(warehouse, new_rows),
    ]
    if dimensions := [table for table in watermarks if table.natural_key]:
        checks.append(
            lambda: _find_duplicate_natural_keys(warehouse, dimensions, watermarks)
        )
    spark = warehouse[FACTS].sparkSession
    results = run_concurrently(
        spark, [partial(count_violations, check) for check in checks]
    )
    if violations := [row for rows in results for row in rows]:
        raise IntegrityError(violations)


def _find_duplicate_natural_keys(
    warehouse: Warehouse, dimensions: list[Table], watermarks: Mapping[Table, int]
) -> DataFrame:
    def get_natural_keys(table: Table) -> DataFrame:
        is_new = (col(table.key) > watermarks[table]).alias("is_new")
        return extract_key_values(warehouse[table], table, table.natural_key, is_new)

    return (
        union_all(map(get_natural_keys, dimensions))
        .groupBy("table_name", "column_name", "match_key")
        .agg((bool_or("is_new") & (count("*") > 1)).alias("broken"))
        .filter("broken")
        .withColumn("rule", lit("unique"))
    )


def _find_surrogate_key_violations(
    warehouse: Warehouse, new_rows: Mapping[Table, DataFrame]
) -> DataFrame:
    """Find duplicate surrogate keys in new rows and orphaned foreign keys in new facts.

    Keys are aggregated into bitsets, so both checks share one small shuffle instead of five joins.
    """

    def stack_keys(df: DataFrame, tables: Sequence[Table], role: str) -> DataFrame:
        stack_args = ", ".join(f"{STAR.index(table)}, {table.key}" for table in tables)
        role_flags = [
            f"{name == role} AS is_{name}" for name in ("new", "held", "wanted")
        ]
        return df.selectExpr(
            f"stack({len(tables)}, {stack_args}) AS (table_no, id)", *role_flags
        )

    def build_bitset(flag_column: str) -> Column:
        return bit_or(when(col(flag_column), bitset_mask("id")).otherwise(0))

    key_dfs = [stack_keys(df, [table], "new") for table, df in new_rows.items()]
    if FACTS in new_rows:
        key_dfs += [
            stack_keys(warehouse[table], [table], "held") for table in DIMENSIONS
        ]
        key_dfs.append(stack_keys(new_rows[FACTS], DIMENSIONS, "wanted"))
    duplicate_count = count_if("is_new") - bit_count(build_bitset("is_new"))
    orphan_count = bit_count(
        build_bitset("is_wanted").bitwiseAND(bitwise_not(build_bitset("is_held")))
    )
    violated_rules = concat(
        array_repeat(lit("unique"), duplicate_count.cast("int")),
        array_repeat(lit("link"), orphan_count),
    )
    violations = (
        union_all(key_dfs)
        .groupBy("table_no", bitset_word_index("id"))
        .agg(violated_rules.alias("rules"))
    )
    return violations.select(
        get(lit([table.name for table in STAR]), "table_no").alias("table_name"),
        get(lit([table.key for table in STAR]), "table_no").alias("column_name"),
        explode("rules").alias("rule"),
    )
