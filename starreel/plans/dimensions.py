"""Extending the dimensions from staged rows, and looking their surrogate keys up.

Existing rows keep their keys and spellings. A new value is spelled as in the first staged row that
has it, and new keys follow the order of those rows, so a load gives the same keys on any cluster.

Names are tidied and cut to fit on their way into a dimension, but a lookup uses the cell as it was
staged. A cell like ``", Spain"`` therefore supplies the name ``Spain`` and gets no key itself;
:func:`starreel.plans.profiling.lookup_misses` counts such rows before a load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, substring, trim

from starreel.functions.columns import as_column, prevent_inlining
from starreel.functions.dates import calendar_attributes, parse_date
from starreel.functions.text import fold, strip_leading_commas
from starreel.operators.groups import first_per_key
from starreel.operators.joins import Lookup, can_broadcast, lookup, apply_lookups
from starreel.operators.numbering import number_rows
from starreel.plans.cleaning import (
    CONTENT_REQUIRED,
    clean,
    fill_missing,
    quarantine,
    validate_staging,
)
from starreel.schema import (
    CONTENT,
    COUNTRIES,
    DATES,
    DIMENSIONS,
    DIRECTORS,
    GENRES,
    OPTIONAL_DIMENSIONS,
    Table,
)
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Store
from starreel.warehouse import Warehouse

# The staging column that supplies each dimension's natural key.
SOURCE_COLUMN = {
    CONTENT: "show_id",
    DIRECTORS: "director",
    COUNTRIES: "country",
    GENRES: "listed_in",
    DATES: "date_added",
}

# The staging columns needed to build a fact, excluding the content natural key.
FACT_SOURCE_COLUMNS = (
    *(SOURCE_COLUMN[dimension] for dimension in OPTIONAL_DIMENSIONS),
    "release_year",
)

# Column renames from staging to the content dimension.
CONTENT_COLUMN_MAPPING = {"show_id": "show_id_original", "type": "tipo"}


def extract_natural_key(dimension: Table) -> Column:
    """Extract a dimension's natural key from a cleaned row, or null if the row has none."""
    value = col(SOURCE_COLUMN[dimension])
    if dimension == CONTENT:
        return value
    if dimension == DATES:
        return parse_date(value)
    if dimension == COUNTRIES:
        value = strip_leading_commas(value)
    elif dimension == GENRES:
        value = trim(coalesce(value, lit("")))
    return substring(value, 1, dimension.field(dimension.natural_key).width)


def match_key(dimension: Table, natural_key: str | Column) -> Column:
    """Normalize a natural key into a join key, aliased to the name from :func:`match_column`."""
    join_key = as_column(natural_key) if dimension == DATES else fold(natural_key)
    return join_key.alias(match_column(dimension))


def match_column(dimension: Table) -> str:
    return f"_{dimension.natural_key}"


def wanted_key(dimension: Table) -> Column:
    """Return the join key that a cleaned row uses for a dimension lookup."""
    source_column = (
        extract_natural_key(DATES) if dimension == DATES else SOURCE_COLUMN[dimension]
    )
    return match_key(dimension, source_column)


def build_key_table(dimension: Table, df: DataFrame) -> DataFrame:
    """Map each join key of a stored dimension to its lowest surrogate key."""
    grouped = df.groupBy(match_key(dimension, dimension.natural_key))
    return grouped.agg(F.min(dimension.key).alias(dimension.key))


def build_key_tables(warehouse: Warehouse) -> dict[Table, DataFrame]:
    return {
        dimension: build_key_table(dimension, warehouse[dimension])
        for dimension in DIMENSIONS
    }


def build_initial_key_table(dimension: Table, cleaned: DataFrame) -> DataFrame:
    """Build the key table that loading ``cleaned`` into an empty dimension would produce."""
    grouped = _extract_natural_keys(dimension, cleaned).groupBy(match_column(dimension))
    first_occurrences = grouped.agg(F.min("src_ord").alias("src_ord"))
    return number_rows(first_occurrences, "src_ord", dimension.key).drop("src_ord")


def resolve_keys(
    cleaned: DataFrame,
    key_tables: Mapping[Table, DataFrame],
    row_id: str,
    extra_columns: Sequence[str | Column],
) -> DataFrame:
    """Return ``row_id``, ``extra_columns`` and one surrogate key per key table (null if unmatched).

    Broadcastable tables are joined first, so later shuffles carry their surrogate keys instead of
    the staged text.
    """
    keyed = cleaned.select(row_id, *extra_columns, *map(wanted_key, key_tables))
    lookups = [
        Lookup(table, match_column(dimension))
        for dimension, table in key_tables.items()
    ]
    join_columns = set(map(match_column, key_tables))
    dfs = (keyed, *key_tables.values())
    output_columns = [
        name for df in dfs for name in df.columns if name not in join_columns
    ]
    lookups.sort(key=lambda step: not can_broadcast(step.table))
    return apply_lookups(keyed, lookups, row_id=row_id).select(output_columns)


def filter_unseen_titles(
    df: DataFrame, content: DataFrame, row_id: str = "src_ord"
) -> DataFrame:
    """Return the rows whose show_id is not in the content dimension.

    When neither side can be broadcast, the IDs alone are semi-joined first. If few of them match,
    they can be broadcast, which avoids shuffling the descriptions.
    """
    join_key = match_column(CONTENT)
    keyed = df.select("*", wanted_key(CONTENT))
    existing_keys = build_key_table(CONTENT, content).select(join_key)
    if not can_broadcast(existing_keys) and not can_broadcast(keyed):
        existing_keys = materialize(
            existing_keys.join(keyed.select(join_key).distinct(), join_key, "left_semi")
        )
    return lookup(keyed, existing_keys, join_key, row_id=row_id, how="left_anti").drop(
        join_key
    )


def get_new_titles(validated: DataFrame, content: DataFrame) -> DataFrame:
    """Return one cleaned row per title in validated staging that is not in the content dimension."""
    return filter_unseen_titles(fill_missing(validated.filter("opens_title")), content)


def build_content_rows(
    titles: DataFrame,
    after: int,
    order_column: str = "src_ord",
    positions: DataFrame | None = None,
    ranks: DataFrame | None = None,
) -> DataFrame:
    """Build content dimension rows from one cleaned row per new title.

    ``positions`` and ``ranks`` are passed to :func:`starreel.operators.numbering.number_rows`.
    """
    numbered = number_rows(titles, order_column, CONTENT.key, after, positions, ranks)
    return numbered.withColumnsRenamed(CONTENT_COLUMN_MAPPING)


def build_new_dimension_rows(
    dimension: Table, cleaned: DataFrame, key_table: DataFrame, after: int
) -> DataFrame:
    """Build the rows missing from a list or date key table, each with its source ``src_ord``."""
    join_key = match_column(dimension)
    distinct_values = first_per_key(
        _extract_natural_keys(dimension, cleaned), [join_key], "src_ord"
    )
    new_values = lookup(
        distinct_values, key_table, join_key, row_id=join_key, how="left_anti"
    )
    new_rows = number_rows(new_values.drop(join_key), "src_ord", dimension.key, after)
    return (
        new_rows.withColumns(calendar_attributes(DATES.natural_key))
        if dimension == DATES
        else new_rows
    )


def extend_dimension(
    draft: Draft, dimension: Table, cleaned: DataFrame, after: int
) -> None:
    """Append new values to a list or date dimension, with surrogate keys following ``after``."""
    key_table = build_key_table(dimension, draft.read(dimension))
    draft.append(
        dimension, build_new_dimension_rows(dimension, cleaned, key_table, after)
    )


def extend_and_resolve(
    draft: Draft,
    cleaned: DataFrame,
    after: Mapping[Table, int],
    order_column: str,
    extra_columns: Sequence[str],
) -> DataFrame:
    """Extend the four optional dimensions in ``order_column`` order, then resolve their keys.

    Returns each row's ``order_column``, ``extra_columns`` and four surrogate keys.
    """
    source_rows = cleaned.withColumn("src_ord", col(order_column))
    extend = partial(extend_dimension, draft)
    jobs = [
        partial(extend, table, source_rows, after[table])
        for table in OPTIONAL_DIMENSIONS
    ]
    run_concurrently(draft.spark, jobs)
    key_tables = {
        table: build_key_table(table, draft.read(table))
        for table in OPTIONAL_DIMENSIONS
    }
    return resolve_keys(cleaned, key_tables, order_column, extra_columns)


def load_dimension(store: Store, dimension: Table, staging: DataFrame) -> DataFrame:
    """Incrementally load a dimension from staging and return it with new rows flagged as ``added``.

    The load is idempotent: rerunning it with the same staging data adds no rows.
    """
    with store.transaction() as draft:
        max_id = draft.warehouse().highest_ids(dimension)[dimension]
        if dimension == CONTENT:
            _extend_content(draft, staging, max_id)
        else:
            extend_dimension(draft, dimension, clean(staging), max_id)
    return store.read(dimension).withColumn("added", col(dimension.key) > max_id)


def _extract_natural_keys(dimension: Table, cleaned: DataFrame) -> DataFrame:
    """Extract natural keys from cleaned rows, each with its join key and ``src_ord`` for ordering.

    List and date values repeat, so they are deduplicated before cleaning, parsing and normalization.
    """
    if dimension != CONTENT:
        cleaned = cleaned.groupBy(SOURCE_COLUMN[dimension]).agg(
            F.min("src_ord").alias("src_ord")
        )
    natural_key = prevent_inlining(extract_natural_key(dimension)).alias(
        dimension.natural_key
    )
    key_values = cleaned.select("src_ord", natural_key).dropna()
    return key_values.select("*", match_key(dimension, dimension.natural_key))


def _extend_content(draft: Draft, staging: DataFrame, after: int) -> None:
    validated = validate_staging(staging, CONTENT_REQUIRED)
    new_titles = get_new_titles(validated, draft.read(CONTENT))
    run_concurrently(
        draft.spark,
        [
            lambda: draft.append(CONTENT, build_content_rows(new_titles, after)),
            lambda: quarantine(draft, validated),
        ],
    )
