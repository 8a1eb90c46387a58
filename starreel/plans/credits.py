"""Bridge tables that attribute facts to the directors, countries and genres stored in lists.

There are two ways to match a list to individual names:

``Match.SUBSTRING``
    A list matches every comma-free name in its dimension that occurs anywhere in its text. The
    standard reports use this mode. ``India`` also matches ``Indiara``, and a name that never
    appears as a standalone value is never matched.

``Match.ITEMS``
    A list matches exactly its comma-separated items, excluding empty items and ``Unknown``.

Both bridges are built from the dimension alone and then equi-joined to fact counts.
"""

from __future__ import annotations

from collections.abc import Callable
from enum import Enum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    explode,
    lit,
    min_by,
    posexplode,
    size,
)

from starreel.functions.columns import prevent_inlining
from starreel.functions.lists import PLACEHOLDER_VALUES, item_key, item_keys, pieces
from starreel.functions.text import fold
from starreel.operators.groups import union_all
from starreel.operators.joins import lookup
from starreel.operators.substrings import find_substring_matches
from starreel.schema import FACTS, LIST_DIMENSIONS, Table
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize
from starreel.warehouse import Warehouse

# A predicate that filters names by their normalized key.
NameFilter = Callable[[Column], Column]


class Match(Enum):
    SUBSTRING = "substring"
    ITEMS = "items"


class DimensionItems:
    """The individual items of a list dimension.

    Analyses group by normalized item key, then call :meth:`spell` to restore display names.
    """

    def __init__(self, warehouse: Warehouse, dimension: Table):
        self._warehouse = warehouse
        self._dimension = dimension
        self._rows = warehouse[dimension]

    def keys(self, output_col: str) -> Column:
        """Return a dimension row's item keys as an array column named ``output_col``."""
        return prevent_inlining(item_keys(self._dimension.natural_key)).alias(
            output_col
        )

    def lists(self, output_col: str) -> DataFrame:
        """Return the ID and :meth:`keys` of each dimension row with at least one item."""
        return self._rows.select(self._dimension.key, self.keys(output_col)).filter(
            size(output_col) > 0
        )

    def counted_lists(self, output_col: str) -> DataFrame:
        """Return the :meth:`lists` referenced by any fact, with their fact count as ``facts``."""
        key = self._dimension.key
        return self.lists(output_col).join(self._warehouse.fact_counts(key), key)

    def shared_facts(self, item_col: str, other_item_col: str) -> DataFrame:
        """Count the ``facts`` for each ordered pair of co-occurring items.

        Pairs are generated per list rather than per fact, and the column width bounds list size.
        """
        return (
            self.counted_lists("keys")
            .withColumn(item_col, explode("keys"))
            .withColumn(other_item_col, explode(array_remove("keys", col(item_col))))
            .groupBy(item_col, other_item_col)
            .agg(F.sum("facts").alias("facts"))
        )

    def spellings(self) -> DataFrame:
        """Map each ``item_key`` to a display name, ``item``: the spelling that sorts first."""
        return (
            self._rows.select(
                explode(pieces(self._dimension.natural_key)).alias("item")
            )
            .groupBy(item_key("item").alias("item_key"))
            .agg(F.min("item").alias("item"))
            .filter(~col("item_key").isin(PLACEHOLDER_VALUES))
        )

    def spell(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace item keys with display names in the given columns of an aggregated DataFrame."""
        result_df, display_names_df = df, self.spellings()
        for column in columns:
            result_df = result_df.join(
                display_names_df.toDF(column, "_spelling"), column
            )
            result_df = result_df.withColumn(column, col("_spelling")).drop("_spelling")
        return result_df.select(df.columns)


def normalize_dimension_names(warehouse: Warehouse, dimension: Table) -> DataFrame:
    """Return the ID, ``name`` and normalized ``name_key`` of each row in a list dimension."""
    lists_df = warehouse[dimension].select(
        dimension.key, col(dimension.natural_key).alias("name")
    )
    return lists_df.withColumn("name_key", fold("name"))


def get_standalone_names(
    warehouse: Warehouse, dimension: Table, keep: NameFilter | None = None
) -> DataFrame:
    """Return each comma-free ``name_key`` in a dimension with the ``name`` of its lowest ID."""
    standalone_df = normalize_dimension_names(warehouse, dimension).filter(
        ~col("name").contains(",")
    )
    if keep:
        standalone_df = standalone_df.filter(keep(col("name_key")))
    return standalone_df.groupBy("name_key").agg(
        min_by("name", dimension.key).alias("name")
    )


def build_name_bridge(
    warehouse: Warehouse,
    dimension: Table,
    output_col: str,
    match: Match = Match.SUBSTRING,
    keep: NameFilter | None = None,
) -> DataFrame:
    """Build a bridge from each list dimension ID to the names it matches, in ``output_col``."""
    if match is Match.ITEMS:
        bridge_df = item_bridge(warehouse, dimension)
        if keep:
            bridge_df = bridge_df.filter(keep(col("item_key")))
        return bridge_df.select(dimension.key, col("item").alias(output_col))
    bridge_df = substring_bridge(warehouse, dimension, keep)
    return bridge_df.select(dimension.key, col("name").alias(output_col))


def substring_bridge(
    warehouse: Warehouse, dimension: Table, keep: NameFilter | None
) -> DataFrame:
    """Return the list ID, ``name_key`` and ``name`` for each standalone name in a list's text."""
    lists_df = normalize_dimension_names(warehouse, dimension)
    names_df = get_standalone_names(warehouse, dimension, keep)
    return find_substring_matches(
        lists_df, dimension.key, "name_key", names_df, "name_key"
    )


def item_bridge(warehouse: Warehouse, dimension: Table) -> DataFrame:
    """Return the list ID, ``item_key``, ``item``, ``item_no`` and ``weight`` of each list item."""
    items = DimensionItems(warehouse, dimension)
    exploded_df = items.lists("keys").select(
        dimension.key,
        posexplode("keys").alias("position", "item_key"),
        (1 / size("keys")).alias("weight"),
    )
    bridge_df = lookup(
        exploded_df, materialize(items.spellings()), "item_key", row_id=dimension.key
    )
    return bridge_df.withColumn("item_no", col("position") + 1).drop("position")


def build_substring_bridge(warehouse: Warehouse) -> DataFrame:
    """Pair each row of the three list dimensions with the comma-free rows whose name it contains."""

    def build_dimension_bridge(dimension: Table) -> DataFrame:
        lists_df = normalize_dimension_names(warehouse, dimension)
        standalone_df = lists_df.filter(~col("name").contains(","))
        members_df = standalone_df.toDF("member_id", "member_name", "needle")
        matches_df = find_substring_matches(
            lists_df, dimension.key, "name_key", members_df, "needle"
        )
        return matches_df.select(
            col(dimension.key).alias("cell_id"), "member_id", "member_name"
        )

    return _for_each_list_dimension(warehouse, build_dimension_bridge)


def build_fact_item_bridge(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact and director, country or genre. Each list's weights sum to 1."""

    def build_dimension_bridge(dimension: Table) -> DataFrame:
        facts_df = warehouse[FACTS].select(FACTS.key, dimension.key)
        bridge_df = materialize(item_bridge(warehouse, dimension).drop("item_key"))
        fact_items_df = lookup(
            facts_df, bridge_df, dimension.key, row_id=FACTS.key, how="inner"
        )
        return fact_items_df.drop(dimension.key)

    combined_df = _for_each_list_dimension(warehouse, build_dimension_bridge)
    return combined_df.select("fact_id", "table_name", "item", "item_no", "weight")


def audit_credits(warehouse: Warehouse) -> DataFrame:
    """Compare each item's fact counts under the two match modes.

    ``listed_facts`` counts exact matches and ``credited_facts`` counts substring matches. An item
    has substring matches only if it is ``reportable``, i.e. a standalone value in its dimension.
    """

    def audit_dimension(dimension: Table) -> DataFrame:
        items = DimensionItems(warehouse, dimension)
        exact_counts_df = (
            items.counted_lists("keys")
            .select(explode("keys").alias("item_key"), "facts")
            .groupBy("item_key")
            .agg(F.sum("facts").alias("listed_facts"))
        )
        substring_counts_df = (
            substring_bridge(
                warehouse, dimension, keep=lambda key: ~key.isin(PLACEHOLDER_VALUES)
            )
            .join(warehouse.fact_counts(dimension.key), dimension.key, "left")
            .groupBy(col("name_key").alias("item_key"))
            .agg(lit(True).alias("reportable"), F.sum("facts").alias("credited_facts"))
        )
        return (
            items.spellings()
            .join(exact_counts_df, "item_key", "left")
            .join(substring_counts_df, "item_key", "left")
            .drop("item_key")
            .fillna({"listed_facts": 0, "reportable": False, "credited_facts": 0})
        )

    return _for_each_list_dimension(warehouse, audit_dimension)


def _for_each_list_dimension(
    warehouse: Warehouse, build_func: Callable[[Table], DataFrame]
) -> DataFrame:
    spark = warehouse[LIST_DIMENSIONS[0]].sparkSession
    dfs = run_concurrently(
        spark, [partial(build_func, dimension) for dimension in LIST_DIMENSIONS]
    )
    return union_all(
        df.select(lit(dimension.name).alias("table_name"), "*")
        for dimension, df in zip(LIST_DIMENSIONS, dfs)
    )
