"""Storage-independent access to a snapshot of the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from starreel.operators.groups import union_all
from starreel.operators.joins import Lookup, apply_lookups
from starreel.schema import CONTENT, FACTS, Table
from starreel.sources.scratch import materialize
from starreel.sources.tables import read_table


class Warehouse:
    """Exposes the star schema and its auxiliary tables as DataFrames: ``warehouse[FACTS]``.

    Tables are opened lazily, so a report accesses only those it needs.
    """

    def __init__(self, reader: Callable[[Table], DataFrame]):
        self._read = cache(reader)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Open a folder that holds each table as ``<name>.parquet``."""
        return cls(partial(read_table, spark, data_dir))

    def __getitem__(self, table: Table) -> DataFrame:
        return self._read(table)

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> Warehouse:
        """Return a copy of this warehouse with the given tables overridden."""
        return Warehouse(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def facts_with(
        self,
        dimension_columns: Mapping[Table, Sequence[str | Column]],
        optional: Sequence[Table] = (),
    ) -> DataFrame:
        """Join the fact table to the given dimension columns, evaluated once per dimension row.

        Dimensions in ``optional`` use a left join. The rest use an inner join, which drops
        unmatched facts.
        """
        lookups = [
            Lookup(
                self[dimension].select(dimension.key, *columns),
                dimension.key,
                "left" if dimension in optional else "inner",
                wide=any(
                    isinstance(column, str) and column == "description"
                    for column in columns
                ),
            )
            for dimension, columns in dimension_columns.items()
        ]
        return apply_lookups(self[FACTS], lookups, row_id=FACTS.key)

    def facts_with_content(self, *columns: str | Column) -> DataFrame:
        """Inner join the fact table to the given columns of the content dimension."""
        return self.facts_with({CONTENT: columns})

    def fact_counts(self, *columns: str) -> DataFrame:
        """Group the fact table by ``columns`` and return each group's row count as ``facts``.

        Analyses aggregate before joining to avoid skew: a name shared by a third of the facts
        reaches the join as one row.
        """
        return self[FACTS].groupBy(*columns).agg(count("*").alias("facts"))

    def highest_ids(self, *tables: Table) -> dict[Table, int]:
        """Where new surrogate keys continue: each table's highest key, or 0 if it is empty."""
        keys_df = union_all(
            self[table].select(
                lit(table.name).alias("table"), col(table.key).alias("id")
            )
            for table in tables
        )
        max_ids = dict(keys_df.groupBy("table").max("id").collect())
        return {table: max_ids.get(table.name, 0) for table in tables}

    def row_counts(self, *tables: Table, name: str) -> DataFrame:
        """Return one row per table with ``table_name`` and its row count aliased to ``name``."""
        return union_all(
            self[table].select(
                lit(table.name).alias("table_name"), count("*").alias(name)
            )
            for table in tables
        )


class PrejoinedWarehouse(Warehouse):
    """A warehouse that materializes the fact-to-content join once for reuse across reports.

    Both tables grow with the catalog, so this join dominates the cost of a report.
    """

    def __init__(self, warehouse: Warehouse, content_columns: Sequence[str]):
        super().__init__(warehouse.__getitem__)
        self._joined = materialize(warehouse.facts_with_content(*content_columns))

    def facts_with_content(self, *columns: str | Column) -> DataFrame:
        return self._joined.select(*FACTS.columns, *columns)
