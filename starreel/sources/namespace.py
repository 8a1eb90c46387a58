"""Expose the warehouse as Spark catalog tables for SQL users and tools."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from starreel.schema import CONTENT, STAGING, STAR, Table
from starreel.session import run_concurrently
from starreel.sources.tables import literal_table
from starreel.warehouse import Warehouse

TABLES = (STAGING, *STAR)

# Table property for constraints that Parquet cannot store: keys, required columns and widths.
RULES_PROPERTY = "starreel.rules"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """A catalog database of managed tables: staging, the five dimensions and the fact table.

    If ``buckets`` is set, the fact table and the content dimension are bucketed by their join key.
    This avoids a shuffle when joining them, as most reports do.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str | None = None,
        buckets: int = 0,
    ):
        self.spark = spark
        self.name = "`" + name.replace("`", "``") + "`"
        self._location = location
        self._buckets = buckets

    def qualified(self, table: Table) -> str:
        return f"{self.name}.{table.name}"

    def warehouse(self) -> Warehouse:
        return Warehouse(lambda table: self.spark.table(self.qualified(table)))

    def create(self) -> None:
        """Create the database and tables if they do not exist, preserving existing data."""
        location_clause = (
            f"LOCATION {_quote_literal(self._location)}" if self._location else ""
        )
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.name} {location_clause}")
        for table in TABLES:
            self._create_table(table)

    def append_all(self, source: Warehouse, tables: Sequence[Table] = TABLES) -> None:
        """Append all rows of the given ``source`` tables unchanged. Defaults to all seven."""

        def append_table(table: Table) -> None:
            df = source[table].select(table.columns)
            if self._is_bucketed(table):
                # Range partitioning limits each task to a few buckets, while still splitting a
                # bucket that is skewed by a single title.
                bucket_id = pmod(F.hash(CONTENT.key), lit(self._buckets))
                df = df.repartitionByRange(bucket_id, table.key)
            df.write.insertInto(self.qualified(table))

        run_concurrently(self.spark, [partial(append_table, table) for table in tables])

    def reset(self) -> None:
        """Drop and recreate the fact and dimension tables, leaving staging untouched."""
        for table in reversed(STAR):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            self._create_table(table)

    def columns(self) -> DataFrame:
        """Return catalog metadata with one row per column of each table."""
        schemas = run_concurrently(
            self.spark, [partial(self._describe, table) for table in TABLES]
        )
        return literal_table(
            self.spark,
            (column for columns in schemas for column in columns),
            "table_name string, column_name string, ordinal int, "
            "data_type string, required boolean",
        )

    def _is_bucketed(self, table: Table) -> bool:
        return self._buckets > 0 and CONTENT.key in table.columns

    def _create_table(self, table: Table) -> None:
        rules = {
            "key": table.key,
            "natural_key": table.natural_key,
            "foreign_keys": {
                other.key: other.name
                for other in STAR
                if other != table and other.key in table.columns
            },
            "required": [field.name for field in table.fields if field.required],
            "widths": {
                field.name: field.width for field in table.fields if field.width
            },
            "allowed": {
                field.name: field.allowed for field in table.fields if field.allowed
            },
        }
        bucket_clause = f"CLUSTERED BY ({CONTENT.key}) INTO {self._buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({table.ddl}) USING parquet "
            f"{bucket_clause if self._is_bucketed(table) else ''} "
            f"TBLPROPERTIES ('{RULES_PROPERTY}' = {_quote_literal(json.dumps(rules))})"
        )

    def _describe(self, table: Table) -> list[dict]:
        name = self.qualified(table)
        (rules,) = self.spark.sql(
            f"SHOW TBLPROPERTIES {name} ('{RULES_PROPERTY}')"
        ).collect()
        required_columns = json.loads(rules.value)["required"]
        return [
            {
                "table_name": table.name,
                "column_name": column,
                "ordinal": ordinal,
                "data_type": data_type,
                "required": column in required_columns,
            }
            for ordinal, (column, data_type) in enumerate(
                self.spark.table(name).dtypes, start=1
            )
        ]
