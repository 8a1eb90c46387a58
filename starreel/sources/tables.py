"""Table I/O helpers that use explicit schemas to avoid a schema inference pass."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from starreel.schema import Field, Table


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<table name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(table.ddl).parquet(f"{data_dir}/{table.name}.parquet")


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in table.fields
    )
    return spark.sql(f"SELECT {columns} WHERE false")


def literal_table(spark: SparkSession, rows: Iterable[Mapping], ddl: str) -> DataFrame:
    """Build a small DataFrame of metadata or metrics without requiring a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{ddl}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def table_like(name: str, df: DataFrame) -> Table:
    """Build a table definition from a DataFrame's schema."""
    return Table(
        name, tuple(Field(column, data_type) for column, data_type in df.dtypes)
    )


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The location must not already exist."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
