"""Run reference SQL in DuckDB and compare Spark query results against it."""

from __future__ import annotations

import math

import duckdb

from tests.support.tables import INPUT_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def _connect(data_dir: str):
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        source = f"read_parquet('{data_dir}/{table.name}.parquet')"
        connection.execute(f"CREATE VIEW {table.name} AS SELECT * FROM {source}")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    return _connect(data_dir).execute(sql).fetchall()


def _sort_key(row: tuple) -> list:
    return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10)
    return actual == expected


def assert_matches_sql(df, data_dir: str, sql: str, ordered: bool = False) -> None:
    """Assert that column names, types and rows match DuckDB, including row order if ``ordered``."""
    sql_schema = run_sql(data_dir, f"DESCRIBE SELECT * FROM ({sql})")
    expected_dtypes = [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"

    actual = [tuple(row) for row in df.collect()]
    expected = run_sql(data_dir, sql)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"
