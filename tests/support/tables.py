"""Build small test tables from Python values and collect DataFrame results."""

from __future__ import annotations

import unicodedata
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starreel.schema import EXPORT_LINES, FEED, REMOVAL_REQUESTS, STAGING, STAR
from starreel.warehouse import Warehouse

INPUT_TABLES = (STAGING, EXPORT_LINES, FEED, REMOVAL_REQUESTS, *STAR)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_arrow(table, rows) -> pa.Table:
    """Build an Arrow table from dicts or column-ordered tuples. Missing fields become null."""
    schema = pa.schema((field.name, _ARROW_TYPES[field.type]) for field in table.fields)
    records = [
        row if isinstance(row, dict) else dict(zip(table.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table, rows):
    return spark.createDataFrame(to_arrow(table, rows), table.ddl)


def make_warehouse(spark, tables) -> Warehouse:
    return Warehouse(lambda table: make_dataframe(spark, table, tables.get(table, [])))


def write_folder(output_dir: Path, tables) -> str:
    for table in INPUT_TABLES:
        pq.write_table(
            to_arrow(table, tables.get(table, [])), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def collect_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def sorted_rows(df, *columns) -> list[tuple]:
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is None, v) for v in row]
    )


def plain(text: str) -> str:
    """Lowercase the text and strip accents."""
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def title(number: int, **changes) -> dict:
    """Return a valid synthetic movie, usable as a staging row or a feed record."""
    return {
        "src_ord": number,
        "feed_id": number,
        "delivery_id": 1,
        "received_at": datetime(2025, 1, 10),
        "exported_at": datetime(2025, 1, 10),
        "show_id": f"s{number}",
        "type": "Movie",
        "title": f"T{number}",
        "director": "Ana Ramos",
        "country": "Spain",
        "date_added": "March 4, 2019",
        "release_year": 2018,
        "rating": "PG",
        "duration": "90 min",
        "listed_in": "Dramas",
        "description": "x",
        **changes,
    }
