"""Helpers for running this package's functions over Arrow batches in size-bounded text blocks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starreel.llm.arrays import byte_sizes, sizes_to_offsets, run_offsets
from starreel.sources.scratch import application_folder

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, object]

# Small enough for the arrays derived from one text block to fit in the CPU cache.
BLOCK_BYTES = 2**20

# Join key that tolerates duplicate or null ids. Only rows with identical content share a key.
ROW_KEY = ["row_id", "row_hash"]

_ARCHIVE = "starreel.zip"
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so they do not need it installed."""
    package = Path(__file__).parents[1]
    folder = application_folder(spark)
    with _shipping_lock:
        if folder.has(_ARCHIVE) or not package.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder.create_file(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE}")


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns by name. Missing columns are null."""
    ship_package(df.sparkSession)
    schema = arrow_schema(ddl)

    def map_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from to_arrow_table(columns, schema).to_batches()

    return df.mapInArrow(map_partition, ddl)


def make_arrow_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs once per row, even if a downstream filter uses its result."""
    ship_package(spark)
    return arrow_udf(func, return_type).asNondeterministic()


def to_arrow_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    row_count = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(row_count, field.type) for field in schema}
    return pa.table({**null_columns, **columns}, schema)


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into balanced slices, each totalling at most ``limit`` excluding its last row."""
    offsets = sizes_to_offsets(sizes)
    total = offsets[-1] + 1
    slice_ids = offsets[:-1] * -(-total // limit) // total
    return [
        slice(start, end) for start, end in pairwise(run_offsets(slice_ids).tolist())
    ]


def iter_text_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in bounded_slices(byte_sizes(batch["text"]), block_bytes):
            yield batch[row_slice]


def iter_group_blocks(
    batches: Batches, keys: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield blocks of whole groups with their offsets. Input must be sorted by integer ``keys``."""
    pending = None
    for block in iter_text_blocks(batches, block_bytes):
        rows = pa.Table.from_batches([block])
        rows = rows if pending is None else pa.concat_tables([pending, rows])
        offsets = run_offsets(*(rows[key].to_numpy() for key in keys))[:-1]
        if offsets[-1]:
            yield rows[: offsets[-1]], offsets
        pending = rows[offsets[-1] :]
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def row_key(*content_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns from ``doc_id`` and the columns that a result depends on."""
    null_flags = [isnull(name) for name in ("doc_id", *content_cols)]
    return [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("row_id"),
        xxhash64(*null_flags, *content_cols).alias("row_hash"),
    ]


def row_join_condition(results: DataFrame, *content_cols: str) -> list[Column]:
    """Build the condition for joining documents to ``results`` on their ``row_key``."""
    return [key == results[name] for key, name in zip(row_key(*content_cols), ROW_KEY)]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name
