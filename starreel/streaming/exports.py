"""Streaming ingestion of CSV exports into a staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starreel.plans.cleaning import clean
from starreel.schema import SOURCE_FIELDS, Field, Table
from starreel.sources.csv_exports import stream_exports
from starreel.streaming.runner import build_stream_writer

STREAMED_STAGING = Table("streamed_staging", (Field("file_name"), *SOURCE_FIELDS))


def start_export_staging(
    spark: SparkSession,
    exports_dir: str,
    location: str,
    every: str | None = None,
    whole_files: bool = False,
) -> StreamingQuery:
    """Append the cleaned records of each new export to a staging table at ``location``.

    Spark's file sink logs the files that it commits, so each record is staged exactly once.
    """
    records = clean(stream_exports(spark, exports_dir, whole_files))
    writer = build_stream_writer(
        records, f"{location}/streams/{STREAMED_STAGING.name}", every
    )
    return writer.format("parquet").start(f"{location}/{STREAMED_STAGING.name}")


def read_streamed_staging(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(STREAMED_STAGING.ddl).parquet(
        f"{location}/{STREAMED_STAGING.name}"
    )
