"""Streaming volume and data quality metrics for the feed, aggregated by export day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from starreel.plans.cleaning import has_misplaced_duration
from starreel.plans.deliveries import deduplicate_records
from starreel.schema import Field, Table
from starreel.sources.store import Draft, Store
from starreel.streaming.runner import start_into_store

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"

QUALITY_METRICS = (
    "records",
    "late",
    "untimed",
    "misplaced_duration",
    "no_director",
    "no_country",
)
DAILY_QUALITY = Table(
    "daily_quality",
    (
        Field("export_day", "date"),
        *(Field(metric, "bigint") for metric in QUALITY_METRICS),
    ),
    key="export_day",
)


def _metric_conditions() -> dict[str, Column]:
    return {
        "records": lit(True),
        "late": col("received_at") > col("exported_at") + expr(LATENESS_THRESHOLD),
        "untimed": isnull("exported_at"),
        "misplaced_duration": has_misplaced_duration(),
        "no_director": coalesce("director", lit("")) == "",
        "no_country": coalesce("country", lit("")) == "",
    }


def start_daily_quality(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that incrementally updates the daily quality metrics.

    Each record is counted once under its export day, however late it arrives, or under its arrival
    day if it has no export time. Records are deduplicated by feed id using streaming state, and
    each micro-batch adds the counts for its new records to the stored daily totals.
    """
    export_day = to_date(coalesce("exported_at", "received_at")).alias("export_day")
    flags = [
        when(condition, 1).otherwise(0).alias(name)
        for name, condition in _metric_conditions().items()
    ]
    deduplicated_df = deduplicate_records(
        feed.select("feed_id", export_day, *flags)
    ).drop("feed_id")

    def update_metrics(batch_df: DataFrame, draft: Draft) -> None:
        by_day = draft.read(DAILY_QUALITY).unionByName(batch_df).groupBy("export_day")
        draft.replace(
            DAILY_QUALITY,
            by_day.agg(*(F.sum(name).alias(name) for name in QUALITY_METRICS)),
        )

    return start_into_store(
        deduplicated_df, store, DAILY_QUALITY.name, update_metrics, every
    )
