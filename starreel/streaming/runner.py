"""Read the feed as a stream and write micro-batches to a store with exactly-once semantics.

Every job in this package returns its started query. Without ``every``, the query processes the
available data and stops; with a trigger interval such as ``"1 minute"``, it keeps running.
Restarting a job on the same store resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    percentile_approx,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starreel.schema import FEED
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Store

BatchJob = Callable[[DataFrame, Draft], None]

# Each batch adds files that every later batch has to open, so compact them periodically.
BATCHES_PER_COMPACTION = 25


def read_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed records from the Parquet files that arrive in ``input_dir``.

    Set ``files_per_batch`` to process a backlog incrementally, oldest files first. Jobs that depend
    on arrival order then require the files to have been written in ``feed_id`` order.
    """
    reader = spark.readStream.schema(FEED.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def stream_top_per_key(
    stream_df: DataFrame, keys: Sequence[str], rank: Column, first_only: bool = False
) -> DataFrame:
    """Emit rows that outrank all earlier rows with the same key, at most one per key and batch.

    With ``first_only``, the top row from the first batch containing a key is never replaced.

    The state store holds the top row per key, so a batch's cost depends only on its own keys.
    Partial aggregation reduces hot keys before the shuffle. Redelivered rows have no effect.
    """
    # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
    arrival_priority = -unix_micros(current_timestamp())
    candidates_df = stream_df.select(
        *keys,
        rank.alias("rank"),
        arrival_priority.alias("seniority"),
        struct("*").alias("row"),
    )
    order_columns = ("seniority", "rank") if first_only else ("rank", "seniority")
    top_df = candidates_df.groupBy(*keys).agg(
        F.max(struct(*order_columns, "row")).alias("leader")
    )
    return top_df.filter(col("leader.seniority") == arrival_priority).select(
        "leader.row.*"
    )


def start_into_store(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    batch_job: BatchJob,
    every: str | None,
    compact: Callable[[Draft], None] = Draft.compact,
) -> StreamingQuery:
    """Run ``batch_job`` in one store transaction per micro-batch, calling ``compact`` periodically.

    The batch id is committed with the data. If the query stops between that commit and its own
    checkpoint, Spark replays the batch and the duplicate write is skipped. Each batch is
    materialized first, so streaming state is updated once however often the job reads it.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.snapshot().has_batch(stream_name, batch_id):
            # Stateful operators only save their state if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as draft:
            batch_job(materialize(batch_df), draft)
            draft.mark_batch(stream_name, batch_id)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                compact(draft)

    writer = build_stream_writer(
        stream_df, f"{store.location}/streams/{stream_name}", every
    )
    return writer.outputMode("update").foreachBatch(write_batch).start()


def split_into_batches(
    df: DataFrame, order_column: Column, num_batches: int
) -> list[DataFrame]:
    """Split stored rows into roughly equal batches by ``order_column`` range to simulate a stream.

    Every row is in exactly one batch.
    """
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    boundaries = (
        df.agg(percentile_approx(order_column, percentiles, 100)).first()[0] or []
    )[:-1]
    batches, remaining_df = [], df
    for boundary in boundaries:
        batches.append(remaining_df.filter(order_column <= boundary))
        remaining_df = df.filter(order_column > boundary)
    return [*batches, remaining_df]
