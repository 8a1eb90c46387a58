"""Streaming jobs that run the load steps continuously on the feed.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the state these jobs need.
They use Spark's keyed state, and a micro-batch never reads the output of earlier ones. Dimension
key tables are built and sorted once at startup, so a small batch scans only the data it needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, isnull
from pyspark.sql.streaming import StreamingQuery

from starreel.plans import dimensions
from starreel.plans.backlog import PENDING_RECORDS
from starreel.plans.cleaning import clean, drop_misplaced_durations, fill_missing
from starreel.plans.deliveries import deduplicate_records
from starreel.plans.duplicates import staged_listing_key
from starreel.schema import CONTENT, DIRECTORS, FACTS, FEED, Field, Table
from starreel.sources.scratch import materialize_all
from starreel.sources.store import Draft, Store
from starreel.streaming.runner import stream_top_per_key, start_into_store
from starreel.warehouse import Warehouse

# Maximum number of distinct keys in a batch to push down as a filter on the key table scan.
MAX_PUSHDOWN_KEYS = 200

_LISTED_COLUMNS = ("feed_id", "show_id", "title", "director", "release_year")
FIRST_LISTINGS = Table(
    "first_listings",
    (*map(FEED.field, _LISTED_COLUMNS), Field("listing")),
    key="listing",
)

RESOLVED_RECORDS = Table(
    "resolved_records",
    (FEED.field("feed_id"), *FACTS.fields[1:], Field("pending", "boolean")),
    key=FEED.key,
)


def with_first_feed_id(dimension: Table) -> Table:
    """Add the source record's ID to a dimension schema (null for rows not added by a stream)."""
    fields = (*dimension.fields, Field("first_feed_id", "bigint"))
    return Table(dimension.name, fields, dimension.key, dimension.natural_key)


def start_first_listings(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append only the first record for each combination of title, director and release year."""
    valid_df = clean(feed).dropna(subset=["title", "release_year"])
    records = valid_df.select(*_LISTED_COLUMNS, staged_listing_key().alias("listing"))

    def append_batch(batch: DataFrame, draft: Draft) -> None:
        draft.append(FIRST_LISTINGS, batch)

    first_listings = _deduplicate_stream(records, "listing", "feed_id")
    return start_into_store(
        first_listings, store, FIRST_LISTINGS.name, append_batch, every
    )


def start_dimension_load(
    feed: DataFrame,
    store: Store,
    dimension: Table = DIRECTORS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally load a list or date dimension. Assigned surrogate keys never change."""
    key_expr = dimensions.match_key(
        dimension, dimensions.extract_natural_key(dimension)
    )
    source_col, key_col = dimensions.SOURCE_COLUMN[dimension], dimensions.match_column(
        dimension
    )
    records = clean(feed).select(col("feed_id").alias("src_ord"), source_col, key_expr)
    warehouse = store.warehouse()
    key_tables = _sort_key_tables(
        {dimension: dimensions.build_key_table(dimension, warehouse[dimension])}
    )
    max_id = warehouse.highest_ids(dimension)[dimension]

    def append_new_rows(batch: DataFrame, draft: Draft) -> None:
        nonlocal max_id
        existing_keys = _prune_key_table(
            batch, col(key_col), dimension, key_tables[dimension]
        )
        new_rows = dimensions.build_new_dimension_rows(
            dimension, batch, existing_keys, max_id
        )
        rows_with_lineage = new_rows.withColumnRenamed("src_ord", "first_feed_id")
        max_id += draft.append(with_first_feed_id(dimension), rows_with_lineage).count()

    new_values = _deduplicate_stream(records, key_col, "src_ord")
    return start_into_store(new_values, store, dimension.name, append_new_rows, every)


def start_fact_lookup(
    feed: DataFrame, store: Store, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Look up dimension keys in ``warehouse`` and store records with unknown titles as pending."""
    key_tables = _sort_key_tables(dimensions.build_key_tables(warehouse))

    def resolve_batch(batch: DataFrame, draft: Draft) -> None:
        cleaned = fill_missing(batch)
        batch_key_tables = key_tables | {
            dim: _prune_key_table(
                cleaned, dimensions.wanted_key(dim), dim, key_tables[dim]
            )
            for dim in (CONTENT, DIRECTORS)
        }
        facts = dimensions.resolve_keys(
            cleaned, batch_key_tables, FEED.key, ["release_year"]
        )
        facts = draft.append(
            RESOLVED_RECORDS, facts.withColumn("pending", isnull(CONTENT.key))
        )
        pending_ids = facts.filter("pending").select(FEED.key)
        draft.append(PENDING_RECORDS, batch.join(pending_ids, FEED.key, "left_semi"))

    records = deduplicate_records(drop_misplaced_durations(feed))
    return start_into_store(records, store, RESOLVED_RECORDS.name, resolve_batch, every)


def _deduplicate_stream(records: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the lowest ``order_col`` from the first batch containing each key."""
    return stream_top_per_key(records, [key], bitwise_not(order_col), first_only=True)


def _sort_key_tables(key_tables: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
    sorted_dfs = (
        df.orderBy(dimensions.match_column(table)) for table, df in key_tables.items()
    )
    return dict(zip(key_tables, materialize_all(*sorted_dfs)))


def _prune_key_table(
    batch: DataFrame, lookup_key: Column, dimension: Table, key_table: DataFrame
) -> DataFrame:
    """Filter a sorted key table to the batch's keys, unless there are too many to push down."""
    values = [
        value
        for (value,) in batch.select(lookup_key).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(values) > MAX_PUSHDOWN_KEYS:
        return key_table
    return key_table.filter(col(dimensions.match_column(dimension)).isin(values))
