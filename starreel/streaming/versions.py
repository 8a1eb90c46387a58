"""Streaming tables that track the latest version of each title, regardless of arrival order.

The state store holds the latest version per title, and only newer versions are emitted. As a
result, there is no lateness cutoff, redelivered records have no effect, and each batch writes only
the titles it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from starreel.functions.text import fold
from starreel.functions.titles import title_format
from starreel.operators.groups import last_per_key
from starreel.operators.joins import lookup
from starreel.operators.substrings import find_substring_matches
from starreel.plans.cleaning import (
    CONTENT_REQUIRED,
    broken_rule,
    drop_misplaced_durations,
    fill_missing,
)
from starreel.plans.credits import get_standalone_names
from starreel.plans.deliveries import (
    CORRECTABLE_COLUMNS,
    REJECTED_RECORDS,
    recency_order,
)
from starreel.plans.views import COUNTRY_TOTAL_COLUMNS, is_country
from starreel.schema import COUNTRIES, FEED, FILM, SERIES, Field, Table
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Snapshot, Store
from starreel.streaming.runner import stream_top_per_key, start_into_store
from starreel.warehouse import Warehouse

_VERSION_FIELDS = (Field("show_key"), FEED.field("exported_at"), FEED.field("feed_id"))

# The latest version of each title, plus any versions superseded since the last compaction.
TITLE_VERSIONS = Table(
    "title_versions",
    (*_VERSION_FIELDS, Field("show_id"), *map(Field, CORRECTABLE_COLUMNS)),
    key=FEED.key,
)
# Versions applied to the summary. Only the latest per title counts; compaction drops the rest.
COUNTED_VERSIONS = Table(
    "counted_versions",
    (*_VERSION_FIELDS, Field("type"), Field("country")),
    key=FEED.key,
)
LIVE_COUNTRY_SUMMARY = Table(
    "live_country_summary",
    (Field("pais"), *(Field(column, "bigint") for column in COUNTRY_TOTAL_COLUMNS)),
    key="pais",
)


def start_current_titles(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into the table read by :func:`current_titles`; quarantine invalid records.

    Each batch appends its newer versions. Periodic compaction removes the superseded ones.
    """
    is_valid = isnull("outcome")
    state_keys = {
        "show_key": when(is_valid, fold("show_id")),
        "refused_id": when(~is_valid, col(FEED.key)),
    }
    validated_df = drop_misplaced_durations(feed).withColumn(
        "outcome", broken_rule(CONTENT_REQUIRED)
    )
    updates_df = stream_top_per_key(
        validated_df.withColumns(state_keys), list(state_keys), recency_order()
    )

    def merge_batch(batch_df: DataFrame, draft: Draft) -> None:
        valid_df = fill_missing(batch_df.filter(is_valid)).withColumnRenamed(
            "type", "tipo"
        )
        draft.append(TITLE_VERSIONS, valid_df)
        draft.append(REJECTED_RECORDS, batch_df.filter(~is_valid))

    def compact(draft: Draft) -> None:
        draft.replace(TITLE_VERSIONS, current_titles(draft))
        draft.compact()

    return start_into_store(
        updates_df, store, TITLE_VERSIONS.name, merge_batch, every, compact
    )


def current_titles(snapshot: Snapshot) -> DataFrame:
    """Return the latest version of each title."""
    return _get_latest_versions(snapshot.read(TITLE_VERSIONS))


def start_country_summary(
    feed: DataFrame, store: Store, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain title, film and series counts for the countries in ``warehouse``.

    Updates are incremental: each batch adds its new versions and subtracts the superseded ones,
    which it finds in a single scan of a narrow table committed together with the summary.
    """
    countries_df = materialize(get_standalone_names(warehouse, COUNTRIES, is_country))
    cleaned_df = drop_misplaced_durations(feed).dropna(subset="show_id")
    versions_df = cleaned_df.withColumn("show_key", fold("show_id")).select(
        COUNTED_VERSIONS.columns
    )
    updates_df = stream_top_per_key(versions_df, ["show_key"], recency_order())

    def update_summary(batch_df: DataFrame, draft: Draft) -> None:
        changelog_df = _build_changelog(batch_df, draft.read(COUNTED_VERSIONS))
        summary_df = (
            draft.read(LIVE_COUNTRY_SUMMARY)
            .unionByName(_compute_summary_deltas(changelog_df, countries_df))
            .groupBy("pais")
            .agg(*(F.sum(column).alias(column) for column in COUNTRY_TOTAL_COLUMNS))
            .filter("total_titulos > 0")
        )
        draft.replace(LIVE_COUNTRY_SUMMARY, summary_df)
        draft.append(COUNTED_VERSIONS, batch_df)

    def compact(draft: Draft) -> None:
        draft.replace(
            COUNTED_VERSIONS, _get_latest_versions(draft.read(COUNTED_VERSIONS))
        )
        draft.compact()

    return start_into_store(
        updates_df, store, LIVE_COUNTRY_SUMMARY.name, update_summary, every, compact
    )


def _get_latest_versions(versions_df: DataFrame) -> DataFrame:
    return last_per_key(versions_df, ["show_key"], recency_order())


def _build_changelog(updates_df: DataFrame, counted_df: DataFrame) -> DataFrame:
    """Return new versions with ``sign`` 1 and the counted versions they supersede with -1."""
    # No salting needed: a title gains at most one row per batch between compactions.
    updated_keys_df = updates_df.select("show_key")
    previous_df = lookup(
        counted_df, updated_keys_df, "show_key", row_id="show_key", how="left_semi"
    )
    retractions_df = _get_latest_versions(previous_df).withColumn("sign", lit(-1))
    return updates_df.withColumn("sign", lit(1)).unionByName(retractions_df)


def _compute_summary_deltas(
    changelog_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    titles_column, films_column, series_column = COUNTRY_TOTAL_COLUMNS
    sign = col("sign")
    title_type = title_format("type")
    totals_df = changelog_df.groupBy(fold("country").alias("cell")).agg(
        F.sum(sign).alias(titles_column),
        F.sum(when(title_type == FILM, sign).otherwise(0)).alias(films_column),
        F.sum(when(title_type == SERIES, sign).otherwise(0)).alias(series_column),
    )
    deltas_df = materialize(totals_df)
    matches_df = find_substring_matches(
        deltas_df, "cell", "cell", countries_df, "name_key"
    )
    return matches_df.join(deltas_df, "cell").select(
        col("name").alias("pais"), *COUNTRY_TOTAL_COLUMNS
    )
