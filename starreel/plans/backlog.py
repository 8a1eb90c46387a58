"""Backlog of early-arriving feed records, retried as facts once their title is loaded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, min_by, when

from starreel.functions.text import fold
from starreel.operators.groups import union_all
from starreel.operators.joins import lookup
from starreel.operators.numbering import number_rows
from starreel.plans import dimensions
from starreel.plans.cleaning import (
    MISSING_VALUE,
    drop_misplaced_durations,
    fill_missing,
)
from starreel.plans.deliveries import deduplicate_records
from starreel.plans.duplicates import find_duplicate_fact_ids, with_title_key
from starreel.plans.integrity import audit_new_rows
from starreel.plans.views import NAME_COLUMNS, with_dimension_names
from starreel.schema import CONTENT, FACTS, FEED, OPTIONAL_DIMENSIONS, Field, Table
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Snapshot, Store

# Raw feed records whose title is not in the warehouse yet.
PENDING_RECORDS = Table("pending_records", FEED.fields, key=FEED.key)

# The outcome of each record removed from the backlog. Only loaded records have a fact ID.
PROCESSED_RECORDS = Table(
    "settled_records",
    (FEED.field(FEED.key), Field("outcome"), Field(FACTS.key, "bigint")),
    key=FEED.key,
)

# Raw feed records that matched a title but cannot be loaded, with the rejection reason.
REJECTED_RETRIES = Table(
    "rejected_retries", (*FEED.fields, Field("outcome")), key=FEED.key
)

PENDING = "pending"
REJECTED = "rejected"
DUPLICATE = "duplicate"
LOADED = "loaded"


def find_unmatched_records(feed: DataFrame, content: DataFrame) -> DataFrame:
    """Return records that pass cleaning but whose show_id is null or has no content row."""
    return dimensions.filter_unseen_titles(
        drop_misplaced_durations(feed), content, FEED.key
    )


def add_to_backlog(store: Store, records: DataFrame) -> None:
    """Deduplicate and queue records for retry, skipping those already pending or processed."""
    with store.transaction() as draft:
        tables = (PENDING_RECORDS, PROCESSED_RECORDS)
        existing_ids_df = union_all(
            draft.read(table).select(FEED.key) for table in tables
        )
        draft.append(
            PENDING_RECORDS,
            _join_on_feed_id(
                deduplicate_records(records), existing_ids_df, "left_anti"
            ),
        )


def retry_backlog(store: Store) -> None:
    """Process every pending record whose title has since been loaded.

    Records without a release year are rejected. The rest extend the four optional dimensions and
    are loaded as facts in ``feed_id`` order, unless a fact with a lower ID has the same listing.
    Existing facts are not modified. Facts, dimensions and the backlog are updated atomically, so
    the retry is idempotent.
    """
    with store.transaction() as draft:
        backlog_df = draft.read(PENDING_RECORDS)
        matched_df = materialize(_join_content(backlog_df, draft.read(CONTENT)))
        if matched_df.isEmpty():
            return
        missing_year_df = matched_df.filter("release_year IS NULL").select(FEED.key)
        rejected_df = _join_on_feed_id(backlog_df, missing_year_df, "left_semi")
        pending_df = _join_on_feed_id(
            backlog_df, matched_df.select(FEED.key), "left_anti"
        )
        outcomes_df, *_ = run_concurrently(
            store.spark,
            [
                partial(_add_facts, draft, matched_df.dropna(subset="release_year")),
                partial(
                    draft.append,
                    REJECTED_RETRIES,
                    _with_outcome(rejected_df, MISSING_VALUE),
                ),
                partial(draft.replace, PENDING_RECORDS, pending_df),
            ],
        )
        outcomes_df = outcomes_df.unionByName(
            _with_outcome(missing_year_df, REJECTED), allowMissingColumns=True
        )
        draft.append(PROCESSED_RECORDS, outcomes_df)


def build_backlog_report(snapshot: Snapshot) -> DataFrame:
    """Return every pending or processed record with its ``outcome`` and fact values, if any."""
    warehouse = snapshot.warehouse()
    processed_df = snapshot.read(PROCESSED_RECORDS)
    loaded_df = processed_df.filter(isnotnull(FACTS.key))
    loaded_df = materialize(
        lookup(loaded_df, warehouse[FACTS], FACTS.key, row_id=FACTS.key)
    )
    pending_df = _with_outcome(snapshot.read(PENDING_RECORDS).select(FEED.key), PENDING)
    return (
        with_dimension_names(loaded_df, warehouse)
        .select(*PROCESSED_RECORDS.columns, CONTENT.key, "release_year", *NAME_COLUMNS)
        .unionByName(processed_df.filter(isnull(FACTS.key)), allowMissingColumns=True)
        .unionByName(pending_df, allowMissingColumns=True)
    )


def _join_on_feed_id(records: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return lookup(records, ids, FEED.key, row_id=FEED.key, how=how)


def _with_outcome(records: DataFrame, outcome: str) -> DataFrame:
    return records.withColumn("outcome", lit(outcome))


def _join_content(backlog_df: DataFrame, content: DataFrame) -> DataFrame:
    """Return the fact source columns, content ID and title key of records with a content row."""
    titles_df = content.groupBy(dimensions.match_key(CONTENT, CONTENT.natural_key)).agg(
        F.min(CONTENT.key).alias(CONTENT.key),
        min_by(fold("title"), CONTENT.key).alias("title_key"),
    )
    cleaned_df = fill_missing(backlog_df)
    records = dimensions.resolve_keys(
        cleaned_df, {CONTENT: titles_df}, FEED.key, dimensions.FACT_SOURCE_COLUMNS
    )
    return records.dropna(subset=CONTENT.key)


def _add_facts(draft: Draft, records: DataFrame) -> DataFrame:
    """Append facts for records matched to a title and return their ``PROCESSED_RECORDS`` rows."""
    max_ids = draft.warehouse().highest_ids(*OPTIONAL_DIMENSIONS, FACTS)
    passthrough_cols = [CONTENT.key, "title_key", "release_year"]
    resolved_df = dimensions.extend_and_resolve(
        draft, records, max_ids, FEED.key, passthrough_cols
    )
    facts_df = materialize(
        number_rows(resolved_df, FEED.key, FACTS.key, max_ids[FACTS], positions=records)
    )

    existing_df = with_title_key(draft.read(FACTS), draft.read(CONTENT))
    duplicates_df = find_duplicate_fact_ids(
        existing_df.unionByName(facts_df.drop(FEED.key))
    )
    duplicates_df = materialize(
        _with_outcome(duplicates_df.filter(col(FACTS.key) > max_ids[FACTS]), DUPLICATE)
    )
    outcomes_df = lookup(facts_df, duplicates_df, FACTS.key, row_id=FACTS.key).fillna(
        {"outcome": LOADED}
    )
    is_loaded = col("outcome") == LOADED
    draft.append(FACTS, outcomes_df.filter(is_loaded))
    audit_new_rows(draft.warehouse(), max_ids)
    return outcomes_df.select(
        FEED.key, "outcome", when(is_loaded, col(FACTS.key)).alias(FACTS.key)
    )
