"""Batch jobs for the incremental delivery feed: publishing, merging and history tracking."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from starreel.functions.text import fold
from starreel.operators.groups import last_per_key, union_all
from starreel.operators.joins import lookup
from starreel.operators.periods import build_validity_periods
from starreel.plans.cleaning import (
    CONFLICT,
    CONTENT_REQUIRED,
    MISPLACED_DURATION,
    broken_rule,
    clean,
    content_version,
    drop_misplaced_durations,
    fill_missing,
    quarantine,
)
from starreel.plans.dimensions import build_content_rows, filter_unseen_titles
from starreel.schema import CONTENT, FEED, SOURCE_COLUMNS, Field, Table
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Snapshot, Store

# The validation result of each processed delivery.
DELIVERY_LOG = Table(
    "delivery_log",
    (
        Field("delivery_id", "bigint"),
        Field("staged_rows", "bigint"),
        Field("dropped_rows", "bigint"),
        Field("bad_rows", "bigint"),
        Field("conflicting_ids", "bigint"),
        Field("published", "boolean"),
    ),
    key="delivery_id",
)
PUBLISHED_RECORDS = Table("published_records", FEED.fields, key=FEED.key)

# Rejected feed records in their raw form, each with the validation rule it failed, if any.
REJECTED_RECORDS = Table(
    "refused_records", (*FEED.fields, Field("outcome")), key=FEED.key
)

# Records dropped from published deliveries during cleaning.
DROPPED_RECORDS = Table("dropped_records", (FEED.field(FEED.key),), key=FEED.key)

# The outcome of a record that arrives after its delivery has been processed.
TOO_LATE = "too_late"

# The content rows that the last merge inserted or updated.
CONTENT_CHANGES = Table(
    "content_changes", (*CONTENT.fields, Field("action")), key=CONTENT.key
)

# The columns of the content dimension that a correction overwrites.
CORRECTABLE_COLUMNS = ("tipo", "title", "rating", "duration", "description")


def deduplicate_records(feed: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by feed key."""
    return feed.dropDuplicates([FEED.key])


def feed_to_staging(feed: DataFrame) -> DataFrame:
    """Convert the feed to staging rows, with ``src_ord`` giving the order of first arrival."""
    return deduplicate_records(feed).select(
        col(FEED.key).alias("src_ord"), *SOURCE_COLUMNS
    )


def recency_order() -> Column:
    """Return the sort key for a title's versions: export time (nulls first), then arrival order."""
    return struct("exported_at", "feed_id")


def get_latest_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per ``show_key``, with ``exported_at``, ``feed_id`` and ``columns``."""
    keyed = records.select(
        fold("show_id").alias("show_key"), "exported_at", "feed_id", *columns
    )
    return last_per_key(keyed, ["show_key"], recency_order())


def get_latest_content(
    feed: DataFrame,
    required: Sequence[str] = CONTENT_REQUIRED,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid version of each title, including ``extra_columns``."""
    valid_records = fill_missing(feed.filter(isnull(broken_rule(required))))
    return get_latest_versions(
        valid_records.withColumnRenamed("type", "tipo"),
        "show_id",
        *CORRECTABLE_COLUMNS,
        *extra_columns,
    )


def refuse_unfit(
    draft: Draft, feed: DataFrame, required: Sequence[str] = CONTENT_REQUIRED
) -> None:
    """Quarantine the records that fail validation in :func:`get_latest_content`."""
    validated = drop_misplaced_durations(feed).withColumn(
        "outcome", broken_rule(required)
    )
    quarantine(draft, validated, REJECTED_RECORDS)


def get_content_updates(content: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the content rows that differ from their ``latest`` version, with the new values."""
    keyed = content.withColumn("show_key", fold(CONTENT.natural_key))
    corrections = latest.select("show_key", struct(*CORRECTABLE_COLUMNS).alias("new"))
    return (
        lookup(
            keyed, corrections, "show_key", row_id=CONTENT.key, how="inner", wide=True
        )
        .filter(col("new") != struct(*CORRECTABLE_COLUMNS))
        .select(CONTENT.key, CONTENT.natural_key, "new.*")
    )


def publish_deliveries(store: Store, feed: DataFrame) -> None:
    """Publish each new delivery atomically, or reject all of it if any row fails validation.

    Deliveries are processed in one batch but validated independently. A logged delivery is not
    revalidated: its late-arriving records are rejected as ``too_late``. Rows with a misplaced
    duration are dropped without failing their delivery.
    """
    with store.transaction() as draft:
        processed_ids = draft.read(DELIVERY_LOG).select("delivery_id")
        if draft.locations(DELIVERY_LOG.name):
            late_candidates = lookup(
                feed, processed_ids, "delivery_id", row_id=FEED.key, how="left_semi"
            )
            _reject_late_records(draft, late_candidates)
        unprocessed = lookup(
            feed, processed_ids, "delivery_id", row_id=FEED.key, how="left_anti"
        )
        records = materialize(_validate_records(deduplicate_records(unprocessed)))
        conflicts = materialize(_find_conflicting_titles(records))
        log_entries = draft.append(
            DELIVERY_LOG, _evaluate_deliveries(records, conflicts)
        )

        def get_delivery_records(deliveries: DataFrame) -> DataFrame:
            delivery_ids = deliveries.select("delivery_id")
            return lookup(
                records, delivery_ids, "delivery_id", row_id=FEED.key, how="left_semi"
            )

        published = get_delivery_records(log_entries.filter("published"))
        conflict_flags = conflicts.select(
            "delivered_title", lit(CONFLICT).alias("conflict")
        )
        rejected = get_delivery_records(log_entries.filter("NOT published"))
        rejected = lookup(rejected, conflict_flags, "delivered_title", row_id=FEED.key)
        rejected = rejected.withColumn("outcome", coalesce("outcome", "conflict"))
        run_concurrently(
            store.spark,
            [
                partial(draft.append, PUBLISHED_RECORDS, clean(published)),
                partial(draft.append, DROPPED_RECORDS, published.filter(_is_dropped())),
                partial(draft.append, REJECTED_RECORDS, rejected),
            ],
        )


def build_delivery_report(snapshot: Snapshot) -> DataFrame:
    """Return the delivery log with each delivery's published row count as ``visible_rows``."""
    published_counts = snapshot.read(PUBLISHED_RECORDS).groupBy("delivery_id").count()
    return (
        snapshot.read(DELIVERY_LOG)
        .join(published_counts, "delivery_id", "left")
        .select(*DELIVERY_LOG.columns, coalesce("count", lit(0)).alias("visible_rows"))
    )


def _reject_late_records(draft: Draft, records: DataFrame) -> None:
    outcome_tables = (PUBLISHED_RECORDS, DROPPED_RECORDS, REJECTED_RECORDS)
    processed_ids = union_all(
        draft.read(table).select(FEED.key) for table in outcome_tables
    )
    late_records = lookup(
        records, processed_ids, FEED.key, row_id=FEED.key, how="left_anti"
    )
    draft.append(
        REJECTED_RECORDS,
        deduplicate_records(late_records).withColumn("outcome", lit(TOO_LATE)),
    )


def _validate_records(records: DataFrame) -> DataFrame:
    delivered_title = concat(
        col("delivery_id").cast("string"), lit(" "), fold("show_id")
    )
    return records.withColumns(
        {"outcome": broken_rule(), "delivered_title": delivered_title}
    )


def _is_dropped() -> Column:
    return col("outcome").eqNullSafe(MISPLACED_DURATION)


def _find_conflicting_titles(records: DataFrame) -> DataFrame:
    return (
        records.filter(~_is_dropped() & isnotnull("delivered_title"))
        .withColumn("version", content_version())
        .groupBy("delivery_id", "delivered_title")
        .agg((F.min("version") != F.max("version")).alias("conflicts"))
        .filter("conflicts")
    )


def _evaluate_deliveries(records: DataFrame, conflicts: DataFrame) -> DataFrame:
    counts = records.groupBy("delivery_id").agg(
        count("*").alias("staged_rows"),
        count_if(_is_dropped()).alias("dropped_rows"),
        count_if(isnotnull("outcome") & ~_is_dropped()).alias("bad_rows"),
    )
    return (
        counts.join(conflicts.groupBy("delivery_id").count(), "delivery_id", "left")
        .withColumn("conflicting_ids", coalesce("count", lit(0)))
        .withColumn("published", col("bad_rows") + col("conflicting_ids") == 0)
    )


def merge_content(store: Store, feed: DataFrame) -> None:
    """Upsert the latest delivered version of each title into the content dimension (SCD Type 1).

    Surrogate keys are preserved, so the fact table needs no update. Only files containing an
    updated row are rewritten, and merging the same feed again leaves the dimension unchanged.
    """
    with store.transaction() as draft:
        jobs = [
            partial(job, draft, feed) for job in (_upsert_latest_content, refuse_unfit)
        ]
        run_concurrently(store.spark, jobs)


def get_merged_content(snapshot: Snapshot) -> DataFrame:
    """Return the content dimension with the ``action`` that the last merge applied to each row."""
    actions = snapshot.read(CONTENT_CHANGES).select(CONTENT.key, "action")
    merged = lookup(snapshot.read(CONTENT), actions, CONTENT.key, row_id=CONTENT.key)
    return merged.fillna({"action": "unchanged"})


def _upsert_latest_content(draft: Draft, feed: DataFrame) -> None:
    content = draft.read(CONTENT)
    latest = materialize(get_latest_content(feed))
    updates = get_content_updates(content, latest).withColumn("action", lit("updated"))

    max_id = draft.warehouse().highest_ids(CONTENT)[CONTENT]
    inserts = build_content_rows(
        filter_unseen_titles(latest, content, FEED.key), max_id, FEED.key
    )
    draft.replace(CONTENT_CHANGES, updates)
    draft.append(CONTENT_CHANGES, inserts.withColumn("action", lit("inserted")))
    draft.upsert(CONTENT, draft.read(CONTENT_CHANGES))


def build_rating_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each title's age rating, based on export time.

    If several records for a title have the same export time, the last to arrive is used.
    """
    timestamped = clean(feed).dropna(subset=["show_id", "exported_at"])
    records = timestamped.select(
        fold("show_id").alias("show_key"), "exported_at", "feed_id", "show_id", "rating"
    )
    versions = last_per_key(records, ["show_key", "exported_at"], "feed_id")
    periods = build_validity_periods(
        versions, "show_key", "exported_at", fold("rating")
    )
    return periods.select(
        "feed_id", "show_id", "rating", "version", "valid_from", "valid_to"
    )
