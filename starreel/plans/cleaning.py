"""Clean and validate staged rows, and quarantine those that cannot be loaded.

The row-level rules apply to any DataFrame with the source columns: staging, the feed, or a stream.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, isnull, length, lit, when

from starreel.functions.text import (
    contains,
    fingerprint,
    fold,
    is_one_of,
    default_if_empty,
)
from starreel.functions.titles import MINUTE_UNIT
from starreel.operators.groups import find_duplicate_keys
from starreel.operators.joins import can_broadcast, lookup
from starreel.schema import QUARANTINE, STAGING, UNKNOWN, UNRATED, Table
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Store

ACCEPTED_STAGING = Table("catalog_accepted", STAGING.fields, key=STAGING.key)

DEFAULTS = {"rating": UNRATED, "director": UNKNOWN, "country": UNKNOWN}

# Required columns with no default. Content rows need the first three; facts also need the year.
CONTENT_REQUIRED = ("show_id", "type", "title")
FACT_REQUIRED = (*CONTENT_REQUIRED, "release_year")

# Overlong values in these columns are rejected, whereas lists are truncated to fit their dimension.
UNTRUNCATED_COLUMNS = ("show_id", "title", "rating", "duration")

ACCEPTED = "accepted"
CONFLICT = "conflict"
MISPLACED_DURATION = "misplaced_duration"
MISSING_VALUE = "missing_value"


def has_misplaced_duration() -> Column:
    """Return whether shifted fields put a duration such as ``74 min`` in the rating. Never null."""
    return coalesce(contains("rating", MINUTE_UNIT), lit(False))


def drop_misplaced_durations(df: DataFrame) -> DataFrame:
    return df.filter(~has_misplaced_duration())


def fill_missing(df: DataFrame) -> DataFrame:
    """Replace a null or empty rating, director or country with its default."""
    return df.withColumns(
        {name: default_if_empty(name, value) for name, value in DEFAULTS.items()}
    )


def clean(df: DataFrame) -> DataFrame:
    """Drop rows with shifted fields and fill defaults. Does not trim, change case or deduplicate."""
    return fill_missing(drop_misplaced_durations(df))


def broken_rule(required_cols: Sequence[str] = FACT_REQUIRED) -> Column:
    """Return the first row-level validation rule that a row fails, or null if it is valid."""
    null_checks = [isnull(name) for name in required_cols]
    length_checks = [
        length(name) > STAGING.field(name).width for name in UNTRUNCATED_COLUMNS
    ]
    return (
        when(has_misplaced_duration(), MISPLACED_DURATION)
        .when(reduce(operator.or_, null_checks), MISSING_VALUE)
        .when(~is_one_of("type", STAGING.field("type").allowed), "bad_type")
        .when(reduce(operator.or_, length_checks), "too_long")
    )


def content_version() -> Column:
    """Return a fingerprint of a title's normalized attributes, for change detection."""
    attributes = (
        "type",
        "title",
        default_if_empty("rating", UNRATED),
        "duration",
        "description",
    )
    return fingerprint(*map(fold, attributes))


def validate_staging(
    staging_df: DataFrame, required_cols: Sequence[str] = FACT_REQUIRED
) -> DataFrame:
    """Add ``outcome``, ``opens_title`` and ``repeat_of`` to every staged row.

    The outcome is the rule that the row fails, ``conflict`` if its content differs from the first
    valid row with the same show_id, or otherwise ``accepted``. ``opens_title`` flags that first
    row, and later valid rows reference its position in ``repeat_of``.

    Duplicates are detected on the ID alone, and content is compared only for those rows. Staging
    is not shuffled as long as the duplicates are few enough to broadcast.
    """
    keyed_df = staging_df.withColumn("outcome", broken_rule(required_cols)).withColumn(
        "_show", when(isnull("outcome"), fold("show_id"))
    )
    duplicate_keys_df = materialize(
        find_duplicate_keys(keyed_df, "_show", "src_ord", first="src_ord")
    )
    first_versions_df = lookup(
        staging_df, duplicate_keys_df, "src_ord", row_id="src_ord", how="inner"
    ).select(
        "_show",
        col("src_ord").alias("_first"),
        content_version().alias("_first_version"),
    )
    first_versions_df = materialize(first_versions_df)
    join_first_version = partial(
        lookup, table=first_versions_df, key="_show", row_id="src_ord"
    )
    if can_broadcast(first_versions_df) or not can_broadcast(
        ids_df := duplicate_keys_df.select("_show")
    ):
        joined_df = join_first_version(keyed_df)
    else:
        # The IDs are far smaller than their versions, so broadcast them to isolate the duplicates.
        non_duplicates_df = keyed_df.join(broadcast(ids_df), "_show", "left_anti")
        duplicates_df = keyed_df.join(broadcast(ids_df), "_show", "left_semi")
        joined_df = join_first_version(duplicates_df).unionByName(
            non_duplicates_df, allowMissingColumns=True
        )
    is_duplicate = coalesce(col("src_ord") > col("_first"), lit(False))
    conflict = when(
        is_duplicate, when(content_version() != col("_first_version"), CONFLICT)
    )
    return joined_df.select(
        *staging_df.columns,
        coalesce("outcome", conflict, lit(ACCEPTED)).alias("outcome"),
        (isnull("outcome") & ~is_duplicate).alias("opens_title"),
        when(is_duplicate, col("_first")).alias("repeat_of"),
    )


def filter_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(col("outcome") == ACCEPTED)


def quarantine(
    draft: Draft, validated_df: DataFrame, table: Table = QUARANTINE
) -> None:
    """Append rejected rows to a quarantine table, skipping those already present."""
    rejected_df = validated_df.filter(col("outcome") != ACCEPTED).select(table.columns)
    existing_df = draft.read(table)
    if draft.locations(table.name):
        # Another import may reuse a position, so rows with a matching key are compared in full.
        rejected_df = materialize(rejected_df)
        keys_df = rejected_df.select(table.key).distinct()
        existing_df = lookup(
            existing_df, keys_df, table.key, row_id=table.key, how="left_semi"
        )
    draft.append(table, rejected_df.subtract(existing_df))


def split_staging(store: Store, staging_df: DataFrame) -> None:
    """Overwrite the accepted and quarantine tables, writing each staged row to exactly one."""
    with store.transaction() as draft:
        validated_df = validate_staging(staging_df)
        draft.clear(QUARANTINE)
        write_accepted = partial(
            draft.replace, ACCEPTED_STAGING, filter_accepted_rows(validated_df)
        )
        run_concurrently(
            store.spark, [write_accepted, partial(quarantine, draft, validated_df)]
        )
