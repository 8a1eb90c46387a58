"""Propagate feed corrections for existing titles across the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from starreel.functions.text import fold
from starreel.operators.joins import lookup
from starreel.plans import deliveries, dimensions
from starreel.plans.cleaning import FACT_REQUIRED
from starreel.plans.duplicates import find_duplicate_fact_ids, with_title_key
from starreel.plans.integrity import audit_new_rows
from starreel.plans.views import NAME_COLUMNS, with_dimension_names
from starreel.schema import CONTENT, FACTS, FEED, OPTIONAL_DIMENSIONS, Table
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize, materialize_all
from starreel.sources.store import Draft, Snapshot, Store

# Content rows corrected by the last run, with the source feed ID and the fact values applied.
APPLIED_CORRECTIONS = Table(
    "applied_corrections", (*FACTS.fields[1:], FEED.field(FEED.key)), key=CONTENT.key
)

_FACT_VALUE_COLUMNS = (
    *(dimension.key for dimension in OPTIONAL_DIMENSIONS),
    "release_year",
)


def apply_corrections(store: Store, feed: DataFrame) -> None:
    """Update each existing title and all of its facts from its latest valid feed record.

    Invalid records are quarantined and unknown titles are ignored. Surrogate keys are preserved;
    a name or date with no dimension row sets the fact's foreign key to null. Facts are then
    deduplicated by listing. Only files with changed rows are rewritten, and reapplying the same
    feed changes no rows.
    """
    with store.transaction() as draft:
        reject_invalid = partial(deliveries.refuse_unfit, draft, feed, FACT_REQUIRED)
        run_concurrently(
            store.spark, [partial(_correct_star_schema, draft, feed), reject_invalid]
        )


def get_corrected_facts(snapshot: Snapshot) -> DataFrame:
    """Return every fact's stored values and the ``feed_id``, if any, applied in the last run."""
    warehouse = snapshot.warehouse()
    corrections_df = snapshot.read(APPLIED_CORRECTIONS).select(CONTENT.key, FEED.key)
    titles_df = warehouse[CONTENT].select(CONTENT.key, "title")
    titles_df = materialize(
        lookup(titles_df, corrections_df, CONTENT.key, row_id=CONTENT.key)
    )
    facts_df = materialize(
        lookup(warehouse[FACTS], titles_df, CONTENT.key, row_id=FACTS.key)
    )
    return with_dimension_names(facts_df, warehouse).select(
        FACTS.key, CONTENT.key, FEED.key, "release_year", "title", *NAME_COLUMNS
    )


def _correct_star_schema(draft: Draft, feed: DataFrame) -> None:
    content_df = draft.read(CONTENT)
    show_keys_df = content_df.select(
        CONTENT.key, fold(CONTENT.natural_key).alias("show_key")
    )
    latest_df = deliveries.get_latest_content(
        feed, FACT_REQUIRED, dimensions.FACT_SOURCE_COLUMNS
    )
    matched_df = materialize(
        latest_df.join(
            show_keys_df.select("show_key").distinct(), "show_key", "left_semi"
        )
    )

    max_ids = draft.warehouse().highest_ids(*OPTIONAL_DIMENSIONS)
    passthrough_cols = ["show_key", "release_year"]
    resolved_df = dimensions.extend_and_resolve(
        draft, matched_df, max_ids, FEED.key, passthrough_cols
    )
    resolved_df, updates_df = materialize_all(
        resolved_df, deliveries.get_content_updates(content_df, matched_df)
    )
    if not updates_df.isEmpty():
        draft.upsert(CONTENT, updates_df)
    corrections_df = lookup(
        show_keys_df, resolved_df, "show_key", row_id=CONTENT.key, how="inner"
    )
    _correct_facts(draft, draft.replace(APPLIED_CORRECTIONS, corrections_df))
    audit_new_rows(draft.warehouse(), max_ids)


def _correct_facts(draft: Draft, corrections_df: DataFrame) -> None:
    value_struct = struct(*_FACT_VALUE_COLUMNS)
    new_values_df = corrections_df.select(CONTENT.key, value_struct.alias("new"))
    facts_df = materialize(
        lookup(draft.read(FACTS), new_values_df, CONTENT.key, row_id=FACTS.key)
        .withColumn("new", coalesce("new", value_struct))
        .select(
            FACTS.key,
            CONTENT.key,
            "new.*",
            (col("new") != value_struct).alias("changed"),
        )
    )
    duplicates_df = materialize(
        find_duplicate_fact_ids(with_title_key(facts_df, draft.read(CONTENT)))
    )
    changed_df = lookup(
        facts_df.filter("changed"),
        duplicates_df,
        FACTS.key,
        row_id=FACTS.key,
        how="left_anti",
    )
    changed_df = materialize(changed_df)
    if not (
        stale_ids_df := duplicates_df.unionByName(changed_df.select(FACTS.key))
    ).isEmpty():
        draft.delete(FACTS, stale_ids_df)
        draft.append(FACTS, changed_df)
