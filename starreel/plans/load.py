"""Load staged rows into the star schema.

A load validates and cleans its rows, appends to the five dimensions concurrently, resolves each row
to a fact, deduplicates listings, and audits the new rows before publishing all tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from starreel.operators.joins import lookup
from starreel.operators.numbering import number_rows, build_rank_index
from starreel.plans import dimensions
from starreel.plans.cleaning import (
    ACCEPTED,
    filter_accepted_rows,
    fill_missing,
    quarantine,
    validate_staging,
)
from starreel.plans.duplicates import (
    first_listings,
    find_duplicate_fact_ids,
    title_key,
    with_title_key,
)
from starreel.plans.integrity import audit_new_rows
from starreel.plans.staging import import_exports
from starreel.plans.views import define_views
from starreel.schema import (
    CONTENT,
    FACTS,
    OPTIONAL_DIMENSIONS,
    QUARANTINE,
    STAGING,
    STAR,
    Field,
    Table,
)
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Store
from starreel.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Rows accepted by the last load, as facts, before deduplication. This table maps each new fact to
# its staged row and shows which rows were dropped as duplicates.
LOADED_ROWS = Table(
    "loaded_rows",
    (*FACTS.fields, Field("src_ord", "bigint"), Field("show_id"), Field("title_key")),
    key=FACTS.key,
)

# Called with "screening", "dimensions", "facts" and "audit" as each step ends.
StepListener = Callable[[str], None]


class EmptyImportError(RuntimeError):
    """Raised when exports that produce no facts would overwrite a non-empty fact table."""


def _log_step(step: str) -> None:
    logger.info("Load step done: %s", step)


def create_tables(store: Store) -> None:
    """Create empty staging and star schema tables if they do not already exist."""
    with store.transaction() as draft:
        for table in (STAGING, *STAR):
            draft.create(table)


def full_load(
    store: Store, staging: DataFrame, on_step: StepListener = _log_step
) -> None:
    """Rebuild the warehouse from ``staging``. Readers see the previous version until commit."""
    with store.transaction() as draft:
        _rebuild(draft, staging, on_step)


def rebuild_from_import(draft: Draft) -> None:
    """Rebuild the star schema from the draft's staging; raise if that empties the fact table."""
    previous_facts = draft.read(FACTS)
    _rebuild(draft, draft.read(STAGING), _log_step)
    if draft.read(FACTS).isEmpty() and not previous_facts.isEmpty():
        raise EmptyImportError(
            "The exports give no fact; the star schema is left as it was."
        )


def incremental_load(
    store: Store, staging: DataFrame, on_step: StepListener = _log_step
) -> None:
    """Load titles that are not yet in the warehouse, preserving existing keys.

    Rows with an existing show_id are skipped, so the load is idempotent. To update existing
    titles, use :func:`starreel.plans.deliveries.merge_content`.
    """
    with store.transaction() as draft:
        new_titles = dimensions.filter_unseen_titles(staging, draft.read(CONTENT))
        _load(draft, materialize(new_titles), on_step)


def load_exports(
    spark: SparkSession, exports_dir: str, warehouse_dir: str, whole_files: bool = False
) -> Warehouse:
    """Load a directory of CSV exports, publish the warehouse and define both views.

    Exports that produce no facts never overwrite a star schema that contains facts.
    """
    store = Store(spark, warehouse_dir)
    create_tables(store)
    import_exports(store, exports_dir, whole_files)
    with store.transaction() as draft:
        rebuild_from_import(draft)
    warehouse = store.warehouse()
    define_views(warehouse)
    return warehouse


def insert_rows(
    store: Store, table: Table, rows: DataFrame, position: str
) -> DataFrame:
    """Append prepared rows to a star schema table, assigning surrogate keys in ``position`` order.

    Rows are not cleaned or filtered: any constraint violation aborts the whole insert. Returns the
    rows as stored.
    """
    with store.transaction() as draft:
        after = draft.warehouse().highest_ids(table)
        inserted = draft.append(
            table, number_rows(rows, position, table.key, after[table])
        )
        audit_new_rows(draft.warehouse(), after)
    return inserted


def _rebuild(draft: Draft, staging: DataFrame, on_step: StepListener) -> None:
    for table in (*STAR, QUARANTINE):
        draft.clear(table)
    _load(draft, staging, on_step)


def _load(draft: Draft, staging: DataFrame, on_step: StepListener) -> None:
    after = draft.warehouse().highest_ids(*STAR)
    validated = validate_staging(staging)
    # Descriptions dominate row size, so accepted ones go directly from staging to the content table.
    rejected_description = when(col("outcome") != ACCEPTED, col("description"))
    materialized = materialize(
        validated.withColumn("description", rejected_description)
    )
    accepted = fill_missing(filter_accepted_rows(materialized))
    on_step("screening")

    add_titles = partial(_add_titles, draft, validated, accepted, after[CONTENT])
    writes = [add_titles, partial(quarantine, draft, materialized)]
    writes += [
        partial(
            dimensions.extend_dimension, draft, dimension, accepted, after[dimension]
        )
        for dimension in OPTIONAL_DIMENSIONS
    ]
    title_ranks, *_ = run_concurrently(draft.spark, writes)
    on_step("dimensions")

    _add_facts(draft, accepted, after, title_ranks)
    on_step("facts")

    audit_new_rows(draft.warehouse(), after)
    on_step("audit")


def _add_titles(
    draft: Draft, validated: DataFrame, accepted: DataFrame, after: int
) -> DataFrame | None:
    """Append the content rows and return the rank index used to assign their keys, if any."""
    first_occurrences = accepted.filter("opens_title")
    ranks = build_rank_index(first_occurrences, "src_ord")
    titles = fill_missing(validated.filter("opens_title"))
    draft.append(
        CONTENT,
        dimensions.build_content_rows(
            titles, after, positions=first_occurrences, ranks=ranks
        ),
    )
    return ranks


def _with_surrogate_keys(
    warehouse: Warehouse, accepted: DataFrame, after: int, title_ranks: DataFrame | None
) -> DataFrame:
    """Return the accepted rows with their five dimension keys.

    A content key derives from the rank of the title's first occurrence, so ``title_ranks`` avoids
    a join on show_id.
    """
    key_tables = dimensions.build_key_tables(warehouse)
    extra_columns = ["show_id", "release_year", title_key()]
    if title_ranks is None:
        return dimensions.resolve_keys(accepted, key_tables, "src_ord", extra_columns)
    del key_tables[CONTENT]
    resolved = dimensions.resolve_keys(
        accepted, key_tables, "src_ord", [*extra_columns, "repeat_of"]
    )
    with_first_position = resolved.withColumn(
        "opened_at", coalesce("repeat_of", "src_ord")
    )
    return number_rows(
        with_first_position, "opened_at", CONTENT.key, after, ranks=title_ranks
    )


def _add_facts(
    draft: Draft,
    accepted: DataFrame,
    after: Mapping[Table, int],
    title_ranks: DataFrame | None,
) -> None:
    warehouse = draft.warehouse()
    resolved = _with_surrogate_keys(warehouse, accepted, after[CONTENT], title_ranks)
    ranks = build_rank_index(accepted, "src_ord")
    numbered = number_rows(
        resolved, "src_ord", FACTS.key, after[FACTS], accepted, ranks
    )
    new_facts = draft.replace(LOADED_ROWS, numbered).select(*FACTS.columns, "title_key")
    if not draft.locations(FACTS.name):
        draft.append(FACTS, first_listings(new_facts))
        return

    # Scan only narrow columns of the existing facts, and rewrite only files with deleted rows.
    existing_facts = with_title_key(warehouse[FACTS], warehouse[CONTENT])
    duplicates = materialize(
        find_duplicate_fact_ids(existing_facts.unionByName(new_facts))
    )
    if not (
        existing_duplicates := duplicates.filter(f"{FACTS.key} <= {after[FACTS]}")
    ).isEmpty():
        draft.delete(FACTS, existing_duplicates)
    deduplicated = lookup(
        new_facts, duplicates, FACTS.key, row_id=FACTS.key, how="left_anti"
    )
    if not deduplicated.isEmpty():
        draft.append(FACTS, deduplicated)
