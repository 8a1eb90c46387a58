"""Delete dimension rows while preserving referential integrity.

Duplicate requests and requests for nonexistent rows are ignored. Each job is idempotent and
publishes the dimension and fact tables atomically.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from starreel.operators.joins import Lookup, apply_lookups
from starreel.schema import CONTENT, FACTS, OPTIONAL_DIMENSIONS, Table
from starreel.session import run_concurrently
from starreel.sources.scratch import materialize
from starreel.sources.store import Draft, Store


def delete_titles(store: Store, requests: DataFrame) -> None:
    """Delete the content rows listed in ``requests.contenido_id``, cascading to their facts."""
    with store.transaction() as draft:
        keys_to_delete = _get_requested_keys(draft, CONTENT, requests)
        deletes = [
            partial(draft.delete, table, keys_to_delete) for table in (CONTENT, FACTS)
        ]
        run_concurrently(store.spark, deletes)


def delete_optional_dimension_rows(store: Store, requests: DataFrame) -> None:
    """Delete the requested directors, countries, genres and dates, and set references to null."""
    with store.transaction() as draft:

        def delete_rows(dimension: Table) -> Lookup:
            keys_to_delete = _get_requested_keys(draft, dimension, requests)
            draft.delete(dimension, keys_to_delete)
            flagged_keys = keys_to_delete.withColumn(
                f"deleted_{dimension.key}", lit(True)
            )
            return Lookup(flagged_keys, dimension.key)

        lookups = run_concurrently(
            store.spark, [partial(delete_rows, d) for d in OPTIONAL_DIMENSIONS]
        )
        facts = apply_lookups(draft.read(FACTS), lookups, row_id=FACTS.key)
        updated_keys = {
            key: when(isnull(f"deleted_{key}"), col(key)) for _, key, *_ in lookups
        }
        draft.replace(FACTS, facts.withColumns(updated_keys))


def repair_orphaned_keys(store: Store) -> None:
    """Repair orphaned foreign keys by treating the missing dimension rows as deleted.

    Facts with no matching content row are removed; all other orphaned keys are set to null.
    """
    with store.transaction() as draft:
        matched_keys = {
            d: [col(d.key).alias(f"found_{d.key}")] for d in OPTIONAL_DIMENSIONS
        }
        facts = draft.warehouse().facts_with(
            {CONTENT: [], **matched_keys}, optional=OPTIONAL_DIMENSIONS
        )
        repaired_keys = {d.key: col(f"found_{d.key}") for d in OPTIONAL_DIMENSIONS}
        draft.replace(FACTS, facts.withColumns(repaired_keys))


def _get_requested_keys(
    draft: Draft, dimension: Table, requests: DataFrame
) -> DataFrame:
    requested_keys = requests.select(dimension.key).distinct()
    existing_keys = draft.read(dimension).select(dimension.key)
    return materialize(existing_keys.join(requested_keys, dimension.key, "left_semi"))
