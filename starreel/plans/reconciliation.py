"""Load CSV exports and reconcile each file's record count against its records' dispositions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct, when

from starreel.operators.groups import union_all
from starreel.operators.joins import lookup
from starreel.plans.cleaning import MISPLACED_DURATION
from starreel.plans.duplicates import LISTING_KEY_COLUMNS
from starreel.plans.load import LOADED_ROWS, rebuild_from_import
from starreel.plans.staging import DRIFTED_FILES
from starreel.schema import FACTS, QUARANTINE, Field, Table
from starreel.sources.csv_exports import IMPORTED_STAGING, read_mixed_exports
from starreel.sources.scratch import materialize
from starreel.sources.store import Snapshot, Store

DISPOSITIONS = ("dropped", "quarantined", "duplicates", "loaded")

# One row per export file in the last reconciled load.
RECONCILIATION = Table(
    "load_reconciliation",
    (
        Field("file_name"),
        Field("header_ok", "boolean"),
        *(
            Field(name, "bigint")
            for name in ("records", "short_records", "long_records", *DISPOSITIONS)
        ),
    ),
    key="file_name",
)

MAX_FILES_IN_ERROR = 5


class UnaccountedRecordsError(RuntimeError):
    """Raised when a file's disposition total and record count differ. Nothing is published."""


def load_and_reconcile(store: Store, exports_dir: str) -> DataFrame:
    """Rebuild the warehouse from exports with any line endings and return the reconciliation.

    Record counts come from the source files, and disposition counts from the output tables.
    Staging, the star schema and the reconciliation are published atomically, and only if the counts
    match for every file. Exports that produce no facts never overwrite a warehouse that has facts.
    """
    with store.transaction() as draft:
        records, file_stats = read_mixed_exports(store.spark, exports_dir)
        draft.replace(IMPORTED_STAGING, records)
        draft.clear(DRIFTED_FILES)
        rebuild_from_import(draft)
        counts = file_stats.join(
            _count_dispositions_per_file(draft), "file_name", "left"
        ).fillna(0, DISPOSITIONS)
        _validate_record_counts(draft.replace(RECONCILIATION, counts))
    return store.read(RECONCILIATION)


def _count_dispositions_per_file(snapshot: Snapshot) -> DataFrame:
    source_files = snapshot.read(IMPORTED_STAGING).select("src_ord", "file_name")
    counts = [count_if(col("fate") == name).alias(name) for name in DISPOSITIONS]
    return (
        source_files.join(_get_dispositions(snapshot), "src_ord")
        .groupBy("file_name")
        .agg(*counts)
    )


def _get_dispositions(snapshot: Snapshot) -> DataFrame:
    """Return each ``src_ord`` with its disposition (``fate``), omitting rows unaccounted for.

    A row missing from the fact table counts as a duplicate only if a fact with the same listing
    key was retained.
    """
    listing_key = struct(*LISTING_KEY_COLUMNS).alias("listing")
    loaded_rows = snapshot.read(LOADED_ROWS).select(FACTS.key, "src_ord", listing_key)
    fact_ids = snapshot.read(FACTS).select(FACTS.key, lit(True).alias("kept"))
    loaded_rows = materialize(loaded_rows.join(fact_ids, FACTS.key, "left"))
    retained = loaded_rows.filter("kept")
    removed = loaded_rows.filter("kept IS NULL")
    duplicates = lookup(
        removed,
        retained.select("listing"),
        "listing",
        row_id="src_ord",
        how="left_semi",
    )
    rejected_disposition = when(
        col("outcome") == MISPLACED_DURATION, "dropped"
    ).otherwise("quarantined")
    return union_all(
        df.select("src_ord", disposition.alias("fate"))
        for df, disposition in (
            (snapshot.read(QUARANTINE), rejected_disposition),
            (duplicates, lit("duplicates")),
            (retained, lit("loaded")),
        )
    )


def _validate_record_counts(reconciliation: DataFrame) -> None:
    mismatches = reconciliation.filter(
        f"records != {' + '.join(DISPOSITIONS)}"
    ).orderBy("file_name")
    if names := [row.file_name for row in mismatches.take(MAX_FILES_IN_ERROR)]:
        raise UnaccountedRecordsError(
            f"Records are unaccounted for, first in {', '.join(names)}."
        )
