"""Load, validate, maintain and query a catalog warehouse."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import starreel.queries
from starreel.models import classifiers, forecast, market_types, runtime
from starreel.plans import (
    backlog,
    corrections,
    deliveries,
    duplicates,
    integrity,
    load,
    presentation,
    reconciliation,
    removals,
    staging,
)
from starreel.plans.credits import Match
from starreel.plans.report_run import country_preview, write_reports
from starreel.plans.views import register_sql_objects, store_definitions
from starreel.queries.workspace import open_tables
from starreel.schema import CONTENT, FEED, QUARANTINE, REMOVAL_REQUESTS, STAGING, STAR
from starreel.session import build_session
from starreel.sources.namespace import Namespace
from starreel.sources.store import Store
from starreel.streaming import exports, loading, monitoring, versions
from starreel.streaming.runner import read_feed

MAX_DISPLAY_ROWS = 50

# Streaming feed jobs: name -> (start function, whether it needs a warehouse for key/name lookups).
FEED_JOBS = {
    "first-listings": (loading.start_first_listings, False),
    "directors": (loading.start_dimension_load, False),
    "fact-lookup": (loading.start_fact_lookup, True),
    "current-titles": (versions.start_current_titles, False),
    "country-summary": (versions.start_country_summary, True),
    "daily-quality": (monitoring.start_daily_quality, False),
}

MODELS = {
    "audience": classifiers.predict_audience,
    "genre": classifiers.predict_genre,
    "runtime": runtime.predict_runtime,
    "additions": forecast.forecast_additions,
    "market-types": market_types.market_types,
}


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in :mod:`starreel.queries`, keyed by ``module.function``."""
    queries = {}
    for module_info in pkgutil.iter_modules(starreel.queries.__path__):
        if module_info.name != "workspace" and not module_info.name.endswith("_sql"):
            module = importlib.import_module(f"starreel.queries.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[f"{module_info.name}.{name}"] = function
    return queries


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _write_or_show(df: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        _show(df)


def _show_row_counts(store: Store) -> None:
    snapshot = store.snapshot()
    print(f"Version {snapshot.version} of {store.location}")
    _show(snapshot.warehouse().row_counts(STAGING, *STAR, QUARANTINE, name="rows"))


def _build(spark: SparkSession, arguments: Arguments) -> None:
    """Build and publish a warehouse from a directory of CSV exports, and show its top countries."""
    load.load_exports(
        spark, arguments.exports, arguments.warehouse, arguments.whole_files
    )
    _show(country_preview(spark, rows=10))


def _reconcile(spark: SparkSession, arguments: Arguments) -> None:
    """Build from exports with any line endings, publishing only if all records reconcile."""
    store = Store(spark, arguments.warehouse)
    _write_or_show(
        reconciliation.load_and_reconcile(store, arguments.exports), arguments
    )


def _adopt(spark: SparkSession, arguments: Arguments) -> None:
    """Copy and publish an existing star schema from a directory of <table>.parquet files."""
    source = open_tables(spark, arguments.tables)
    store = Store(spark, arguments.warehouse)
    store.replace({table: source[table] for table in STAR})
    _show_row_counts(store)


def _import(spark: SparkSession, arguments: Arguments) -> None:
    """Overwrite the staging table from a directory of CSV exports."""
    store = Store(spark, arguments.warehouse)
    if arguments.by_header:
        staging.import_exports_by_header(store, arguments.exports)
        _show(store.read(staging.DRIFTED_FILES))
    else:
        staging.import_exports(store, arguments.exports, arguments.whole_files)
    _show_row_counts(store)


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load staging into the star schema, either in full or incrementally (new titles only)."""
    store = Store(spark, arguments.warehouse)
    staging_df = store.read(STAGING)
    if staging_df.isEmpty():
        raise SystemExit("Staging is empty; import some exports first.")
    (load.incremental_load if arguments.incremental else load.full_load)(
        store, staging_df
    )
    _show_row_counts(store)


def _apply_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Load the feed's new titles, then merge its corrections into the content dimension."""
    store = Store(spark, arguments.warehouse)
    feed = spark.read.schema(FEED.ddl).parquet(arguments.feed)
    load.incremental_load(store, deliveries.feed_to_staging(feed))
    deliveries.merge_content(store, feed)
    _show_row_counts(store)


def _correct(spark: SparkSession, arguments: Arguments) -> None:
    """Propagate the feed's corrections for existing titles to their fact rows."""
    store = Store(spark, arguments.warehouse)
    corrections.apply_corrections(
        store, spark.read.schema(FEED.ddl).parquet(arguments.feed)
    )
    _show_row_counts(store)


def _retry(spark: SparkSession, arguments: Arguments) -> None:
    """Retry pending records, creating fact rows for those whose title has since been loaded."""
    store = Store(spark, arguments.warehouse)
    if arguments.pending:
        backlog.add_to_backlog(
            store, Store(spark, arguments.pending).read(backlog.PENDING_RECORDS)
        )
    backlog.retry_backlog(store)
    _show(backlog.build_backlog_report(store.snapshot()).groupBy("outcome").count())


def _publish_deliveries(spark: SparkSession, arguments: Arguments) -> None:
    """Publish each new feed batch atomically, and show the rejected batches."""
    store = Store(spark, arguments.output)
    deliveries.publish_deliveries(
        store, spark.read.schema(FEED.ddl).parquet(arguments.feed)
    )
    _show(store.read(deliveries.DELIVERY_LOG).filter("NOT published"))


def _remove(spark: SparkSession, arguments: Arguments) -> None:
    """Apply removal requests by deleting titles and other dimension rows."""
    store = Store(spark, arguments.warehouse)
    requests = spark.read.schema(REMOVAL_REQUESTS.ddl).parquet(arguments.requests)
    removals.delete_titles(store, requests)
    removals.delete_optional_dimension_rows(store, requests)
    _show_row_counts(store)


def _check(spark: SparkSession, arguments: Arguments) -> int:
    """Count the warehouse's integrity issues. Fails on duplicate keys or broken references."""
    warehouse = open_tables(spark, arguments.warehouse)
    error_counts = {
        "repeated keys": integrity.repeated_key_values(warehouse).count(),
        "broken links": integrity.broken_links(warehouse).count(),
    }
    warning_counts = {
        "implausible years": integrity.find_implausible_years(warehouse).count(),
        "unused dimension rows": integrity.find_unreferenced_rows(warehouse).count(),
    }
    for issue, count in {**error_counts, **warning_counts}.items():
        print(f"{issue}: {count}")
    return int(any(error_counts.values()))


def _repair(spark: SparkSession, arguments: Arguments) -> None:
    """Delete facts with no content row, null out other orphaned keys, and deduplicate facts."""
    store = Store(spark, arguments.warehouse)
    removals.repair_orphaned_keys(store)
    duplicates.remove_duplicate_facts(store, store.read(CONTENT))
    _show_row_counts(store)


def _train(spark: SparkSession, arguments: Arguments) -> None:
    """Fit a model and write its results to a new directory."""
    _show(
        MODELS[arguments.model](
            open_tables(spark, arguments.warehouse), arguments.output
        )
    )


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """Write both view previews and the twelve standard reports."""
    warehouse = open_tables(spark, arguments.warehouse)
    match_mode = Match(arguments.match)
    if arguments.headings:
        presentation.present_reports(warehouse, arguments.output, match_mode)
    else:
        _show(write_reports(warehouse, arguments.output, match_mode))
    snapshot = Store(spark, arguments.output).snapshot()
    for name in snapshot.table_names:
        print(name, *snapshot.locations(name))


def _register(spark: SparkSession, arguments: Arguments) -> None:
    """Copy the warehouse, with its views and functions, into a new Spark catalog database."""
    if spark.catalog.databaseExists(arguments.database):
        raise SystemExit(f"The database {arguments.database} exists already.")
    namespace = Namespace(spark, arguments.database, buckets=arguments.buckets)
    namespace.create()
    namespace.append_all(open_tables(spark, arguments.warehouse))
    store_definitions(namespace)
    _show(namespace.columns())


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Run a SQL query over the tables, views and functions of a warehouse."""
    register_sql_objects(open_tables(spark, arguments.warehouse), arguments.headings)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query without modifying its input."""
    query = get_available_queries().get(arguments.name)
    if query is None:
        raise SystemExit(f"There is no query {arguments.name}; 'queries' lists them.")
    _write_or_show(query(spark, arguments.warehouse), arguments)


def _watch_exports(spark: SparkSession, arguments: Arguments) -> None:
    """Clean and stage records from CSV exports as they arrive."""
    exports.start_export_staging(
        spark, arguments.inbox, arguments.output, arguments.every, arguments.whole_files
    ).awaitTermination()


def _watch_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on the feed's Parquet files as they arrive."""
    start_job, needs_warehouse = FEED_JOBS[arguments.job]
    if needs_warehouse and not arguments.warehouse:
        raise SystemExit(f"{arguments.job} needs --warehouse.")
    lookups = [open_tables(spark, arguments.warehouse)] if needs_warehouse else []
    feed = read_feed(spark, arguments.inbox)
    store = Store(spark, arguments.output)
    start_job(feed, store, *lookups, every=arguments.every).awaitTermination()


def _restore(spark: SparkSession, arguments: Arguments) -> None:
    """Roll back a load or any other change by republishing an earlier version."""
    store = Store(spark, arguments.warehouse)
    store.restore(arguments.version)
    _show_row_counts(store)


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact the small files created by repeated small writes."""
    Store(spark, arguments.warehouse).compact()


def _unused(spark: SparkSession, arguments: Arguments) -> None:
    """List the data directories that no recent version references. Nothing is deleted."""
    for directory in Store(spark, arguments.warehouse).unused_folders(
        arguments.keep_versions
    ):
        print(directory)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starreel", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    choices = {"job": FEED_JOBS, "model": MODELS}

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional, choices=choices.get(positional))
        return command

    build = add_command("build", _build, "exports", "warehouse")
    import_group = add_command(
        "import", _import, "exports", "warehouse"
    ).add_mutually_exclusive_group()
    import_group.add_argument(
        "--by-header", action="store_true", help="bind fields by header name"
    )
    add_command("load", _load, "warehouse").add_argument(
        "--incremental", action="store_true"
    )
    add_command("apply-feed", _apply_feed, "feed", "warehouse")
    add_command("correct", _correct, "feed", "warehouse")
    add_command("retry", _retry, "warehouse").add_argument(
        "--pending", help="the output of fact-lookup"
    )
    reconcile = add_command("reconcile", _reconcile, "exports", "warehouse")
    add_command("adopt", _adopt, "tables", "warehouse")
    add_command("publish-deliveries", _publish_deliveries, "feed", "output")
    add_command("remove", _remove, "requests", "warehouse")
    add_command("check", _check, "warehouse")
    add_command("repair", _repair, "warehouse")
    add_command("train", _train, "model", "warehouse", "output")

    report = add_command("report", _report, "warehouse", "output")
    report.add_argument(
        "--match", choices=[m.value for m in Match], default=Match.SUBSTRING.value
    )
    report.add_argument(
        "--headings", action="store_true", help="the reports only, for readers"
    )
    register = add_command("register", _register, "warehouse", "database")
    register.add_argument(
        "--buckets", type=int, default=0, help="bucket facts with their content"
    )
    sql = add_command("sql", _sql, "warehouse", "statement")
    sql.add_argument(
        "--headings", action="store_true", help="give the views Spanish headings"
    )
    for command in (reconcile, sql, add_command("query", _query, "warehouse", "name")):
        command.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
    commands.add_parser("queries", help="List the named queries.")

    watch_feed = add_command("watch-feed", _watch_feed, "job", "inbox", "output")
    watch_feed.add_argument("--warehouse", help="where keys and names are looked up")
    watch_exports = add_command("watch-exports", _watch_exports, "inbox", "output")
    for command in (watch_feed, watch_exports):
        command.add_argument(
            "--every", help="keep running, at an interval such as '1 minute'"
        )
    for command in (build, import_group, watch_exports):
        command.add_argument(
            "--whole-files", action="store_true", help="accept any line ends"
        )

    add_command("restore", _restore, "warehouse").add_argument("version", type=int)
    add_command("compact", _compact, "warehouse")
    add_command("unused", _unused, "warehouse").add_argument(
        "--keep-versions", type=int, default=2
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _parser().parse_args(argv)
    if arguments.command == "queries":
        for name, query in get_available_queries().items():
            print(f"{name:44} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starreel").setLevel(logging.INFO)
    return arguments.run(build_session(), arguments) or 0
