"""Build both view previews and all twelve reports, and publish them atomically."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, create_map, desc, lit

from starreel.plans import reports
from starreel.plans.credits import Match
from starreel.plans.views import COUNTRY_SUMMARY_VIEW, define_views, full_catalog
from starreel.schema import DIMENSIONS, FACTS, Table
from starreel.session import run_concurrently
from starreel.sources.store import Store
from starreel.sources.tables import literal_table, table_like
from starreel.warehouse import PrejoinedWarehouse, Warehouse

PREVIEW_ROWS = 5

# Candidate facts per preview row. All facts are joined only if too few candidates have content.
PREVIEW_CANDIDATES = 4

# The content columns that the twelve reports read.
REPORT_CONTENT_COLUMNS = ("tipo", "rating", "duration")


def catalog_preview(warehouse: Warehouse, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of the full-catalog view, looking up only referenced dimension rows."""
    facts = warehouse[FACTS]
    pruned = _prune_warehouse(
        warehouse, facts.orderBy(FACTS.key).take(rows * PREVIEW_CANDIDATES)
    )
    if pruned.facts_with_content().count() < rows:
        pruned = _prune_warehouse(
            warehouse, warehouse.facts_with_content().orderBy(FACTS.key).take(rows)
        )
    return full_catalog(pruned).orderBy(FACTS.key).limit(rows)


def _prune_warehouse(warehouse: Warehouse, facts: Sequence[Row]) -> Warehouse:
    """Restrict the warehouse to ``facts``, filtering dimensions by key for predicate pushdown."""
    spark = warehouse[FACTS].sparkSession
    tables = {FACTS: literal_table(spark, (fact.asDict() for fact in facts), FACTS.ddl)}
    for dimension in DIMENSIONS:
        keys = list({fact[dimension.key] for fact in facts} - {None})
        tables[dimension] = broadcast(
            warehouse[dimension].filter(col(dimension.key).isin(keys))
        )
    return warehouse.replacing(tables)


def country_preview(spark: SparkSession, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the top countries by title count. The country-summary view must already be defined."""
    return (
        spark.table(COUNTRY_SUMMARY_VIEW)
        .orderBy(desc("total_titulos"), "pais")
        .limit(rows)
    )


def write_reports(
    warehouse: Warehouse, output_dir: str, match: Match = Match.SUBSTRING
) -> DataFrame:
    """Write each output to its own directory under ``output_dir``; return row and column counts.

    All outputs use the same warehouse snapshot and replace the previous run atomically, so a
    dashboard never mixes results from two runs.
    """
    spark = warehouse[FACTS].sparkSession
    define_views(warehouse, match)
    store = Store(spark, output_dir)
    with store.transaction() as draft:
        builders = _get_output_builders(
            PrejoinedWarehouse(warehouse, REPORT_CONTENT_COLUMNS), match
        )

        def write_output(name: str) -> Table:
            df = builders[name]()
            table = table_like(name, df)
            draft.replace(table, df)
            return table

        tables = run_concurrently(
            spark, [partial(write_output, name) for name in builders]
        )

    column_counts = create_map(
        *(lit(value) for t in tables for value in (t.name, len(t.fields)))
    )
    row_counts = (
        store.warehouse()
        .row_counts(*tables, name="row_count")
        .toDF("report", "row_count")
    )
    return row_counts.withColumn("column_count", column_counts[col("report")])


def _get_output_builders(
    warehouse: Warehouse, match: Match
) -> dict[str, Callable[[], DataFrame]]:
    spark = warehouse[FACTS].sparkSession
    return {
        "view_full_catalog": partial(catalog_preview, warehouse),
        "view_country_summary": partial(country_preview, spark),
        **get_standard_reports(warehouse, match),
    }


def get_standard_reports(
    warehouse: Warehouse, match: Match
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders for the twelve reports with default parameters, keyed by output name."""
    return {
        "q01_type_share": partial(reports.type_share, warehouse),
        "q02_top_countries": partial(reports.top_countries, warehouse, match=match),
        "q03_coproductions": partial(reports.coproductions, warehouse),
        "q04_added_by_year": partial(reports.added_by_year, warehouse),
        "q05_month_seasonality": partial(reports.month_seasonality, warehouse),
        "q06_top_directors": partial(reports.top_directors, warehouse, match=match),
        "q07_top_genres": partial(reports.top_genres, warehouse, match=match),
        "q08_runtime_by_year": partial(reports.runtime_by_year, warehouse),
        "q09_rating_mix": partial(reports.rating_mix, warehouse),
        "q10_market_formats": partial(reports.market_formats, warehouse, match=match),
        "q11_duration_segments": partial(reports.duration_segments, warehouse),
        "q12_top_genres_by_country": partial(
            reports.top_genres_by_country, warehouse, match=match
        ),
    }
