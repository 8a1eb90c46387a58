"""Compare every exact query with its DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starreel.cli import get_available_queries
from starreel.queries import (
    catalog_lookups,
    catalog_lookups_sql,
    credits,
    credits_sql,
    ingest,
    ingest_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    replays,
    replays_sql,
    reporting,
    reporting_sql,
    staging_lookups,
    staging_lookups_sql,
    trends,
    trends_sql,
    upkeep,
    upkeep_sql,
)
from tests.support.duck import assert_matches_sql, run_sql
from tests.support.tables import sorted_rows

STATEMENTS = {
    catalog_lookups.title_index: catalog_lookups_sql.TITLE_INDEX,
    catalog_lookups.incomplete_listings: catalog_lookups_sql.INCOMPLETE_LISTINGS,
    catalog_lookups.added_before_release: catalog_lookups_sql.ADDED_BEFORE_RELEASE,
    catalog_lookups.childrens_titles: catalog_lookups_sql.CHILDRENS_TITLES,
    catalog_lookups.standard_length_films: catalog_lookups_sql.STANDARD_LENGTH_FILMS,
    catalog_lookups.dated_facts: catalog_lookups_sql.DATED_FACTS,
    catalog_lookups.fact_names: catalog_lookups_sql.FACT_NAMES,
    catalog_lookups.credited_country_genres: reporting_sql.CREDITED_COUNTRY_GENRES,
    catalog_lookups.longer_than_average: catalog_lookups_sql.LONGER_THAN_AVERAGE,
    catalog_lookups.genres_of_leading_markets: catalog_lookups_sql.GENRES_OF_LEADING_MARKETS,
    catalog_lookups.added_by_weekday: catalog_lookups_sql.ADDED_BY_WEEKDAY,
    catalog_lookups.key_coverage: catalog_lookups_sql.KEY_COVERAGE,
    catalog_lookups.formats_by_decade: catalog_lookups_sql.FORMATS_BY_DECADE,
    catalog_lookups.seasons_by_year: catalog_lookups_sql.SEASONS_BY_YEAR,
    catalog_lookups.added_by_quarter: catalog_lookups_sql.ADDED_BY_QUARTER,
    catalog_lookups.runtime_histogram: catalog_lookups_sql.RUNTIME_HISTOGRAM,
    catalog_lookups.ranked_years: catalog_lookups_sql.RANKED_YEARS,
    catalog_lookups.longest_films_by_year: catalog_lookups_sql.LONGEST_FILMS_BY_YEAR,
    catalog_lookups.newest_first: catalog_lookups_sql.NEWEST_FIRST,
    catalog_lookups.first_catalog_rows: catalog_lookups_sql.FIRST_CATALOG_ROWS,
    catalog_lookups.busiest_days: catalog_lookups_sql.BUSIEST_DAYS,
    catalog_lookups.listing_labels: catalog_lookups_sql.LISTING_LABELS,
    catalog_lookups.viewing_hours: catalog_lookups_sql.VIEWING_HOURS,
    credits.substring_bridge: credits_sql.SUBSTRING_BRIDGE,
    credits.item_bridge: credits_sql.ITEM_BRIDGE,
    credits.substring_credit_audit: credits_sql.CREDIT_AUDIT,
    credits.country_genre_matrix: credits_sql.COUNTRY_GENRE_MATRIX,
    credits.coproduction_rates: credits_sql.COPRODUCTION_RATES,
    credits.genre_affinity: credits_sql.GENRE_AFFINITY,
    credits.top_directors_by_country: credits_sql.TOP_DIRECTORS_BY_COUNTRY,
    credits.director_careers: credits_sql.DIRECTOR_CAREERS,
    credits.director_networks: credits_sql.DIRECTOR_NETWORKS,
    credits.director_influence: credits_sql.DIRECTOR_INFLUENCE,
    ingest.create_warehouse: ingest_sql.WAREHOUSE_COLUMNS,
    ingest.reset_warehouse: ingest_sql.SIZES_AROUND_RESET,
    ingest.publish_semantic_layer: ingest_sql.TITLES_BY_LABEL,
    upkeep.apply_corrections: loading_sql.CORRECTED_FACTS,
    upkeep.retry_pending_records: loading_sql.RETRY_OUTCOMES,
    ingest.csv_ingest: ingest_sql.RECORDS_BY_POSITION,
    ingest.csv_ingest_by_header: ingest_sql.RECORDS_BY_HEADER,
    ingest.staging_reload: ingest_sql.RELOADED_STAGING,
    loading.warehouse_full_load: loading_sql.LOADED_FACTS,
    loading.csv_to_top_countries: loading_sql.TOP_COUNTRIES_OF_EXPORTS,
    loading.load_restart: loading_sql.SIZES_AROUND_RESTART,
    loading.incremental_load: loading_sql.APPENDED_FACTS,
    loading.clean_staging: loading_sql.CLEAN_STAGING,
    loading.quarantine_bad_rows: loading_sql.ROW_OUTCOMES,
    loading.build_dim_content: loading_sql.EXTENDED_CONTENT,
    loading.build_dim_director: loading_sql.EXTENDED_DIRECTORS,
    loading.build_dim_country: loading_sql.EXTENDED_COUNTRIES,
    loading.build_dim_category: loading_sql.EXTENDED_GENRES,
    loading.build_dim_date: loading_sql.EXTENDED_DATES,
    loading.build_fact: loading_sql.KEYED_STAGING,
    loading.insert_new_titles: loading_sql.INSERTED_TITLES,
    loading.add_delivered_genres: loading_sql.GENRES_WITH_DELIVERED,
    quality.check_unique: quality_sql.DUPLICATE_KEYS,
    quality.check_not_null: quality_sql.MISSING_VALUES,
    quality.check_domain: quality_sql.UNKNOWN_TYPES,
    quality.check_length: quality_sql.OVERLONG_VALUES,
    quality.check_foreign_key: quality_sql.ORPHANED_KEYS,
    quality.check_year_range: quality_sql.IMPLAUSIBLE_YEARS,
    quality.unused_dimension_rows: quality_sql.UNREFERENCED_ROWS,
    quality.staging_profile: quality_sql.TEXT_PROFILE,
    quality.lookup_miss_audit: quality_sql.LOOKUP_MISSES,
    quality.reload_changes: quality_sql.RELOAD_CHANGES,
    quality.find_duplicates: quality_sql.DUPLICATE_FACTS,
    quality.misspelled_duplicates: quality_sql.NEAR_DUPLICATE_LISTINGS,
    quality.duplicate_clusters: quality_sql.STAGED_CLUSTERS,
    replays.stream_csv_ingest: replays_sql.CLEAN_RECORDS,
    replays.stream_dedupe_titles: replays_sql.FIRST_LISTINGS,
    replays.stream_dimension_load: replays_sql.ADDED_DIRECTORS,
    replays.stream_fact_lookup: replays_sql.RESOLVED_RECORDS,
    replays.stream_content_upsert: replays_sql.CURRENT_TITLES,
    replays.stream_country_summary: replays_sql.LIVE_COUNTRY_SUMMARY,
    replays.stream_daily_quality: replays_sql.DAILY_QUALITY,
    reporting.view_full_catalog: reporting_sql.FULL_CATALOG,
    reporting.view_country_summary: reporting_sql.COUNTRY_SUMMARY,
    reporting.type_share: reporting_sql.TYPE_SHARE,
    reporting.top_countries: reporting_sql.TOP_COUNTRIES,
    reporting.coproductions: reporting_sql.SPANISH_COPRODUCTIONS,
    reporting.added_by_year: reporting_sql.ADDED_BY_YEAR,
    reporting.month_seasonality: reporting_sql.MONTH_SEASONALITY,
    reporting.top_directors: reporting_sql.TOP_DIRECTORS,
    reporting.top_genres: reporting_sql.TOP_GENRES,
    reporting.runtime_by_year: reporting_sql.RUNTIME_BY_YEAR,
    reporting.rating_mix: reporting_sql.RATING_MIX,
    reporting.market_formats: reporting_sql.MARKET_FORMATS,
    reporting.duration_segments: reporting_sql.DURATION_SEGMENTS,
    reporting.top_genres_by_country: reporting_sql.TOP_GENRES_BY_COUNTRY,
    reporting.report_suite: reporting_sql.REPORT_SIZES,
    reporting.classify_duration: reporting_sql.TITLE_SEGMENTS,
    staging_lookups.next_fact_ids: staging_lookups_sql.NEXT_FACT_IDS,
    staging_lookups.as_content: staging_lookups_sql.AS_CONTENT,
    staging_lookups.undated_rows: staging_lookups_sql.UNDATED_ROWS,
    staging_lookups.slipped_rows: staging_lookups_sql.MISPLACED_DURATION_ROWS,
    staging_lookups.broken_rules: staging_lookups_sql.RULE_VIOLATIONS,
    staging_lookups.without_slipped_rows: staging_lookups_sql.WITHOUT_MISPLACED_DURATIONS,
    staging_lookups.with_defaults: staging_lookups_sql.WITH_DEFAULTS,
    staging_lookups.known_dates: staging_lookups_sql.KNOWN_DATES,
    staging_lookups.known_titles: staging_lookups_sql.KNOWN_TITLES,
    staging_lookups.unknown_titles: staging_lookups_sql.UNKNOWN_TITLES,
    staging_lookups.staged_ratings: staging_lookups_sql.STAGED_RATINGS,
    staging_lookups.export_size: staging_lookups_sql.EXPORT_SIZE,
    staging_lookups.repeated_show_ids: staging_lookups_sql.REPEATED_SHOW_IDS,
    staging_lookups.supplied_genres: staging_lookups_sql.SUPPLIED_GENRES,
    staging_lookups.supplied_countries: staging_lookups_sql.SUPPLIED_COUNTRIES,
    staging_lookups.durations_without_unit: staging_lookups_sql.DURATIONS_WITHOUT_UNIT,
    staging_lookups.duration_amounts: staging_lookups_sql.DURATION_AMOUNTS,
    staging_lookups.parsed_dates: staging_lookups_sql.PARSED_DATES,
    staging_lookups.calendar_periods: staging_lookups_sql.CALENDAR_PERIODS,
    staging_lookups.calendar_names: staging_lookups_sql.CALENDAR_NAMES,
    staging_lookups.staged_segments: staging_lookups_sql.STAGED_SEGMENTS,
    trends.catalog_growth: trends_sql.CATALOG_GROWTH,
    trends.audience_groups: trends_sql.AUDIENCE_SHARES,
    trends.additions_cube: trends_sql.ADDITIONS_CUBE,
    trends.release_to_add_lag: trends_sql.RELEASE_LAGS,
    upkeep.publish_load: upkeep_sql.DELIVERY_STATUSES,
    upkeep.content_upsert: upkeep_sql.MERGED_CONTENT,
    upkeep.rating_history: upkeep_sql.RATING_PERIODS,
    upkeep.dedupe_fact: upkeep_sql.FACTS_WITHOUT_DUPLICATES,
    upkeep.delete_cascade: upkeep_sql.FACTS_AFTER_WITHDRAWALS,
    upkeep.delete_set_null: upkeep_sql.FACTS_AFTER_REMOVALS,
    upkeep.repair_links: upkeep_sql.REPAIRED_FACTS,
}

# Queries that guarantee row order.
ORDERED = {
    catalog_lookups.busiest_days,
    catalog_lookups.first_catalog_rows,
    catalog_lookups.newest_first,
    reporting.view_country_summary,
    reporting.type_share,
    reporting.top_countries,
    reporting.added_by_year,
    reporting.month_seasonality,
    reporting.top_directors,
    reporting.top_genres,
    reporting.runtime_by_year,
    reporting.rating_mix,
    reporting.market_formats,
    reporting.duration_segments,
}

# For the edge-case dataset, force the query plans used for large tables, and set a time zone
# and parser policy that must not affect the results.
SETTINGS = {
    "sample_dir": {},
    "empty_dir": {},
    "awkward_dir": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.legacy.timeParserPolicy": "EXCEPTION",
    },
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, each in its own Spark session.

    The test tables are too small for a single query to use all cores.
    """

    def run_comparison(query, data_dir, spark_conf):
        session = spark.newSession()
        for name, value in spark_conf.items():
            session.conf.set(name, value)
        assert_matches_sql(
            query(session, data_dir), data_dir, STATEMENTS[query], query in ORDERED
        )

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            query, tables = (
                item.callspec.params["query"],
                item.callspec.params["tables"],
            )
            data_dir = request.getfixturevalue(tables)
            futures[query, tables] = pool.submit(
                run_comparison, query, data_dir, SETTINGS[tables]
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("tables", SETTINGS)
def test_clustered_facts_match_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    year_stats_df = upkeep.cluster_fact(spark, data_dir)
    assert_matches_sql(
        year_stats_df.drop("files"), data_dir, upkeep_sql.FACTS_PER_RELEASE_YEAR
    )
    assert year_stats_df.filter("files < 1").isEmpty()


@pytest.mark.parametrize("tables", SETTINGS)
def test_formatted_report_cells_match_reference_sql(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report_queries = [
        f"SELECT * REPLACE (printf('%.2f', porcentaje) AS porcentaje) "
        f"FROM ({reporting_sql.TYPE_SHARE}) ORDER BY tipo",
        reporting_sql.TOP_COUNTRIES,
        reporting_sql.SPANISH_COPRODUCTIONS,
        reporting_sql.ADDED_BY_YEAR,
        f"SELECT * EXCLUDE (mes_numero) FROM ({reporting_sql.MONTH_SEASONALITY})",
        reporting_sql.TOP_DIRECTORS,
        reporting_sql.TOP_GENRES,
        f"SELECT #1, printf('%.1f', duracion_media) FROM ({reporting_sql.RUNTIME_BY_YEAR})",
        reporting_sql.RATING_MIX,
        reporting_sql.MARKET_FORMATS,
        reporting_sql.DURATION_SEGMENTS,
        f"{reporting_sql.TOP_GENRES_BY_COUNTRY} ORDER BY pais, total_titulos DESC, genero",
    ]
    expected = [
        (report_no, row_no, column_no, None if value is None else str(value))
        for report_no, sql in enumerate(report_queries, 1)
        for row_no, row in enumerate(run_sql(data_dir, sql), 1)
        for column_no, value in enumerate(row, 1)
    ]
    assert (
        sorted_rows(reporting.present_reports(spark, data_dir).drop("heading"))
        == expected
    )


def test_only_approximate_and_layout_queries_lack_reference_sql():
    queries_without_sql = {
        name
        for name, query in get_available_queries().items()
        if query not in STATEMENTS
    }
    assert {
        name for name in queries_without_sql if not name.startswith("estimation.")
    } == {
        "credits.resolve_director_identities",
        "loading.published_fact_layout",
        "reporting.present_reports",
        "upkeep.cluster_fact",
    }
