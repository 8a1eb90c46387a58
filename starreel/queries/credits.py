"""Analyses of the comma-separated director, country and genre lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starreel.plans import credits, directors, identities, markets
from starreel.queries.workspace import open_tables, save_result


def substring_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard reports' bridge table, matching lists to single names by substring."""
    bridge = credits.build_substring_bridge(open_tables(spark, data_dir))
    return save_result(bridge, "substring_bridge")


def item_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact-match bridge table from each fact to its directors, countries and genres."""
    return save_result(
        credits.build_fact_item_bridge(open_tables(spark, data_dir)), "item_bridge"
    )


def substring_credit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which names substring matching overcounts or misses."""
    return credits.audit_credits(open_tables(spark, data_dir))


def country_genre_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share and rank within each country."""
    return markets.country_genre_matrix(open_tables(spark, data_dir))


def coproduction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize single-country productions and co-productions for each country."""
    return markets.coproduction_rates(open_tables(spark, data_dir))


def genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts, confidence and lift for genre pairs."""
    return markets.genre_affinity(open_tables(spark, data_dir))


def top_directors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three directors in each country by title count."""
    return markets.top_directors_by_country(open_tables(spark, data_dir))


def director_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each director's title count, formats, active years and longest release gap."""
    return directors.summarize_careers(open_tables(spark, data_dir))


def director_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-director graph."""
    return directors.find_collaboration_networks(open_tables(spark, data_dir))


def director_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score directors by weighted PageRank on the co-director graph."""
    return directors.compute_influence(open_tables(spark, data_dir))


def resolve_director_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each director name to a canonical identity, with that identity's title count."""
    resolved_directors = identities.resolve_directors(open_tables(spark, data_dir))
    return save_result(resolved_directors, "director_identities")
