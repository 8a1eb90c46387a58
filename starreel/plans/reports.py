"""The twelve standard business reports.

Rankings break ties by name, in binary order, so results are deterministic. Reports that attribute
facts to the members of a list take ``match``; see :mod:`starreel.plans.credits`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, min_by, when

from starreel.functions.numbers import rounded_mean, rounded_ratio
from starreel.functions.sql import duration_segment, register_functions
from starreel.functions.text import contains, equals, fold, fold_value
from starreel.functions.titles import format_counts, minutes, title_format
from starreel.operators.groups import top_n_per_group
from starreel.plans.credits import Match, NameFilter, build_name_bridge
from starreel.plans.views import country_summary
from starreel.schema import (
    CONTENT,
    COUNTRIES,
    DATES,
    DIRECTORS,
    FACTS,
    FILM,
    GENRES,
    UNKNOWN,
    Table,
)
from starreel.warehouse import Warehouse

# Default markets for the two market reports.
STRATEGIC_MARKETS = ("United States", "India", "United Kingdom", "Japan", "Spain")
LARGEST_MARKETS = ("United States", "India", "United Kingdom")

# Server priority labels used in the duration segment report.
HIGH_PRIORITY = "Prioridad Alta en Servidores"
MEDIUM_PRIORITY = "Prioridad Media"
LOW_PRIORITY = "Prioridad Baja"


def type_share(warehouse: Warehouse) -> DataFrame:
    """Return the content row count per type, and that count as a percentage of the fact count.

    Deduplication deletes facts but not content rows, so the percentages may not sum to 100.
    """
    raw_type_counts = (
        warehouse[CONTENT]
        .groupBy("tipo")
        .agg(F.count("*").alias("titles"), F.min(CONTENT.key).alias("first_id"))
    )
    type_counts = raw_type_counts.groupBy(fold("tipo")).agg(
        min_by("tipo", "first_id").alias("tipo"), F.sum("titles").alias("total_titulos")
    )
    fact_count = warehouse[FACTS].agg(F.count("*")).scalar()
    percentage = rounded_ratio(col("total_titulos") * 100, col("facts"), places=2)
    return (
        type_counts.withColumn("facts", fact_count)
        .select("tipo", "total_titulos", percentage.alias("porcentaje"))
        .orderBy(desc("total_titulos"), "tipo")
    )


def top_countries(
    warehouse: Warehouse, count: int = 10, match: Match = Match.SUBSTRING
) -> DataFrame:
    """Return the top ``count`` countries in the country summary by number of productions."""
    top_df = country_summary(warehouse, match).limit(count)
    return top_df.select("pais", col("total_titulos").alias("total_producciones"))


def coproductions(warehouse: Warehouse, country: str = "Spain") -> DataFrame:
    """Return one row with a country's total, single-country and co-production fact counts.

    The last two are null if the country has no facts.
    """
    country_name = col("country_name")
    fact_count = col("facts")
    return (
        warehouse[COUNTRIES]
        .filter(contains(country_name, country))
        .join(warehouse.fact_counts(COUNTRIES.key), COUNTRIES.key)
        .agg(
            coalesce(F.sum(fact_count), lit(0)).alias("total"),
            F.sum(when(equals(country_name, country), fact_count).otherwise(0)).alias(
                "produccion_propia"
            ),
            F.sum(when(country_name.contains(","), fact_count).otherwise(0)).alias(
                "coproduccion"
            ),
        )
    )


def added_by_year(warehouse: Warehouse) -> DataFrame:
    """Count facts per year added, newest first. Facts without a date are excluded."""
    return (
        warehouse.facts_with({DATES: ["anio_added"]})
        .groupBy(col("anio_added").alias("anio"))
        .agg(F.count("*").alias("titulos"))
        .orderBy(desc("anio"))
    )


def month_seasonality(warehouse: Warehouse) -> DataFrame:
    """Return each calendar month's fact count and rank across all years, in calendar order."""
    monthly_counts = (
        warehouse.facts_with({DATES: ["mes_added", "mes_nombre"]})
        .groupBy(col("mes_added").alias("mes_numero"), col("mes_nombre").alias("mes"))
        .agg(F.count("*").alias("titulos"))
    )
    rank = F.rank().over(Window.orderBy(desc("titulos")))
    return monthly_counts.withColumn("ranking", rank.cast("bigint")).orderBy(
        "mes_numero", "mes"
    )


def top_directors(
    warehouse: Warehouse, count: int = 10, match: Match = Match.SUBSTRING
) -> DataFrame:
    """Return the directors with the most titles, including co-directed titles."""
    bridge = build_name_bridge(
        warehouse,
        DIRECTORS,
        "director",
        match,
        keep=lambda key: key != fold_value(UNKNOWN),
    )
    return _rank_by_credits(
        warehouse, DIRECTORS, bridge, "director", "total_obras"
    ).limit(count)


def top_genres(
    warehouse: Warehouse, count: int = 15, match: Match = Match.SUBSTRING
) -> DataFrame:
    """Return the most frequent genres. In substring mode, an empty name matches every fact with a genre."""
    bridge = build_name_bridge(warehouse, GENRES, "genero", match)
    return _rank_by_credits(warehouse, GENRES, bridge, "genero", "titulos").limit(count)


def get_films_with_runtime(warehouse: Warehouse) -> DataFrame:
    """Return film facts whose duration is in minutes, with the parsed ``minutes`` column."""
    film_minutes = when(equals("tipo", FILM), minutes("duration")).alias("minutes")
    return warehouse.facts_with_content(film_minutes).dropna(subset="minutes")


def runtime_by_year(warehouse: Warehouse) -> DataFrame:
    """Return the mean film runtime per release year, newest first, to one decimal place."""
    return (
        get_films_with_runtime(warehouse)
        .groupBy(col("release_year").alias("anio_estreno"))
        .agg(rounded_mean("minutes", places=1).alias("duracion_media"))
        .orderBy(desc("anio_estreno"))
    )


def rating_mix(warehouse: Warehouse) -> DataFrame:
    """Return film, series and total fact counts per age rating, sorted by total descending."""
    raw_rating_counts = (
        warehouse.facts_with_content("rating", title_format("tipo").alias("format"))
        .groupBy("rating")
        .agg(
            F.min(CONTENT.key).alias("first_id"),
            F.count("*").alias("total"),
            *format_counts("peliculas", "series"),
        )
    )
    sum_exprs = [
        F.sum(col_name).alias(col_name) for col_name in ("peliculas", "series", "total")
    ]
    return (
        raw_rating_counts.groupBy(fold("rating").alias("rating_key"))
        .agg(min_by("rating", "first_id").alias("clasificacion"), *sum_exprs)
        .drop("rating_key")
        .orderBy(desc("total"), "clasificacion")
    )


def market_formats(
    warehouse: Warehouse,
    markets: Sequence[str] = STRATEGIC_MARKETS,
    match: Match = Match.SUBSTRING,
) -> DataFrame:
    """Return film, series and total fact counts per market, sorted by total descending."""
    summary = country_summary(warehouse, match, keep=_make_name_filter(markets))
    total = col("total_titulos").alias("total")
    return summary.select("pais", "total_peliculas", "total_series", total)


def duration_segments(
    warehouse: Warehouse, low: int = 500, high: int = 2000
) -> DataFrame:
    """Count facts per duration segment, largest first, and assign a server priority by count.

    Counts between ``low`` and ``high``, inclusive, get medium priority.
    """
    register_functions(warehouse[CONTENT].sparkSession)
    fact_count = col("cantidad")
    priority = (
        when(fact_count > high, HIGH_PRIORITY)
        .when(fact_count >= low, MEDIUM_PRIORITY)
        .otherwise(LOW_PRIORITY)
    )
    return (
        warehouse.facts_with_content(
            duration_segment("tipo", "duration").alias("segmento")
        )
        .groupBy("segmento")
        .agg(F.count("*").alias("cantidad"))
        .withColumn("estrategia", priority)
        .orderBy(fact_count.desc(), "segmento")
    )


def top_genres_by_country(
    warehouse: Warehouse,
    markets: Sequence[str] = LARGEST_MARKETS,
    count: int = 3,
    match: Match = Match.SUBSTRING,
) -> DataFrame:
    """Return the top ``count`` genres in each market."""
    genre_counts = country_genre_counts(
        warehouse, match, keep=_make_name_filter(markets)
    )
    top_df = top_n_per_group(
        genre_counts, ["pais"], [desc("total_titulos"), "genero"], count
    )
    return top_df.drop("place")


def country_genre_counts(
    warehouse: Warehouse, match: Match, keep: NameFilter
) -> DataFrame:
    """Count facts per credited country and genre, pre-aggregating before expanding both lists."""
    return (
        warehouse.fact_counts(COUNTRIES.key, GENRES.key)
        .join(
            build_name_bridge(warehouse, COUNTRIES, "pais", match, keep), COUNTRIES.key
        )
        .join(build_name_bridge(warehouse, GENRES, "genero", match), GENRES.key)
        .groupBy("pais", "genero")
        .agg(F.sum("facts").alias("total_titulos"))
    )


def _make_name_filter(names: Sequence[str]) -> NameFilter:
    return lambda key: key.isin([fold_value(name) for name in names])


def _rank_by_credits(
    warehouse: Warehouse,
    dimension: Table,
    bridge: DataFrame,
    name_col: str,
    total_col: str,
) -> DataFrame:
    return (
        bridge.join(warehouse.fact_counts(dimension.key), dimension.key)
        .groupBy(name_col)
        .agg(F.sum("facts").alias(total_col))
        .orderBy(desc(total_col), name_col)
    )
