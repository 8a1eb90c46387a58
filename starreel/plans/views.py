"""The warehouse's two main reporting views: the full catalog and the country summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from starreel.functions.sql import SEGMENT_FUNCTION, register_functions
from starreel.functions.text import fold_sql, fold_value, is_blank
from starreel.functions.titles import format_counts, title_format
from starreel.operators.joins import Lookup, apply_lookups
from starreel.plans.credits import Match, NameFilter, build_name_bridge
from starreel.schema import (
    CONTENT,
    COUNTRIES,
    DATES,
    DIRECTORS,
    FACTS,
    FILM,
    GENRES,
    SERIES,
    STAGING,
    STAR,
    UNKNOWN,
)
from starreel.sources.namespace import Namespace
from starreel.warehouse import Warehouse

FULL_CATALOG_VIEW = "v_catalogo_completo"
COUNTRY_SUMMARY_VIEW = "v_resumen_paises"

# Spanish display names for each view's columns, in column order.
HEADINGS = {
    FULL_CATALOG_VIEW: (
        "fact_id",
        "Título",
        "Tipo",
        "Director",
        "País",
        "Género/Categoría",
        "Clasificación",
        "Duración",
        "Fecha Incorporación",
    ),
    COUNTRY_SUMMARY_VIEW: ("País", "Total Títulos", "Total Películas", "Total Series"),
}

COUNTRY_TOTAL_COLUMNS = ("total_titulos", "total_peliculas", "total_series")

# Output column alias for each optional dimension's natural key.
_DIMENSION_ALIASES = {
    DIRECTORS: "director",
    COUNTRIES: "pais",
    GENRES: "genero",
    DATES: "fecha",
}
NAME_COLUMNS = tuple(_DIMENSION_ALIASES.values())

# Persistent views must be defined in SQL. These mirror full_catalog and country_summary below.
_STORED_VIEWS = {
    FULL_CATALOG_VIEW: """
        SELECT fact_id, title AS titulo, tipo, director_name AS director, country_name AS pais,
               categoria_name AS genero, rating AS clasificacion, duration AS duracion,
               fecha_real AS fecha_incorporacion
        FROM {database}.fact_catalogo
        JOIN {database}.dim_contenido USING (contenido_id)
        LEFT JOIN {database}.dim_directores USING (director_id)
        LEFT JOIN {database}.dim_paises USING (pais_id)
        LEFT JOIN {database}.dim_categorias USING (categoria_id)
        LEFT JOIN {database}.dim_dates USING (date_id)""",
    COUNTRY_SUMMARY_VIEW: f"""
        WITH cells AS (
            SELECT *, {fold_sql("country_name")} AS name_key FROM {{database}}.dim_paises
        ), countries AS (
            SELECT name_key, min_by(country_name, pais_id) AS pais FROM cells
            WHERE name_key != '{fold_value(UNKNOWN)}' AND trim(name_key) != ''
            GROUP BY name_key
        ), substrings AS (
            SELECT DISTINCT pais_id, substr(piece, low, high - low + 1) AS name_key FROM cells
            LATERAL VIEW explode(array_remove(split(name_key, ','), '')) AS piece
            LATERAL VIEW explode(sequence(1, length(piece))) AS low
            LATERAL VIEW explode(sequence(low, length(piece))) AS high
        ), counts AS (
            SELECT pais_id, count(*) AS titles,
                   count_if({fold_sql("tipo")} = '{fold_value(FILM)}') AS films,
                   count_if({fold_sql("tipo")} = '{fold_value(SERIES)}') AS series
            FROM {{database}}.fact_catalogo JOIN {{database}}.dim_contenido USING (contenido_id)
            GROUP BY pais_id
        )
        SELECT pais, sum(titles) AS total_titulos, sum(films) AS total_peliculas,
               sum(series) AS total_series
        FROM countries JOIN substrings USING (name_key) JOIN counts USING (pais_id)
        GROUP BY pais ORDER BY total_titulos DESC, pais""",
}


def with_dimension_names(
    facts: DataFrame, warehouse: Warehouse, *content_columns: str | Column
) -> DataFrame:
    """Add ``director``, ``pais``, ``genero`` and ``fecha`` to facts, with nulls for unmatched keys.

    If ``content_columns`` are given, facts without a matching content row are dropped.
    """
    lookups = []
    if content_columns:
        content = warehouse[CONTENT].select(CONTENT.key, *content_columns)
        lookups.append(Lookup(content, CONTENT.key, "inner"))
    for dimension, alias in _DIMENSION_ALIASES.items():
        value_col = col(dimension.natural_key).alias(alias)
        lookups.append(
            Lookup(warehouse[dimension].select(dimension.key, value_col), dimension.key)
        )
    return apply_lookups(facts, lookups, row_id=FACTS.key)


def full_catalog(warehouse: Warehouse) -> DataFrame:
    """Return every fact that has a content row, with foreign keys resolved to dimension values."""
    return with_dimension_names(
        warehouse[FACTS], warehouse, "title", "tipo", "rating", "duration"
    ).select(
        "fact_id",
        col("title").alias("titulo"),
        "tipo",
        "director",
        "pais",
        "genero",
        col("rating").alias("clasificacion"),
        col("duration").alias("duracion"),
        col("fecha").alias("fecha_incorporacion"),
    )


def is_country(name_key: Column) -> Column:
    return (name_key != fold_value(UNKNOWN)) & ~is_blank(name_key)


def country_summary(
    warehouse: Warehouse, match: Match = Match.SUBSTRING, keep: NameFilter = is_country
) -> DataFrame:
    """Count titles, films and series per country, largest first. Co-productions count for each country."""
    titles_col, films_col, series_col = COUNTRY_TOTAL_COLUMNS
    country_list_counts = (
        warehouse.facts_with_content(title_format("tipo").alias("format"))
        .groupBy(COUNTRIES.key)
        .agg(count("*").alias(titles_col), *format_counts(films_col, series_col))
    )
    return (
        build_name_bridge(warehouse, COUNTRIES, "pais", match, keep)
        .join(country_list_counts, COUNTRIES.key)
        .groupBy("pais")
        .agg(*(F.sum(col_name).alias(col_name) for col_name in COUNTRY_TOTAL_COLUMNS))
        .orderBy(desc(titles_col), "pais")
    )


def define_views(
    warehouse: Warehouse, match: Match = Match.SUBSTRING, headings: bool = False
) -> None:
    """Create or replace both temporary views over this warehouse snapshot."""
    views = {
        FULL_CATALOG_VIEW: full_catalog(warehouse),
        COUNTRY_SUMMARY_VIEW: country_summary(warehouse, match),
    }
    for view_name, df in views.items():
        (df.toDF(*HEADINGS[view_name]) if headings else df).createOrReplaceTempView(
            view_name
        )


def store_definitions(namespace: Namespace) -> None:
    """Persist both views and the SQL functions in a database so any session can use them."""
    register_functions(namespace.spark, namespace.name)
    for view_name, query in _STORED_VIEWS.items():
        query = query.format(database=namespace.name)
        namespace.spark.sql(
            f"CREATE OR REPLACE VIEW {namespace.name}.{view_name} AS {query}"
        )


def titles_by_label(spark: SparkSession, namespace: Namespace) -> DataFrame:
    """Count ``titles`` per object and label by querying the persistent views and SQL function.

    Labels are the full catalog's types and duration segments, and the summary's countries.
    Tables are refreshed first because a session caches file listings for the tables it has read.
    """
    for table in STAR:
        spark.catalog.refreshTable(namespace.qualified(table))
    return spark.sql(f"""
        WITH segmented AS (
            SELECT tipo, {namespace.name}.{SEGMENT_FUNCTION}(tipo, duracion) AS segment
            FROM {namespace.name}.{FULL_CATALOG_VIEW}
        ), labelled AS (
            SELECT stack(2, '{FULL_CATALOG_VIEW}', tipo, '{SEGMENT_FUNCTION}', segment)
                   AS (object_name, label)
            FROM segmented
        )
        SELECT object_name, label, count(*) AS titles FROM labelled GROUP BY object_name, label
        UNION ALL
        SELECT '{COUNTRY_SUMMARY_VIEW}', pais, total_titulos
        FROM {namespace.name}.{COUNTRY_SUMMARY_VIEW}""")


def register_sql_objects(warehouse: Warehouse, headings: bool = False) -> None:
    """Register the tables, both views and the SQL functions for use in ``spark.sql``.

    If ``headings`` is true, the views use the Spanish display names as column names.
    """
    spark = warehouse[FACTS].sparkSession
    for table in (STAGING, *STAR):
        warehouse[table].createOrReplaceTempView(table.name)
    register_functions(spark)
    define_views(warehouse, headings=headings)
