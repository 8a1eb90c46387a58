"""DuckDB reference queries for :mod:`starreel.queries.catalog_lookups`."""

from __future__ import annotations

from starreel.queries.reporting_sql import (
    COUNTRY_SUMMARY,
    CREDITED_COUNTRY_GENRES,
    FULL_CATALOG,
)
from starreel.queries.shared_sql import FILMS, IS_FILM, IS_SERIES, MINUTES, SERIES, key

_FACTS_WITH_CONTENT = "fact_catalogo JOIN dim_contenido USING (contenido_id)"
_DATED_FACTS = "fact_catalogo JOIN dim_dates USING (date_id)"
_FILMS = f"""(
    SELECT fact_id, contenido_id, release_year, {MINUTES}::BIGINT AS minutes
    FROM {_FACTS_WITH_CONTENT} WHERE {IS_FILM} AND contains({key("duration")}, 'min'))"""

TITLE_INDEX = "SELECT contenido_id, show_id_original, tipo, title FROM dim_contenido"

LISTING_LABELS = f"""
SELECT fact_id, title || ' (' || release_year || ')' AS label FROM {_FACTS_WITH_CONTENT}
"""

FACT_NAMES = """
SELECT fact_id, director_name AS director, country_name AS pais, categoria_name AS genero,
       fecha_real AS fecha
FROM fact_catalogo
LEFT JOIN dim_directores USING (director_id) LEFT JOIN dim_paises USING (pais_id)
LEFT JOIN dim_categorias USING (categoria_id) LEFT JOIN dim_dates USING (date_id)
"""

DATED_FACTS = (
    f"SELECT fact_id, release_year, dim_dates.* EXCLUDE (date_id) FROM {_DATED_FACTS}"
)

ADDED_BEFORE_RELEASE = f"""
SELECT fact_id, release_year, fecha_real FROM {_DATED_FACTS}
WHERE release_year > anio_added AND release_year <= 2026
"""

CHILDRENS_TITLES = f"""
SELECT contenido_id, tipo, title, rating FROM dim_contenido
WHERE {key("rating")} IN ('tv-y', 'tv-y7', 'g', 'tv-g')
"""

FIRST_CATALOG_ROWS = f"{FULL_CATALOG} ORDER BY fact_id LIMIT 5"

NEWEST_FIRST = f"{FULL_CATALOG} ORDER BY fecha_incorporacion DESC NULLS LAST, fact_id"

INCOMPLETE_LISTINGS = f"""
SELECT * FROM ({FULL_CATALOG}) WHERE director || pais || genero || fecha_incorporacion IS NULL
"""

KEY_COVERAGE = """
SELECT count(*) AS facts, count(director_id) AS with_director_id, count(pais_id) AS with_pais_id,
       count(categoria_id) AS with_categoria_id, count(date_id) AS with_date_id
FROM fact_catalogo
"""

ADDED_BY_WEEKDAY = (
    f"SELECT dia_semana, count(*) AS titles FROM {_DATED_FACTS} GROUP BY 1"
)

ADDED_BY_QUARTER = f"""
SELECT anio_added, trimestre, count(*) AS titles FROM {_DATED_FACTS} GROUP BY 1, 2
"""

RANKED_YEARS = f"""
SELECT anio_added, count(*) AS titles, rank() OVER (ORDER BY count(*) DESC) AS ranking
FROM {_DATED_FACTS} GROUP BY 1
"""

BUSIEST_DAYS = f"""
SELECT fecha_real, count(*) AS titles FROM {_DATED_FACTS} GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

FORMATS_BY_DECADE = f"""
SELECT CASE WHEN release_year BETWEEN 1895 AND 2026 THEN release_year // 10 * 10 END AS decade,
       {FILMS} AS films, {SERIES} AS series
FROM {_FACTS_WITH_CONTENT} GROUP BY 1
"""

SEASONS_BY_YEAR = f"""
SELECT release_year, (200 * sum({MINUTES}) + count(*)) // (2 * count(*)) / 100 AS mean_seasons
FROM {_FACTS_WITH_CONTENT} WHERE {IS_SERIES} AND contains({key("duration")}, 'season') GROUP BY 1
"""

RUNTIME_HISTOGRAM = f"""
SELECT minutes // 10 * 10 AS from_minutes, count(*) AS films FROM {_FILMS} GROUP BY 1
"""

STANDARD_LENGTH_FILMS = f"SELECT * FROM {_FILMS} WHERE minutes BETWEEN 90 AND 120"

LONGER_THAN_AVERAGE = f"SELECT * FROM {_FILMS} QUALIFY minutes > avg(minutes) OVER ()"

LONGEST_FILMS_BY_YEAR = f"""
SELECT *, (row_number() OVER of_year)::INT AS place FROM {_FILMS}
WINDOW of_year AS (PARTITION BY release_year ORDER BY minutes DESC, fact_id) QUALIFY place <= 3
"""

VIEWING_HOURS = f"""
SELECT release_year, (200 * sum(minutes) + 60) // 120 / 100 AS hours FROM {_FILMS} GROUP BY 1
"""

GENRES_OF_LEADING_MARKETS = f"""
WITH titled AS (SELECT f.* FROM fact_catalogo f JOIN dim_contenido USING (contenido_id))
SELECT pais, genero, pairs.total_titulos, pairs.total_titulos / markets.total_titulos AS share
FROM ({CREDITED_COUNTRY_GENRES.replace("fact_catalogo", "titled")}) pairs
JOIN ({COUNTRY_SUMMARY} LIMIT 3) markets USING (pais)
"""
