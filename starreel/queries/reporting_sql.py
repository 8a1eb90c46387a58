"""DuckDB SQL equivalents of the queries in :mod:`starreel.queries.reporting`."""

from __future__ import annotations

from starreel.queries.shared_sql import (
    COUNTRY_MEMBERS,
    DIRECTOR_MEMBERS,
    FILMS,
    GENRE_MEMBERS,
    IS_COUNTRY,
    IS_FILM,
    MINUTES,
    SEGMENT,
    SERIES,
    key,
    union_all,
)

_FACTS_WITH_CONTENT = "fact_catalogo JOIN dim_contenido USING (contenido_id)"

FULL_CATALOG = f"""
SELECT fact_id, title AS titulo, tipo, director_name AS director, country_name AS pais,
       categoria_name AS genero, rating AS clasificacion, duration AS duracion,
       fecha_real AS fecha_incorporacion
FROM {_FACTS_WITH_CONTENT}
LEFT JOIN dim_directores USING (director_id) LEFT JOIN dim_paises USING (pais_id)
LEFT JOIN dim_categorias USING (categoria_id) LEFT JOIN dim_dates USING (date_id)
"""

COUNTRY_SUMMARY = f"""
SELECT member AS pais, count(*) AS total_titulos,
       {FILMS} AS total_peliculas, {SERIES} AS total_series
FROM {_FACTS_WITH_CONTENT} JOIN {COUNTRY_MEMBERS} USING (pais_id)
WHERE {IS_COUNTRY} GROUP BY member ORDER BY 2 DESC, 1
"""

TYPE_SHARE = f"""
SELECT tipo, total_titulos, (20000 * total_titulos + facts) // (2 * facts) / 100 AS porcentaje
FROM (SELECT arg_min(tipo, contenido_id) AS tipo, count(*) AS total_titulos,
             (SELECT nullif(count(*), 0) FROM fact_catalogo) AS facts
      FROM dim_contenido GROUP BY {key("tipo")})
ORDER BY 2 DESC, 1
"""

TOP_COUNTRIES = f"""
SELECT pais, total_titulos AS total_producciones FROM ({COUNTRY_SUMMARY})
ORDER BY 2 DESC, 1 LIMIT 10
"""

SPANISH_COPRODUCTIONS = f"""
SELECT count(*) AS total, sum((cell = 'spain')::INT)::BIGINT AS produccion_propia,
       sum(contains(cell, ',')::INT)::BIGINT AS coproduccion
FROM fact_catalogo
JOIN (SELECT pais_id, {key("country_name")} AS cell FROM dim_paises) USING (pais_id)
WHERE contains(cell, 'spain')
"""

ADDED_BY_YEAR = """
SELECT anio_added AS anio, count(*) AS titulos
FROM fact_catalogo JOIN dim_dates USING (date_id) GROUP BY 1 ORDER BY 1 DESC
"""

MONTH_SEASONALITY = """
WITH months AS (
    SELECT mes_added AS mes_numero, mes_nombre AS mes, count(*) AS titulos
    FROM fact_catalogo JOIN dim_dates USING (date_id) GROUP BY 1, 2)
SELECT *, 1 + (SELECT count(*) FROM months busier WHERE busier.titulos > months.titulos) AS ranking
FROM months ORDER BY 1, 2
"""

TOP_DIRECTORS = f"""
SELECT member AS director, count(*) AS total_obras
FROM fact_catalogo JOIN {DIRECTOR_MEMBERS} USING (director_id)
WHERE member_key <> 'unknown' GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

TOP_GENRES = f"""
SELECT member AS genero, count(*) AS titulos
FROM fact_catalogo JOIN {GENRE_MEMBERS} USING (categoria_id)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
"""

RUNTIME_BY_YEAR = f"""
SELECT release_year AS anio_estreno,
       (20 * sum({MINUTES}) + count(*)) // (2 * count(*)) / 10 AS duracion_media
FROM {_FACTS_WITH_CONTENT} WHERE {IS_FILM} AND contains({key("duration")}, 'min')
GROUP BY 1 ORDER BY 1 DESC
"""

RATING_MIX = f"""
SELECT arg_min(rating, contenido_id) AS clasificacion, {FILMS} AS peliculas, {SERIES} AS series,
       count(*) AS total
FROM {_FACTS_WITH_CONTENT} GROUP BY {key("rating")} ORDER BY 4 DESC, 1
"""

MARKET_FORMATS = f"""
SELECT pais, total_peliculas, total_series, total_titulos AS total FROM ({COUNTRY_SUMMARY})
WHERE {key("pais")} IN ('united states', 'india', 'united kingdom', 'japan', 'spain')
ORDER BY 4 DESC, 1
"""

DURATION_SEGMENTS = f"""
SELECT {SEGMENT} AS segmento, count(*) AS cantidad,
       CASE WHEN cantidad > 2000 THEN 'Prioridad Alta en Servidores'
            WHEN cantidad >= 500 THEN 'Prioridad Media' ELSE 'Prioridad Baja' END AS estrategia
FROM {_FACTS_WITH_CONTENT} GROUP BY 1 ORDER BY 2 DESC, 1
"""

CREDITED_COUNTRY_GENRES = f"""
SELECT c.member AS pais, g.member AS genero, count(*) AS total_titulos
FROM fact_catalogo
JOIN (SELECT * FROM {COUNTRY_MEMBERS} WHERE {IS_COUNTRY}) c USING (pais_id)
JOIN {GENRE_MEMBERS} g USING (categoria_id)
GROUP BY 1, 2
"""

TOP_GENRES_BY_COUNTRY = f"""
SELECT * FROM ({CREDITED_COUNTRY_GENRES})
WHERE {key("pais")} IN ('united states', 'india', 'united kingdom')
QUALIFY row_number() OVER (PARTITION BY pais ORDER BY total_titulos DESC, genero) <= 3
"""

REPORT_SIZES = union_all(
    f"SELECT '{name}' AS report, count(*) AS row_count, {num_cols} AS column_count FROM ({query})"
    for name, num_cols, query in (
        ("view_full_catalog", 9, f"{FULL_CATALOG} LIMIT 5"),
        ("view_country_summary", 4, f"{COUNTRY_SUMMARY} LIMIT 5"),
        ("q01_type_share", 3, TYPE_SHARE),
        ("q02_top_countries", 2, TOP_COUNTRIES),
        ("q03_coproductions", 3, SPANISH_COPRODUCTIONS),
        ("q04_added_by_year", 2, ADDED_BY_YEAR),
        ("q05_month_seasonality", 4, MONTH_SEASONALITY),
        ("q06_top_directors", 2, TOP_DIRECTORS),
        ("q07_top_genres", 2, TOP_GENRES),
        ("q08_runtime_by_year", 2, RUNTIME_BY_YEAR),
        ("q09_rating_mix", 4, RATING_MIX),
        ("q10_market_formats", 4, MARKET_FORMATS),
        ("q11_duration_segments", 3, DURATION_SEGMENTS),
        ("q12_top_genres_by_country", 3, TOP_GENRES_BY_COUNTRY),
    )
)

TITLE_SEGMENTS = (
    f"SELECT contenido_id, tipo, duration, {SEGMENT} AS segmento FROM dim_contenido"
)
