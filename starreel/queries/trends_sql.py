"""DuckDB SQL equivalents of the queries in :mod:`starreel.queries.trends`."""

from __future__ import annotations

from starreel.queries.shared_sql import FILMS, IS_FILM, IS_SERIES, SERIES, key

CATALOG_GROWTH = """
WITH dated AS (
    SELECT fact_id, date_trunc('month', fecha_real)::DATE AS month_start
    FROM fact_catalogo JOIN dim_dates USING (date_id)),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated),
months AS (
    SELECT month_start, count(fact_id) AS added
    FROM calendar LEFT JOIN dated USING (month_start) GROUP BY 1)
SELECT now.month_start, now.added,
       (sum(now.added) OVER (ORDER BY now.month_start))::BIGINT AS catalog_size,
       earlier.added AS added_year_before,
       (now.added - earlier.added) / nullif(earlier.added, 0) AS growth
FROM months now LEFT JOIN months earlier ON earlier.month_start + INTERVAL 1 YEAR = now.month_start
"""

AUDIENCE = f"""
    CASE WHEN {key("rating")} IN ('tv-ma', 'r', 'nc-17') THEN 'adult'
         WHEN {key("rating")} IN ('tv-14', 'pg-13', 'tv-pg', 'pg') THEN 'teen'
         WHEN {key("rating")} IN ('tv-y', 'tv-y7', 'g', 'tv-g') THEN 'children'
         ELSE 'other' END"""

AUDIENCE_SHARES = f"""
SELECT anio_added AS anio, {AUDIENCE} AS audience, count(*) AS titles,
       {FILMS} AS films, {SERIES} AS series,
       count(*) / sum(count(*)) OVER (PARTITION BY anio_added) AS share
FROM fact_catalogo JOIN dim_contenido USING (contenido_id) LEFT JOIN dim_dates USING (date_id)
GROUP BY 1, 2
"""

_DATED_FACTS = f"""(
    SELECT * REPLACE (CASE WHEN {IS_FILM} THEN 'Movie' WHEN {IS_SERIES} THEN 'TV Show'
                           ELSE 'Other' END AS tipo)
    FROM fact_catalogo JOIN dim_contenido USING (contenido_id) JOIN dim_dates USING (date_id))"""

ADDITIONS_CUBE = f"""
SELECT anio_added, trimestre, dia_semana, tipo,
       count(*) AS titles, count(DISTINCT director_id) AS director_lists
FROM {_DATED_FACTS} GROUP BY CUBE (anio_added, trimestre, dia_semana, tipo) HAVING count(*) > 0
"""

RELEASE_LAGS = f"""
SELECT anio_added, tipo, count(*) AS titles, count(*) FILTER (years <= 1) AS fresh,
       avg(years) AS mean_lag,
       list_sort(list(years))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(years))[(9 * count(*) + 9) // 10] AS p90_lag
FROM (SELECT *, anio_added::BIGINT - release_year AS years FROM {_DATED_FACTS})
WHERE tipo <> 'Other' AND release_year BETWEEN 1895 AND 2026
GROUP BY 1, 2
"""
