"""DuckDB SQL equivalents of the queries in :mod:`starreel.queries.staging_lookups`."""

from __future__ import annotations

from starreel.queries.loading_sql import ROW_OUTCOMES
from starreel.queries.shared_sql import (
    COUNTRY_NAME,
    DATE_ADDED,
    GENRE_NAME,
    IS_FILM,
    IS_SERIES,
    MINUTES,
    MISPLACED_DURATION,
    SEGMENT,
    fill_defaults,
    key,
)

MISPLACED_DURATION_ROWS = f"""
SELECT src_ord, show_id, rating, duration FROM catalog_raw WHERE {MISPLACED_DURATION}
"""

WITHOUT_MISPLACED_DURATIONS = (
    f"SELECT * FROM catalog_raw WHERE NOT {MISPLACED_DURATION}"
)

WITH_DEFAULTS = f"SELECT * FROM {fill_defaults('catalog_raw')}"

RULE_VIOLATIONS = f"""
SELECT src_ord, show_id, nullif(nullif(outcome, 'accepted'), 'conflict') AS broken_rule
FROM ({ROW_OUTCOMES})
"""

UNDATED_ROWS = """
SELECT src_ord, show_id, title, date_added FROM catalog_raw
WHERE replace(coalesce(date_added, ''), ' ', '') = ''
"""

AS_CONTENT = """
SELECT src_ord, show_id AS show_id_original, type AS tipo, title, rating, duration, description
FROM catalog_raw
"""

SUPPLIED_GENRES = (
    f"SELECT src_ord, listed_in, {GENRE_NAME} AS categoria_name FROM catalog_raw"
)

SUPPLIED_COUNTRIES = f"""
SELECT src_ord, country, if(country <> '', {COUNTRY_NAME}, 'Unknown') AS country_name
FROM catalog_raw
"""

DURATIONS_WITHOUT_UNIT = """
SELECT src_ord, duration, replace(duration, ' min', '') AS without_unit FROM catalog_raw
"""

DURATION_AMOUNTS = (
    f"SELECT src_ord, duration, {MINUTES}::BIGINT AS amount FROM catalog_raw"
)

PARSED_DATES = (
    f"SELECT src_ord, date_added, {DATE_ADDED} AS fecha_real FROM catalog_raw"
)

CALENDAR_PERIODS = f"""
SELECT src_ord, year(fecha_real)::INT AS anio_added, month(fecha_real)::INT AS mes_added,
       quarter(fecha_real)::INT AS trimestre
FROM ({PARSED_DATES})
"""

CALENDAR_NAMES = f"""
SELECT src_ord, monthname(fecha_real) AS mes_nombre, dayname(fecha_real) AS dia_semana
FROM ({PARSED_DATES})
"""

KNOWN_DATES = f"""
SELECT src_ord, date_added, min(date_id) AS date_id
FROM ({PARSED_DATES}) LEFT JOIN dim_dates USING (fecha_real) GROUP BY 1, 2
"""

KNOWN_TITLES = f"""
SELECT src_ord, show_id, title FROM catalog_raw
SEMI JOIN dim_contenido ON {key("show_id")} = {key("show_id_original")}
"""

UNKNOWN_TITLES = (
    f"SELECT src_ord, show_id, title FROM catalog_raw EXCEPT ({KNOWN_TITLES})"
)

REPEATED_SHOW_IDS = f"""
SELECT src_ord, show_id,
       row_number() OVER (PARTITION BY {key("show_id")} ORDER BY src_ord) AS occurrence
FROM catalog_raw WHERE show_id IS NOT NULL QUALIFY occurrence > 1
"""

NEXT_FACT_IDS = """
SELECT src_ord, show_id,
       row_number() OVER (ORDER BY src_ord)
           + (SELECT coalesce(max(fact_id), 0) FROM fact_catalogo) AS fact_id
FROM catalog_raw
"""

STAGED_RATINGS = f"""
SELECT type, rating, src_ord FROM catalog_raw
QUALIFY src_ord = min(src_ord) OVER (PARTITION BY {key("type")}, {key("rating")})
"""

STAGED_SEGMENTS = f"""
SELECT {SEGMENT} AS segmento, count(*) AS staged_rows
FROM (SELECT type AS tipo, duration FROM catalog_raw) GROUP BY 1
"""

EXPORT_SIZE = f"""
SELECT CASE WHEN {IS_FILM} THEN 'Movie' WHEN {IS_SERIES} THEN 'TV Show' END AS format,
       count(*) AS staged_rows, (20000 * count(*) + facts) // (2 * facts) / 100 AS percent_of_facts
FROM (SELECT type AS tipo, (SELECT nullif(count(*), 0) FROM fact_catalogo) AS facts
      FROM catalog_raw)
GROUP BY 1, facts
"""
