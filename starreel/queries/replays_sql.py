"""DuckDB SQL for the expected final output of each stream in :mod:`starreel.queries.replays`."""

from __future__ import annotations

from starreel.queries.ingest_sql import RECORDS_BY_POSITION
from starreel.queries.shared_sql import (
    DATE_ADDED,
    DIRECTOR_NAME,
    DISTINCT_FEED,
    FILMS,
    IS_COUNTRY,
    MISPLACED_DURATION,
    LATEST_CONTENT,
    SERIES,
    clean_rows,
    key,
    latest_records,
    distinct_members,
)

_RECORDS = clean_rows(DISTINCT_FEED)
_ALIGNED_RECORDS = f"(SELECT * FROM catalog_feed WHERE NOT {MISPLACED_DURATION})"

CLEAN_RECORDS = (
    f"SELECT * EXCLUDE (record_no) FROM {clean_rows(f'({RECORDS_BY_POSITION})')}"
)

FIRST_LISTINGS = f"""
SELECT feed_id, show_id, title, director, release_year FROM {_RECORDS}
WHERE title IS NOT NULL AND release_year IS NOT NULL
QUALIFY feed_id = min(feed_id) OVER (PARTITION BY {key("title")}, {key("director")}, release_year)
"""

ADDED_DIRECTORS = f"""
SELECT row_number() OVER (ORDER BY min(feed_id))
           + (SELECT coalesce(max(director_id), 0) FROM dim_directores) AS director_id,
       arg_min(name, feed_id) AS director_name, min(feed_id) AS first_feed_id
FROM (SELECT feed_id, {DIRECTOR_NAME} AS name FROM {_RECORDS})
WHERE {key("name")} NOT IN (SELECT {key("director_name")} FROM dim_directores)
GROUP BY {key("name")}
"""


def _min_id_sql(
    table: str, id_column: str, name_column: str, source_column: str
) -> str:
    return f"(SELECT min({id_column}) FROM {table} WHERE {key(name_column)} = {key(source_column)}) AS {id_column}"


RESOLVED_RECORDS = f"""
SELECT *, contenido_id IS NULL AS pending
FROM (SELECT feed_id,
             {_min_id_sql("dim_contenido", "contenido_id", "show_id_original", "show_id")},
             {_min_id_sql("dim_directores", "director_id", "director_name", "director")},
             {_min_id_sql("dim_paises", "pais_id", "country_name", "country")},
             {_min_id_sql("dim_categorias", "categoria_id", "categoria_name", "listed_in")},
             (SELECT min(date_id) FROM dim_dates WHERE fecha_real = {DATE_ADDED}) AS date_id,
             release_year
      FROM {_RECORDS})
"""

CURRENT_TITLES = f"""
SELECT feed_id, show_id, type AS tipo, title, rating, duration, description FROM {LATEST_CONTENT}
"""

LIVE_COUNTRY_SUMMARY = f"""
SELECT member AS pais, count(*) AS total_titulos,
       {FILMS} AS total_peliculas, {SERIES} AS total_series
FROM (SELECT type AS tipo, {key("country")} AS cell FROM {latest_records(_ALIGNED_RECORDS)})
JOIN {distinct_members("dim_paises", "pais_id", "country_name")} ON contains(cell, member_key)
WHERE {IS_COUNTRY} GROUP BY member
"""

DAILY_QUALITY = f"""
SELECT coalesce(exported_at, received_at)::DATE AS export_day, count(*) AS records,
       count(*) FILTER (received_at > exported_at + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (exported_at IS NULL) AS untimed,
       count(*) FILTER ({MISPLACED_DURATION}) AS misplaced_duration,
       count(*) FILTER (director IS NULL OR director = '') AS no_director,
       count(*) FILTER (country IS NULL OR country = '') AS no_country
FROM {DISTINCT_FEED} GROUP BY 1
"""
