"""DuckDB SQL equivalents of :mod:`starreel.queries.loading` and the maintenance load queries."""

from __future__ import annotations

from starreel.queries.ingest_sql import STAGED_RECORDS
from starreel.queries.shared_sql import (
    BAD_TYPE,
    COUNTRY_NAME,
    DATE_ADDED,
    DIRECTOR_NAME,
    DISTINCT_FEED,
    GENRE_NAME,
    LIST_DIMENSIONS,
    MISPLACED_DURATION,
    TOO_LONG,
    INVALID_CONTENT,
    INVALID_FACT,
    VERSION,
    clean_rows,
    fill_defaults,
    key,
    latest_records,
    union_all,
)
from starreel.queries.upkeep_sql import MERGED_CONTENT

CLEAN_STAGING = f"SELECT * FROM {clean_rows('catalog_raw')}"

ROW_OUTCOMES = f"""
WITH judged AS (
    SELECT src_ord, show_id, {VERSION} AS version,
           CASE WHEN {MISPLACED_DURATION} THEN 'misplaced_duration'
                WHEN show_id IS NULL OR type IS NULL OR title IS NULL OR release_year IS NULL
                     THEN 'missing_value'
                WHEN {BAD_TYPE} THEN 'bad_type'
                WHEN {TOO_LONG} THEN 'too_long' END AS flaw
    FROM {fill_defaults("catalog_raw")})
SELECT src_ord, show_id,
       coalesce(flaw, CASE WHEN version = first_value(version) OVER sound_rows_of_id
                           THEN 'accepted' ELSE 'conflict' END) AS outcome
FROM judged
WINDOW sound_rows_of_id AS (PARTITION BY {key("show_id")}, flaw ORDER BY src_ord)
"""


def _accepted_rows_sql(staging: str) -> str:
    return f"""(
        SELECT * FROM (SELECT *, {VERSION} AS version, {DATE_ADDED} AS fecha
                       FROM {clean_rows(staging)} WHERE NOT {INVALID_FACT})
        QUALIFY version = first_value(version)
                          OVER (PARTITION BY {key("show_id")} ORDER BY src_ord))"""


def _numbered_names_sql(source: str, value_expr: str, where: str = "true") -> str:
    """Build SQL for the distinct values in ``source``: ``name_key``, first-seen ``name``, ``id``."""
    return f"""(
        SELECT name_key, arg_min(name, src_ord) AS name,
               row_number() OVER (ORDER BY min(src_ord)) AS id
        FROM (SELECT src_ord, {value_expr} AS name, {key(value_expr)} AS name_key FROM {source})
        WHERE name IS NOT NULL AND {where} GROUP BY name_key)"""


def _extended_dimension_sql(
    table: str, id_column: str, name_column: str, source: str, value_expr: str
) -> str:
    is_new_key = f"name_key NOT IN (SELECT {key(name_column)} FROM {table})"
    return f"""
        SELECT {id_column}, {name_column}, false AS added FROM {table}
        UNION ALL
        SELECT id + (SELECT coalesce(max({id_column}), 0) FROM {table}), name, true
        FROM {_numbered_names_sql(source, value_expr, is_new_key)}"""


def full_load_ctes(staging: str) -> str:
    """Build the ``WITH`` clause for a full load, ending with the ``facts`` CTE."""
    return f"""
WITH accepted AS {_accepted_rows_sql(staging)},
titles AS (
    SELECT {key("show_id")} AS show_key, arg_min(show_id, src_ord) AS show_id,
           arg_min(title, src_ord) AS title
    FROM accepted GROUP BY 1),
directors AS {_numbered_names_sql("accepted", DIRECTOR_NAME)},
countries AS {_numbered_names_sql("accepted", COUNTRY_NAME)},
genres AS {_numbered_names_sql("accepted", GENRE_NAME)},
listed AS (
    SELECT row_number() OVER (ORDER BY src_ord) AS fact_id, release_year, t.show_id, t.title,
           d.name AS director, c.name AS pais, g.name AS genero, fecha
    FROM accepted a
    JOIN titles t ON t.show_key = {key("a.show_id")}
    LEFT JOIN directors d ON d.name_key = {key("a.director")}
    LEFT JOIN countries c ON c.name_key = {key("a.country")}
    LEFT JOIN genres g ON g.name_key = {key("a.listed_in")}),
facts AS (
    SELECT * FROM listed
    QUALIFY fact_id = min(fact_id) OVER (PARTITION BY {key("title")}, director, release_year))
"""


LOADED_FACTS = full_load_ctes("catalog_raw") + "SELECT * FROM facts"

TOP_COUNTRIES_OF_EXPORTS = f"""
{full_load_ctes(STAGED_RECORDS)}
SELECT name AS pais, count(*) AS total_producciones
FROM facts JOIN countries ON contains({key("facts.pais")}, name_key)
WHERE NOT contains(name, ',') AND name_key <> 'unknown' AND trim(name, ' ') <> ''
GROUP BY name ORDER BY 2 DESC, 1 LIMIT 10
"""

SIZES_AROUND_RESTART = full_load_ctes("catalog_raw") + union_all(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_while_stopped,
               count(*) AS rows_after_restart, count(*) AS rows_after_rerun FROM {loaded}"""
    for table, loaded in {
        "dim_contenido": "titles",
        "dim_directores": "directors",
        "dim_paises": "countries",
        "dim_categorias": "genres",
        "dim_dates": "(SELECT DISTINCT fecha FROM accepted WHERE fecha IS NOT NULL)",
        "fact_catalogo": "facts",
    }.items()
)


def _lookup_sql(table: str, id_column: str, name_column: str, value_expr: str) -> str:
    return f"""(
        SELECT {key(name_column)} AS name_key, min({id_column}) AS id, arg_min({name_column}, {id_column}) AS name
        FROM ({_extended_dimension_sql(table, id_column, name_column, "accepted", value_expr)}) GROUP BY 1)"""


# Left-join ``accepted`` to the extended director (``d``), country (``c``), genre (``g``) dimensions.
_ACCEPTED_WITH_DIMENSIONS = f"""accepted a
    LEFT JOIN {_lookup_sql("dim_directores", "director_id", "director_name", DIRECTOR_NAME)} d
           ON d.name_key = {key("a.director")}
    LEFT JOIN {_lookup_sql("dim_paises", "pais_id", "country_name", COUNTRY_NAME)} c
           ON c.name_key = {key("a.country")}
    LEFT JOIN {_lookup_sql("dim_categorias", "categoria_id", "categoria_name", GENRE_NAME)} g
           ON g.name_key = {key("a.listed_in")}"""

_FEED_AS_STAGING = f"(SELECT feed_id AS src_ord, * FROM {DISTINCT_FEED})"

_UNSEEN_RECORDS = f"""(
    SELECT * FROM {_FEED_AS_STAGING}
    ANTI JOIN dim_contenido ON {key("show_id")} = {key("show_id_original")})"""

APPENDED_FACTS = f"""
WITH accepted AS {_accepted_rows_sql(_UNSEEN_RECORDS)},
new_facts AS (
    SELECT row_number() OVER (ORDER BY feed_id)
               + (SELECT coalesce(max(fact_id), 0) FROM fact_catalogo) AS fact_id,
           feed_id, show_id, release_year, d.name AS director, c.name AS pais, g.name AS genero,
           fecha, title, d.id AS director_id
    FROM {_ACCEPTED_WITH_DIMENSIONS}),
all_facts AS (
    SELECT fact_id, title, director_id, release_year FROM new_facts
    UNION ALL
    SELECT fact_id, title, director_id, release_year
    FROM fact_catalogo JOIN dim_contenido USING (contenido_id))
SELECT * EXCLUDE (title, director_id) FROM new_facts
WHERE fact_id IN (SELECT min(fact_id) FROM all_facts
                  GROUP BY {key("title")}, director_id, release_year)
"""

RETRY_OUTCOMES = f"""
WITH content AS ({MERGED_CONTENT}),
backlog AS (
    SELECT b.*, contenido_id, current_title FROM {clean_rows(_UNSEEN_RECORDS)} b
    LEFT JOIN (SELECT {key("show_id_original")} AS show_key, min(contenido_id) AS contenido_id,
                      arg_min(title, contenido_id) AS current_title
               FROM content GROUP BY 1) ON show_key = {key("show_id")}),
accepted AS (SELECT * FROM backlog WHERE contenido_id IS NOT NULL AND release_year IS NOT NULL),
new_facts AS (
    SELECT feed_id, row_number() OVER (ORDER BY feed_id)
                        + (SELECT coalesce(max(fact_id), 0) FROM fact_catalogo) AS fact_id,
           contenido_id, release_year, d.name AS director, c.name AS pais, g.name AS genero,
           {DATE_ADDED} AS fecha, current_title AS title, d.id AS director_id
    FROM {_ACCEPTED_WITH_DIMENSIONS}),
loaded AS (
    SELECT * EXCLUDE (title, director_id) FROM new_facts WHERE fact_id IN (
        SELECT min(fact_id)
        FROM (FROM new_facts UNION ALL BY NAME FROM fact_catalogo JOIN content USING (contenido_id))
        GROUP BY {key("title")}, director_id, release_year))
SELECT feed_id,
       CASE WHEN b.contenido_id IS NULL THEN 'pending' WHEN b.release_year IS NULL THEN 'rejected'
            WHEN fact_id IS NULL THEN 'duplicate' ELSE 'loaded' END AS outcome,
       loaded.* EXCLUDE (feed_id)
FROM backlog b LEFT JOIN loaded USING (feed_id)
"""

_CLEANED = clean_rows("catalog_raw")

EXTENDED_CONTENT = f"""
SELECT *, false AS added FROM dim_contenido
UNION ALL
SELECT row_number() OVER (ORDER BY src_ord)
           + (SELECT coalesce(max(contenido_id), 0) FROM dim_contenido),
       show_id, type, title, rating, duration, description, true
FROM (SELECT * FROM {_CLEANED}
      WHERE NOT {INVALID_CONTENT}
        AND {key("show_id")} NOT IN (SELECT {key("show_id_original")} FROM dim_contenido)
      QUALIFY src_ord = min(src_ord) OVER (PARTITION BY {key("show_id")}))
"""

EXTENDED_DIRECTORS = _extended_dimension_sql(
    "dim_directores", "director_id", "director_name", _CLEANED, DIRECTOR_NAME
)

EXTENDED_COUNTRIES = _extended_dimension_sql(
    "dim_paises", "pais_id", "country_name", _CLEANED, COUNTRY_NAME
)

EXTENDED_GENRES = _extended_dimension_sql(
    "dim_categorias", "categoria_id", "categoria_name", _CLEANED, GENRE_NAME
)


def _extended_dates_sql(source: str) -> str:
    return f"""
SELECT *, false AS added FROM dim_dates
UNION ALL
SELECT row_number() OVER (ORDER BY min(src_ord))
           + (SELECT coalesce(max(date_id), 0) FROM dim_dates),
       fecha, year(fecha)::INT, month(fecha)::INT, monthname(fecha), quarter(fecha)::INT,
       dayname(fecha), true
FROM (SELECT src_ord, {DATE_ADDED} AS fecha FROM {source})
WHERE fecha IS NOT NULL AND fecha NOT IN (SELECT fecha_real FROM dim_dates)
GROUP BY fecha
"""


EXTENDED_DATES = _extended_dates_sql(_CLEANED)

CORRECTED_FACTS = f"""
WITH accepted AS (
    SELECT * FROM {latest_records(f"(FROM {clean_rows(_FEED_AS_STAGING)} WHERE NOT {INVALID_FACT})")}
    SEMI JOIN dim_contenido ON {key("show_id")} = {key("show_id_original")}),
dates AS ({_extended_dates_sql("accepted")}),
winners AS (
    SELECT contenido_id, feed_id, release_year, a.title, d.id AS director_id, c.id AS pais_id,
           g.id AS categoria_id,
           (SELECT min(date_id) FROM dates WHERE fecha_real = {DATE_ADDED}) AS date_id
    FROM {_ACCEPTED_WITH_DIMENSIONS} JOIN dim_contenido ON {key("show_id")} = {key("show_id_original")}),
facts AS (
    SELECT fact_id, winners.* FROM fact_catalogo JOIN winners USING (contenido_id)
    UNION ALL BY NAME
    SELECT f.*, title FROM (FROM fact_catalogo ANTI JOIN winners USING (contenido_id)) f
    LEFT JOIN dim_contenido USING (contenido_id))
SELECT fact_id, contenido_id, feed_id, release_year, title, director_name AS director,
       country_name AS pais, categoria_name AS genero, fecha_real AS fecha
FROM facts LEFT JOIN dates USING (date_id)
LEFT JOIN ({_extended_dimension_sql(*LIST_DIMENSIONS[0], "accepted", DIRECTOR_NAME)}) USING (director_id)
LEFT JOIN ({_extended_dimension_sql(*LIST_DIMENSIONS[1], "accepted", COUNTRY_NAME)}) USING (pais_id)
LEFT JOIN ({_extended_dimension_sql(*LIST_DIMENSIONS[2], "accepted", GENRE_NAME)}) USING (categoria_id)
QUALIFY title IS NULL
     OR fact_id = min(fact_id) OVER (PARTITION BY {key("title")}, director_id, release_year)
"""

KEYED_STAGING = f"""
WITH staged AS (SELECT *, ({DATE_ADDED})::VARCHAR AS fecha FROM {_CLEANED})
SELECT row_number() OVER (ORDER BY src_ord) AS fact_id, src_ord, t.id AS contenido_id,
       d.id AS director_id, c.id AS pais_id, g.id AS categoria_id, f.id AS date_id, release_year
FROM staged
JOIN {_numbered_names_sql("staged", "show_id")} t ON t.name_key = {key("show_id")}
LEFT JOIN {_numbered_names_sql("staged", DIRECTOR_NAME)} d ON d.name_key = {key("director")}
LEFT JOIN {_numbered_names_sql("staged", COUNTRY_NAME)} c ON c.name_key = {key("country")}
LEFT JOIN {_numbered_names_sql("staged", GENRE_NAME)} g ON g.name_key = {key("listed_in")}
LEFT JOIN {_numbered_names_sql("staged", "fecha")} f ON f.name_key = fecha
"""

INSERTED_TITLES = f"SELECT * EXCLUDE (added) FROM ({EXTENDED_CONTENT}) WHERE added"

GENRES_WITH_DELIVERED = _extended_dimension_sql(
    "dim_categorias",
    "categoria_id",
    "categoria_name",
    clean_rows(_FEED_AS_STAGING),
    GENRE_NAME,
)
