"""DuckDB SQL equivalents of the queries in :mod:`starreel.queries.quality`."""

from __future__ import annotations

from starreel.queries.shared_sql import (
    BAD_TYPE,
    COUNTRY_NAME,
    DATE_ADDED,
    DIMENSIONS,
    DIRECTOR_NAME,
    GENRE_NAME,
    INVALID_FACT,
    VERSION,
    clean_rows,
    key,
    union_all,
)

_MAX_LENGTHS = {
    "show_id": 20,
    "type": 20,
    "title": 250,
    "director": 150,
    "country": 100,
    "date_added": 50,
    "rating": 20,
    "duration": 50,
    "listed_in": 100,
}

MISSING_VALUES = union_all(
    f"SELECT src_ord, '{name}' AS column_name, show_id FROM catalog_raw WHERE {name} IS NULL"
    for name in ("show_id", "type", "title", "release_year")
)

UNKNOWN_TYPES = f"SELECT src_ord, show_id, type FROM catalog_raw WHERE {BAD_TYPE}"

OVERLONG_VALUES = union_all(
    f"""SELECT src_ord, '{name}' AS column_name, length({name})::INT AS actual_length,
               {max_length} AS max_length
        FROM catalog_raw WHERE length({name}) > {max_length}"""
    for name, max_length in _MAX_LENGTHS.items()
)

DUPLICATE_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               min({column}::VARCHAR) AS key_value, count(*) AS occurrences
        FROM {table} WHERE {column} IS NOT NULL
        GROUP BY {key(f"{column}::VARCHAR")} HAVING count(*) > 1"""
    for table, *columns in (
        *DIMENSIONS,
        ("fact_catalogo", "fact_id"),
        ("catalog_raw", "show_id"),
    )
    for column in columns
)

ORPHANED_KEYS = union_all(
    f"""SELECT fact_id, '{column}' AS column_name, {column} AS missing_id
        FROM fact_catalogo ANTI JOIN {table} USING ({column}) WHERE {column} IS NOT NULL"""
    for table, column, _ in DIMENSIONS
)

IMPLAUSIBLE_YEARS = """
SELECT fact_id, title, release_year,
       CASE WHEN release_year < 1895 THEN 'too_early' ELSE 'too_late' END AS side
FROM fact_catalogo LEFT JOIN dim_contenido USING (contenido_id)
WHERE release_year NOT BETWEEN 1895 AND 2026
"""

UNREFERENCED_ROWS = union_all(
    f"""SELECT '{table}' AS table_name, {id_column} AS row_id, {natural_key}::VARCHAR AS natural_key
        FROM {table} ANTI JOIN fact_catalogo USING ({id_column})"""
    for table, id_column, natural_key in DIMENSIONS
)

TEXT_PROFILE = union_all(f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({name} IS NULL) AS null_rows,
               count(*) FILTER (trim({name}, ' ') = '') AS blank_rows,
               count(*) FILTER (trim({name}, ' ') NOT IN ('', {name})) AS padded_rows,
               count(*) FILTER (contains({name}, ',')) AS comma_rows,
               count(DISTINCT {key(name)}) AS distinct_values,
               max(length({name}))::INT AS max_length
        FROM catalog_raw""" for name in (*_MAX_LENGTHS, "description"))

_UNMATCHED_NAMES = union_all(
    f"""SELECT '{column}' AS column_name, {column} AS cell, {_MAX_LENGTHS[column]} AS width, src_ord
        FROM staged
        WHERE {column} IS NULL OR {key(column)} NOT IN (SELECT {key(value_expr)} FROM staged)"""
    for column, value_expr in (
        ("director", DIRECTOR_NAME),
        ("country", COUNTRY_NAME),
        ("listed_in", GENRE_NAME),
    )
)

LOOKUP_MISSES = f"""
WITH staged AS {clean_rows("catalog_raw")}
SELECT column_name,
       CASE WHEN cell IS NULL OR trim(cell, ' ') = '' THEN 'missing'
            WHEN column_name = 'date_added' THEN 'bad_date'
            WHEN column_name = 'country' AND cell LIKE ',%' THEN 'leading_comma'
            WHEN length(cell) > width THEN 'too_long'
            ELSE 'padded' END AS cause,
       count(*) AS missed_rows, min(src_ord) AS first_src_ord
FROM ({_UNMATCHED_NAMES}
      UNION ALL
      SELECT 'date_added', date_added, NULL, src_ord FROM staged WHERE {DATE_ADDED} IS NULL)
GROUP BY 1, 2
"""

RELOAD_CHANGES = f"""
WITH staged AS (
    SELECT show_id, src_ord, {key("show_id")} AS show_key, {VERSION} AS version
    FROM {clean_rows("catalog_raw")} WHERE NOT {INVALID_FACT}
    QUALIFY src_ord = min(src_ord) OVER (PARTITION BY show_key)),
stored AS (
    SELECT show_id, contenido_id, {key("show_id")} AS show_key, {VERSION} AS version
    FROM (SELECT *, show_id_original AS show_id, tipo AS type FROM dim_contenido)
    QUALIFY contenido_id = min(contenido_id) OVER (PARTITION BY show_key))
SELECT coalesce(stored.show_id, staged.show_id) AS show_id, contenido_id, src_ord,
       CASE WHEN contenido_id IS NULL THEN 'added' WHEN src_ord IS NULL THEN 'dropped'
            ELSE 'changed' END AS change
FROM staged FULL JOIN stored USING (show_key) WHERE staged.version IS DISTINCT FROM stored.version
"""

DUPLICATE_FACTS = f"""
SELECT fact_id, title,
       count(*) OVER (PARTITION BY {key("title")}, director_id, release_year
                      ORDER BY fact_id) AS numero_fila
FROM fact_catalogo JOIN dim_contenido USING (contenido_id)
QUALIFY numero_fila > 1
"""

# DuckDB's levenshtein counts bytes, so check for a single edit explicitly on code points.
NEAR_DUPLICATE_LISTINGS = f"""
WITH listings AS (
    SELECT {key("title")} AS text, director_id, release_year,
           min(fact_id) AS fact_id, arg_min(title, fact_id) AS title
    FROM fact_catalogo JOIN dim_contenido USING (contenido_id)
    GROUP BY 1, 2, 3 HAVING length(text) >= 5)
SELECT a.fact_id, b.fact_id AS other_fact_id, a.title, b.title AS other_title
FROM listings a JOIN listings b
  ON a.director_id IS NOT DISTINCT FROM b.director_id AND a.release_year = b.release_year
 AND a.fact_id < b.fact_id AND abs(length(a.text) - length(b.text)) <= 1
WHERE list_bool_or([
    left(a.text, i) = left(b.text, i)
    AND (substr(a.text, i + 2) IN (substr(b.text, i + 1), substr(b.text, i + 2))
         OR substr(a.text, i + 1) = substr(b.text, i + 2))
    FOR i IN range(length(a.text) + 1)])
"""

STAGED_CLUSTERS = f"""
WITH RECURSIVE shared AS (
    SELECT src_ord, 'id ' || {key("show_id")} AS link FROM catalog_raw WHERE show_id <> ''
    UNION ALL
    SELECT src_ord, to_json([{key("title")}, {key("coalesce(nullif(director, ''), 'Unknown')")},
                             release_year::VARCHAR])::VARCHAR
    FROM catalog_raw WHERE title <> '' AND release_year IS NOT NULL),
spokes AS (SELECT src_ord AS a, min(src_ord) OVER (PARTITION BY link) AS b FROM shared),
edges AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reach(origin, src_ord) AS (
    SELECT src_ord, src_ord FROM catalog_raw WHERE src_ord NOT IN (SELECT a FROM edges WHERE b < a)
    UNION
    SELECT origin, b FROM reach JOIN edges ON a = src_ord WHERE b > origin)
SELECT src_ord, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY src_ord
"""
