"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The SQL favors obvious correctness over performance, using global sorts and all-pairs comparisons.
"""

from __future__ import annotations

LIST_DIMENSIONS = (
    ("dim_directores", "director_id", "director_name"),
    ("dim_paises", "pais_id", "country_name"),
    ("dim_categorias", "categoria_id", "categoria_name"),
)
DIMENSIONS = (
    ("dim_contenido", "contenido_id", "show_id_original"),
    *LIST_DIMENSIONS,
    ("dim_dates", "date_id", "fecha_real"),
)

# Expressions that derive each list dimension's natural key from a cleaned row.
DIRECTOR_NAME = "left(director, 150)"
COUNTRY_NAME = "left(ltrim(ltrim(trim(country, ' '), ','), ' '), 100)"
GENRE_NAME = "left(trim(coalesce(listed_in, ''), ' '), 100)"

DATE_ADDED = """
    CASE WHEN regexp_full_match(trim(date_added, ' '), '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
              AND NOT contains(date_added, '0000')
         THEN try_strptime(trim(date_added, ' '), '%B %d, %Y')::DATE END"""

MINUTES = "('0' || regexp_extract(duration, '^ *([0-9]*)', 1))::HUGEINT"

DISTINCT_FEED = "(SELECT DISTINCT * FROM catalog_feed)"


def key(expr: str) -> str:
    """Build a normalized match key by stripping accents and lowercasing ``expr``."""
    return f"lower(strip_accents({expr}))"


IS_FILM = f"{key('tipo')} = 'movie'"
IS_SERIES = f"{key('tipo')} = 'tv show'"
FILMS = f"count(*) FILTER ({IS_FILM})"
SERIES = f"count(*) FILTER ({IS_SERIES})"
MISPLACED_DURATION = f"coalesce(contains({key('rating')}, 'min'), false)"

BAD_TYPE = f"{key('type')} NOT IN ('movie', 'tv show')"
TOO_LONG = """coalesce(length(show_id) > 20 OR length(title) > 250
                       OR length(rating) > 20 OR length(duration) > 50, false)"""
INVALID_CONTENT = (
    f"(show_id IS NULL OR type IS NULL OR title IS NULL OR {BAD_TYPE} OR {TOO_LONG})"
)
INVALID_FACT = f"({INVALID_CONTENT} OR release_year IS NULL)"
VERSION = f"""to_json([{key("type")}, {key("title")}, {key("rating")}, {key("duration")},
                       {key("description")}])"""

SEGMENT = f"""
    CASE WHEN {IS_SERIES} THEN 'Serie de TV'
         WHEN {IS_FILM} AND contains({key("duration")}, 'min') THEN
              CASE WHEN {MINUTES} > 120 THEN 'Película Larga (>120 min)'
                   WHEN {MINUTES} >= 90 THEN 'Película Estándar (90-120 min)'
                   ELSE 'Película Corta (<90 min)' END
         ELSE 'Desconocido' END"""


def union_all(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def fill_defaults(relation: str) -> str:
    return f"""(
        SELECT * REPLACE (coalesce(nullif(rating, ''), 'UR') AS rating,
                          coalesce(nullif(director, ''), 'Unknown') AS director,
                          coalesce(nullif(country, ''), 'Unknown') AS country)
        FROM {relation})"""


def clean_rows(relation: str) -> str:
    return fill_defaults(f"(SELECT * FROM {relation} WHERE NOT {MISPLACED_DURATION})")


def latest_records(relation: str) -> str:
    """Build a subquery that selects the latest feed record for each show_id."""
    return f"""(
        SELECT * FROM {relation} WHERE show_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {key("show_id")}
                                   ORDER BY exported_at DESC NULLS LAST, feed_id DESC) = 1)"""


LATEST_CONTENT = latest_records(
    f"(SELECT * FROM {clean_rows('catalog_feed')} WHERE NOT {INVALID_CONTENT})"
)


def distinct_members(table: str, id_column: str, name_column: str) -> str:
    """Build a subquery of distinct comma-free names, as ``member_key`` and ``member``."""
    return f"""(
        SELECT {key(name_column)} AS member_key, arg_min({name_column}, {id_column}) AS member
        FROM {table} WHERE NOT contains({name_column}, ',') GROUP BY 1)"""


def dimension_members(table: str, id_column: str, name_column: str) -> str:
    """Build a subquery that maps each dimension row's ID to its members by substring match."""
    return f"""(
        SELECT {id_column}, member, member_key
        FROM (SELECT {id_column}, {key(name_column)} AS cell FROM {table})
        JOIN {distinct_members(table, id_column, name_column)} ON contains(cell, member_key))"""


def items(table: str, id_column: str, name_column: str) -> str:
    """Build a subquery exploding each ID's list into ``item``, ``item_no`` and ``item_count``."""
    return f"""(
        WITH pieces AS (
            SELECT {id_column}, trim(unnest(string_split({name_column}, ',')), ' ') AS piece,
                   generate_subscripts(string_split({name_column}, ','), 1) AS place
            FROM {table}),
        spelled AS (
            SELECT *, min(piece) OVER (PARTITION BY {key("piece")}) AS item
            FROM pieces WHERE {key("piece")} NOT IN ('', 'unknown'))
        SELECT {id_column}, item,
               row_number() OVER (PARTITION BY {id_column} ORDER BY min(place)) AS item_no,
               count(*) OVER (PARTITION BY {id_column}) AS item_count
        FROM spelled GROUP BY {id_column}, item)"""


DIRECTOR_MEMBERS, COUNTRY_MEMBERS, GENRE_MEMBERS = (
    dimension_members(*d) for d in LIST_DIMENSIONS
)
DIRECTOR_ITEMS, COUNTRY_ITEMS, GENRE_ITEMS = (items(*d) for d in LIST_DIMENSIONS)
IS_COUNTRY = "member_key <> 'unknown' AND trim(member_key, ' ') <> ''"
