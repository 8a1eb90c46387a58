"""DuckDB SQL equivalents of the queries in :mod:`starreel.queries.upkeep`."""

from __future__ import annotations

from starreel.queries.shared_sql import (
    DISTINCT_FEED,
    LATEST_CONTENT,
    INVALID_FACT,
    VERSION,
    clean_rows,
    key,
)

DELIVERY_STATUSES = f"""
WITH staged AS (SELECT delivery_id, count(*) AS staged_rows FROM {DISTINCT_FEED} GROUP BY 1),
remaining AS {clean_rows(DISTINCT_FEED)},
checked AS (
    SELECT delivery_id, count(*) AS kept, count(*) FILTER ({INVALID_FACT}) AS bad
    FROM remaining GROUP BY 1),
conflicting AS (
    SELECT delivery_id, count(*) AS conflicts
    FROM (SELECT delivery_id FROM remaining WHERE show_id IS NOT NULL
          GROUP BY delivery_id, {key("show_id")} HAVING count(DISTINCT {VERSION}) > 1)
    GROUP BY 1)
SELECT delivery_id, staged_rows, staged_rows - coalesce(kept, 0) AS dropped_rows,
       coalesce(bad, 0) AS bad_rows, coalesce(conflicts, 0) AS conflicting_ids,
       bad_rows = 0 AND conflicting_ids = 0 AS published,
       CASE WHEN published THEN coalesce(kept, 0) ELSE 0 END AS visible_rows
FROM staged LEFT JOIN checked USING (delivery_id) LEFT JOIN conflicting USING (delivery_id)
"""

MERGED_CONTENT = f"""
WITH winners AS (SELECT *, {key("show_id")} AS show_key FROM {LATEST_CONTENT}),
stored AS (SELECT *, {key("show_id_original")} AS show_key FROM dim_contenido)
SELECT * EXCLUDE (show_key), 'unchanged' AS action FROM stored ANTI JOIN winners USING (show_key)
UNION ALL
SELECT contenido_id, show_id_original, w.type, w.title, w.rating, w.duration, w.description,
       CASE WHEN [w.type, w.title, w.rating, w.duration, w.description]
                 IS DISTINCT FROM [s.tipo, s.title, s.rating, s.duration, s.description]
            THEN 'updated' ELSE 'unchanged' END
FROM stored s JOIN winners w USING (show_key)
UNION ALL
SELECT row_number() OVER (ORDER BY feed_id) + (SELECT coalesce(max(contenido_id), 0) FROM stored),
       show_id, type, title, rating, duration, description, 'inserted'
FROM winners ANTI JOIN stored USING (show_key)
"""

RATING_PERIODS = f"""
WITH versions AS (
    SELECT *, {key("show_id")} AS show_key FROM {clean_rows(DISTINCT_FEED)}
    WHERE show_id IS NOT NULL AND exported_at IS NOT NULL
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY show_key, exported_at)),
changes AS (
    SELECT * FROM versions
    QUALIFY {key("rating")} IS DISTINCT FROM
            lag({key("rating")}) OVER (PARTITION BY show_key ORDER BY exported_at))
SELECT feed_id, show_id, rating, (row_number() OVER history)::INT AS version,
       exported_at AS valid_from, lead(exported_at) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY show_key ORDER BY exported_at)
"""

FACTS_WITHOUT_DUPLICATES = f"""
SELECT fact_catalogo.* FROM fact_catalogo LEFT JOIN dim_contenido USING (contenido_id)
QUALIFY title IS NULL
     OR fact_id = min(fact_id) OVER (PARTITION BY {key("title")}, director_id, release_year)
"""


def _is_deleted(table: str, id_column: str) -> str:
    deleted_ids = f"SELECT {id_column} FROM {table} SEMI JOIN removal_requests USING ({id_column})"
    return f"{id_column} IN ({deleted_ids})"


def _null_if_deleted(table: str, id_column: str) -> str:
    return f"CASE WHEN NOT {_is_deleted(table, id_column)} THEN {id_column} END AS {id_column}"


FACTS_AFTER_WITHDRAWALS = f"""
SELECT * FROM fact_catalogo WHERE NOT {_is_deleted("dim_contenido", "contenido_id")}
"""

FACTS_AFTER_REMOVALS = f"""
SELECT * REPLACE ({_null_if_deleted("dim_directores", "director_id")},
                  {_null_if_deleted("dim_paises", "pais_id")},
                  {_null_if_deleted("dim_categorias", "categoria_id")},
                  {_null_if_deleted("dim_dates", "date_id")})
FROM fact_catalogo
"""

REPAIRED_FACTS = """
SELECT fact_id, contenido_id, d.director_id, c.pais_id, g.categoria_id, t.date_id, release_year
FROM fact_catalogo f JOIN dim_contenido USING (contenido_id)
LEFT JOIN dim_directores d ON d.director_id = f.director_id
LEFT JOIN dim_paises c ON c.pais_id = f.pais_id
LEFT JOIN dim_categorias g ON g.categoria_id = f.categoria_id
LEFT JOIN dim_dates t ON t.date_id = f.date_id
"""

# The file count per year is omitted because it depends on the cluster.
FACTS_PER_RELEASE_YEAR = """
SELECT release_year, count(*) AS facts, count(DISTINCT contenido_id) AS contents,
       min(contenido_id) AS min_contenido_id, max(contenido_id) AS max_contenido_id
FROM fact_catalogo GROUP BY release_year
"""
