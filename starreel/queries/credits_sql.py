"""DuckDB reference queries for :mod:`starreel.queries.credits`."""

from __future__ import annotations

from starreel.queries.shared_sql import (
    COUNTRY_ITEMS,
    DIRECTOR_ITEMS,
    FILMS,
    GENRE_ITEMS,
    LIST_DIMENSIONS,
    SERIES,
    items,
    key,
    dimension_members,
    union_all,
)

SUBSTRING_BRIDGE = union_all(
    f"""WITH cells AS (SELECT {key_col} AS id, {name_col} AS name, {key(name_col)} AS text FROM {table})
        SELECT '{table}' AS table_name, cell.id AS cell_id, single.id AS member_id,
               single.name AS member_name
        FROM cells cell JOIN cells single ON contains(cell.text, single.text)
        WHERE NOT contains(single.name, ',')"""
    for table, key_col, name_col in LIST_DIMENSIONS
)

ITEM_BRIDGE = union_all(
    f"""SELECT fact_id, '{table}' AS table_name, item, item_no::INT AS item_no,
               1 / item_count AS weight
        FROM fact_catalogo JOIN {items(table, key_col, name_col)} USING ({key_col})"""
    for table, key_col, name_col in LIST_DIMENSIONS
)

CREDIT_AUDIT = union_all(
    f"""WITH listed AS (
            SELECT item, count(fact_id) AS listed_facts
            FROM {items(table, key_col, name_col)} LEFT JOIN fact_catalogo USING ({key_col}) GROUP BY 1),
        credited AS (
            SELECT member_key, count(fact_id) AS facts
            FROM {dimension_members(table, key_col, name_col)} LEFT JOIN fact_catalogo USING ({key_col}) GROUP BY 1)
        SELECT '{table}' AS table_name, item, listed_facts, member_key IS NOT NULL AS reportable,
               coalesce(facts, 0) AS credited_facts
        FROM listed LEFT JOIN credited ON member_key = {key("item")}"""
    for table, key_col, name_col in LIST_DIMENSIONS
)

COUNTRY_GENRE_MATRIX = f"""
WITH credits AS (
    SELECT fact_id, c.item AS country, g.item AS genre
    FROM fact_catalogo JOIN {COUNTRY_ITEMS} c USING (pais_id)
    JOIN {GENRE_ITEMS} g USING (categoria_id)),
countries AS (SELECT country, count(DISTINCT fact_id) AS facts FROM credits GROUP BY 1)
SELECT country, genre, count(*) AS titles, count(*) / facts AS share,
       rank() OVER (PARTITION BY country ORDER BY count(*) DESC) AS genre_rank
FROM credits JOIN countries USING (country) GROUP BY country, genre, facts
"""


def _credits_and_pairs_ctes(items_sql: str, join_key: str) -> str:
    return f"""
credits AS (SELECT fact_id, item, item_count FROM fact_catalogo JOIN {items_sql} USING ({join_key})),
pairs AS (
    SELECT a.item, b.item AS other, count(*) AS together
    FROM credits a JOIN credits b USING (fact_id) WHERE a.item <> b.item GROUP BY 1, 2)"""


COPRODUCTION_RATES = f"""
WITH {_credits_and_pairs_ctes(COUNTRY_ITEMS, "pais_id")},
totals AS (
    SELECT item, count(*) AS titles, count(*) FILTER (item_count = 1) AS alone,
           count(*) FILTER (item_count > 1) AS coproduced
    FROM credits GROUP BY 1),
partnered AS (
    SELECT item, count(*) AS partners, first(other ORDER BY together DESC, other) AS top_partner
    FROM pairs GROUP BY 1)
SELECT item AS country, titles, alone, coproduced, coproduced / titles AS coproduced_share,
       coalesce(partners, 0) AS partners, top_partner
FROM totals LEFT JOIN partnered USING (item)
"""

GENRE_AFFINITY = f"""
WITH {_credits_and_pairs_ctes(GENRE_ITEMS, "categoria_id")},
totals AS (SELECT item, count(*) AS facts FROM credits GROUP BY 1)
SELECT pairs.item AS genre, other AS other_genre, together, together / a.facts AS confidence,
       confidence * (SELECT count(DISTINCT fact_id) FROM credits) / b.facts AS lift
FROM pairs JOIN totals a ON a.item = pairs.item JOIN totals b ON b.item = other
"""

TOP_DIRECTORS_BY_COUNTRY = f"""
SELECT c.item AS country, d.item AS director, count(*) AS works,
       (row_number() OVER (PARTITION BY c.item ORDER BY count(*) DESC, d.item))::INT AS place
FROM fact_catalogo JOIN {COUNTRY_ITEMS} c USING (pais_id)
JOIN {DIRECTOR_ITEMS} d USING (director_id)
GROUP BY c.item, d.item QUALIFY place <= 3
"""

DIRECTOR_CAREERS = f"""
SELECT item AS director, count(*) AS works, {FILMS} AS films, {SERIES} AS series,
       count(*) FILTER (item_count > 1) AS shared_works, min(release_year) AS first_year,
       max(release_year) AS last_year, nullif(max(gap), 0) AS longest_gap
FROM (SELECT *,
             release_year - lag(release_year) OVER (PARTITION BY item ORDER BY release_year) AS gap
      FROM fact_catalogo JOIN dim_contenido USING (contenido_id)
      JOIN {DIRECTOR_ITEMS} USING (director_id)
      WHERE release_year BETWEEN 1895 AND 2026)
GROUP BY item
"""

DIRECTOR_NETWORKS = f"""
WITH RECURSIVE {_credits_and_pairs_ctes(DIRECTOR_ITEMS, "director_id")},
reach(origin, item) AS (
    SELECT item, item FROM credits WHERE item NOT IN (SELECT item FROM pairs WHERE other < item)
    UNION
    SELECT origin, other FROM reach JOIN pairs USING (item) WHERE other > origin),
placed AS (SELECT item, min(origin) AS network FROM reach GROUP BY 1)
SELECT item AS director, (SELECT count(*) FROM pairs WHERE pairs.item = placed.item) AS partners,
       network, count(*) OVER (PARTITION BY network) AS network_size
FROM placed
"""

DIRECTOR_INFLUENCE = f"""
WITH RECURSIVE {_credits_and_pairs_ctes(DIRECTOR_ITEMS, "director_id")},
weights AS (SELECT item, sum(together)::BIGINT AS total_weight FROM pairs GROUP BY 1),
scores(iteration, item, score) AS (
    SELECT 0, item, 1::DOUBLE FROM weights
    UNION ALL
    SELECT iteration + 1, other, 0.15 + 0.85 * sum(score * together / total_weight)
    FROM scores JOIN pairs USING (item) JOIN weights USING (item)
    WHERE iteration < 20 GROUP BY 1, 2)
SELECT item AS director, total_weight, score
FROM scores JOIN weights USING (item) WHERE iteration = 20
"""
