"""DuckDB SQL equivalents of the queries in :mod:`starreel.queries.ingest`."""

from __future__ import annotations

from collections.abc import Callable

from starreel.queries.shared_sql import (
    COUNTRY_MEMBERS,
    DIMENSIONS,
    IS_COUNTRY,
    SEGMENT,
    key,
    union_all,
)
from starreel.schema import SOURCE_COLUMNS

_TABLES = ("catalog_raw", *(table for table, _, _ in DIMENSIONS), "fact_catalogo")

_TABLE_SIZES = union_all(
    f"SELECT '{table}' AS table_name, count(*) AS table_rows FROM {table}"
    for table in _TABLES
)

WAREHOUSE_COLUMNS = f"""
SELECT table_name, column_name, ordinal_position::INT AS ordinal,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                      ELSE lower(data_type) END AS data_type,
       CASE table_name
            WHEN 'catalog_raw' THEN column_name = 'src_ord'
            WHEN 'dim_contenido' THEN column_name NOT IN ('duration', 'description')
            WHEN 'fact_catalogo' THEN column_name IN ('fact_id', 'contenido_id', 'release_year')
            ELSE true END AS required,
       table_rows
FROM information_schema.columns JOIN ({_TABLE_SIZES}) USING (table_name)
"""

SIZES_AROUND_RESET = f"""
SELECT table_name, table_rows AS rows_before,
       CASE table_name WHEN 'catalog_raw' THEN table_rows ELSE 0 END AS rows_after,
       count(*)::INT AS columns_after
FROM ({WAREHOUSE_COLUMNS}) GROUP BY table_name, table_rows
"""

TITLES_BY_LABEL = f"""
WITH titled AS (
    SELECT *, fact_id = min(fact_id) OVER listing AS stays
    FROM fact_catalogo JOIN dim_contenido USING (contenido_id)
    WINDOW listing AS (PARTITION BY {key("title")}, director_id, release_year))
SELECT object_name, label, count(*) AS titles_before, count(*) FILTER (stays) AS titles_after
FROM (SELECT 'v_catalogo_completo' AS object_name, tipo AS label, stays FROM titled
      UNION ALL SELECT 'f_clasificar_duracion', {SEGMENT}, stays FROM titled
      UNION ALL SELECT 'v_resumen_paises', member, stays
                FROM titled JOIN {COUNTRY_MEMBERS} USING (pais_id) WHERE {IS_COUNTRY})
GROUP BY 1, 2
"""

SPLIT_LINES = """(
    SELECT file_name, fields,
           row_number() OVER file - 1 AS record_no,
           [lower(name) FOR name IN first_value(fields) OVER file] AS header
    FROM (SELECT file_name, line_id,
                 [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
                  FOR raw IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
                 ] AS fields
          FROM catalog_csv)
    WINDOW file AS (PARTITION BY file_name ORDER BY line_id))"""


def _mapped_records_sql(get_position: Callable[[str], object]) -> str:
    select_list = ", ".join(
        f"nullif(fields[{get_position(name)}], '\\N') AS {name}"
        for name in SOURCE_COLUMNS
    )
    return f"""
        SELECT * REPLACE (CASE WHEN regexp_full_match(release_year, '[+-]?[0-9]+')
                               THEN try_cast(release_year AS INT) END AS release_year)
        FROM (SELECT file_name, record_no, {select_list} FROM {SPLIT_LINES} WHERE record_no > 0)"""


RECORDS_BY_POSITION = _mapped_records_sql(lambda name: SOURCE_COLUMNS.index(name) + 1)

RECORDS_BY_HEADER = _mapped_records_sql(lambda name: f"list_position(header, '{name}')")

STAGED_RECORDS = f"""(
    SELECT row_number() OVER (ORDER BY file_name, record_no) AS src_ord, *
    FROM ({RECORDS_BY_POSITION}))"""

RELOADED_STAGING = f"SELECT src_ord, show_id, type, title FROM {STAGED_RECORDS}"
