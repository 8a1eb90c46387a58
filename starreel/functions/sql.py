"""UDFs for use in SQL queries. They are written in SQL, so Spark inlines them into each query."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from starreel.functions.text import fold_sql, fold_value
from starreel.functions.titles import LEADING_DIGITS, MINUTE_UNIT
from starreel.schema import FILM, SERIES

FOLD_FUNCTION = "fold_text"
SEGMENT_FUNCTION = "f_clasificar_duracion"

# Duration segment labels used in reports, and the runtime bounds of a standard film in minutes.
SERIES_SEGMENT = "Serie de TV"
SHORT_FILM = "Película Corta (<90 min)"
STANDARD_FILM = "Película Estándar (90-120 min)"
LONG_FILM = "Película Larga (>120 min)"
UNKNOWN_SEGMENT = "Desconocido"
MIN_STANDARD_MINUTES = 90
MAX_STANDARD_MINUTES = 120

_MINUTES = f"double('0' || regexp_extract(duration, '{LEADING_DIGITS}', 1))"

_FOLD_DEFINITION = f"""
    (text STRING) RETURNS STRING
    RETURN {fold_sql("text")}
"""

_SEGMENT_DEFINITION = f"""
    (tipo STRING, duration STRING) RETURNS STRING
    RETURN CASE
        WHEN {fold_sql("tipo")} = '{fold_value(SERIES)}' THEN '{SERIES_SEGMENT}'
        WHEN ({fold_sql("tipo")} = '{fold_value(FILM)}'
              AND contains({fold_sql("duration")}, '{MINUTE_UNIT}')) IS NOT TRUE THEN '{UNKNOWN_SEGMENT}'
        WHEN {_MINUTES} < {MIN_STANDARD_MINUTES} THEN '{SHORT_FILM}'
        WHEN {_MINUTES} <= {MAX_STANDARD_MINUTES} THEN '{STANDARD_FILM}'
        ELSE '{LONG_FILM}'
    END
"""


def register_functions(spark: SparkSession, database: str | None = None) -> None:
    """Create or replace both UDFs in ``database``, or as temporary functions if it is omitted.

    ``fold_text(text)`` returns the warehouse's text comparison key, and
    ``f_clasificar_duracion(tipo, duration)`` returns a title's duration segment (never null).
    """
    prefix = f"FUNCTION {database}." if database else "TEMPORARY FUNCTION "
    spark.sql(f"CREATE OR REPLACE {prefix}{FOLD_FUNCTION} {_FOLD_DEFINITION}")
    spark.sql(f"CREATE OR REPLACE {prefix}{SEGMENT_FUNCTION} {_SEGMENT_DEFINITION}")


def duration_segment(title_type: str | Column, duration: str | Column) -> Column:
    """Call the duration segment UDF. Requires a prior call to :func:`register_functions`."""
    return call_function(SEGMENT_FUNCTION, title_type, duration)
