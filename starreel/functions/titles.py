"""Column expressions derived from a title's type, duration and age rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    isnotnull,
    lit,
    regexp_extract,
    try_element_at,
    when,
)

from starreel.functions.text import contains, fold, fold_value
from starreel.schema import FILM, SERIES

MINUTE_UNIT = "min"
LEADING_DIGITS = "^ *([0-9]*)"
MAX_MINUTES = 2**63 - 1

# Age ratings grouped by target audience.
AUDIENCE_RATINGS = {
    "adult": ("TV-MA", "R", "NC-17"),
    "teen": ("TV-14", "PG-13", "TV-PG", "PG"),
    "children": ("TV-Y", "TV-Y7", "G", "TV-G"),
}


def title_format(tipo: str | Column) -> Column:
    """Normalize the title type to ``Movie`` or ``TV Show``, or null for any other type."""
    key = fold(tipo)
    return when(key == fold_value(FILM), FILM).when(key == fold_value(SERIES), SERIES)


def format_counts(
    films_alias: str = "films", series_alias: str = "series"
) -> list[Column]:
    """Return film and series count aggregates over a :func:`title_format` ``format`` column."""
    fmt = col("format")
    return [
        count_if(fmt == FILM).alias(films_alias),
        count_if(fmt == SERIES).alias(series_alias),
    ]


def leading_number(text: str | Column) -> Column:
    """Parse the leading integer after any spaces, defaulting to 0 and saturating on overflow."""
    digits = concat(lit("0"), regexp_extract(text, LEADING_DIGITS, 1))
    return coalesce(digits.try_cast("bigint"), when(isnotnull(text), MAX_MINUTES))


def minutes(duration: str | Column) -> Column:
    """Parse the runtime from a duration like ``95 min``, or return null if it is not in minutes."""
    return when(contains(duration, MINUTE_UNIT), leading_number(duration))


def audience(rating: str | Column) -> Column:
    """Map an age rating to ``adult``, ``teen`` or ``children``, or null if it has no mapping."""
    map_args = [
        lit(value)
        for group, ratings in AUDIENCE_RATINGS.items()
        for rating_code in ratings
        for value in (fold_value(rating_code), group)
    ]
    return try_element_at(create_map(*map_args), fold(rating))
