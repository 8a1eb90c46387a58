"""Parse dates from exports and derive calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    find_in_set,
    floor,
    lit,
    lower,
    make_date,
    pmod,
    quarter,
    substring_index,
    trim,
    when,
)

from starreel.functions.columns import as_column
from starreel.schema import FIRST_PLAUSIBLE_YEAR, LAST_PLAUSIBLE_YEAR

# Exports format dates like "March 4, 2019". Month names are case-insensitive.
_DATE_PATTERN = r"\A[A-Za-z]+ [0-9]{1,2}, (?!0000)[0-9]{4}\z"
_MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"


def parse_date(text: str | Column) -> Column:
    """Trim and parse an export date, returning null for other formats and invalid dates.

    The parts are rearranged and cast, since what ``to_date`` accepts depends on session settings.
    """
    trimmed = trim(text)
    year = substring_index(trimmed, " ", -1)
    month = find_in_set(lower(substring_index(trimmed, " ", 1)), lit(_MONTHS))
    day = substring_index(substring_index(trimmed, ",", 1), " ", -1)
    return when(
        trimmed.rlike(_DATE_PATTERN), concat_ws("-", year, month, day).try_cast("date")
    )


def calendar_attributes(date: str | Column) -> dict[str, Column]:
    """Return the date dimension's attribute columns, with month and weekday names in English."""
    return {
        "anio_added": F.year(date),
        "mes_added": F.month(date),
        "mes_nombre": date_format(date, "MMMM"),
        "trimestre": quarter(date),
        "dia_semana": date_format(date, "EEEE"),
    }


def is_plausible_year(year: str | Column) -> Column:
    return as_column(year).between(FIRST_PLAUSIBLE_YEAR, LAST_PLAUSIBLE_YEAR)


def decade(year: str | Column) -> Column:
    """Round a year down to its decade, or return null if it is outside the plausible range."""
    year = as_column(year)
    return when(is_plausible_year(year), year - year % 10)


def month_index(date: str | Column) -> Column:
    """Return the number of months since January of year 0, for use in month arithmetic."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))
