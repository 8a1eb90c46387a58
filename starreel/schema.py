"""Warehouse table schemas: columns, keys and constraints.

Parquet does not enforce constraints, so they are declared once here and shared by the loads and
data quality checks.
"""

from __future__ import annotations

from dataclasses import dataclass

FILM = "Movie"
SERIES = "TV Show"

# Defaults applied during cleaning for a missing director or country, and a missing age rating.
UNKNOWN = "Unknown"
UNRATED = "UR"

# Release years outside this range are reported, but never rejected.
FIRST_PLAUSIBLE_YEAR = 1895
LAST_PLAUSIBLE_YEAR = 2026


@dataclass(frozen=True)
class Field:
    """Column definition. ``width`` is in code points; ``allowed``, if set, lists valid values."""

    name: str
    type: str = "string"
    required: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """Table definition. ``key`` identifies a row; ``natural_key`` is a dimension's business key.

    Writes cluster files by ranges of the ``clustering`` columns to enable data skipping on reads.
    """

    name: str
    fields: tuple[Field, ...]
    key: str | None = None
    natural_key: str | None = None
    clustering: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Export columns, in file order. Staging accepts any value; the widths and allowed values are
# enforced when loading into the warehouse.
SOURCE_FIELDS = (
    Field("show_id", width=20),
    Field("type", width=20, allowed=(FILM, SERIES)),
    Field("title", width=250),
    Field("director", width=150),
    Field("country", width=100),
    Field("date_added", width=50),
    Field("release_year", "int"),
    Field("rating", width=20),
    Field("duration", width=50),
    Field("listed_in", width=100),
    Field("description"),
)
SOURCE_COLUMNS = [field.name for field in SOURCE_FIELDS]

STAGING = Table(
    "catalog_raw",
    (Field("src_ord", "bigint", required=True), *SOURCE_FIELDS),
    key="src_ord",
)

CONTENT = Table(
    "dim_contenido",
    (
        Field("contenido_id", "bigint", required=True),
        Field("show_id_original", required=True, width=20),
        Field("tipo", required=True, width=20, allowed=(FILM, SERIES)),
        Field("title", required=True, width=250),
        Field("rating", required=True, width=20),
        Field("duration", width=50),
        Field("description"),
    ),
    key="contenido_id",
    natural_key="show_id_original",
)

DIRECTORS = Table(
    "dim_directores",
    (
        Field("director_id", "bigint", required=True),
        Field("director_name", required=True, width=150),
    ),
    key="director_id",
    natural_key="director_name",
)

COUNTRIES = Table(
    "dim_paises",
    (
        Field("pais_id", "bigint", required=True),
        Field("country_name", required=True, width=100),
    ),
    key="pais_id",
    natural_key="country_name",
)

GENRES = Table(
    "dim_categorias",
    (
        Field("categoria_id", "bigint", required=True),
        Field("categoria_name", required=True, width=100),
    ),
    key="categoria_id",
    natural_key="categoria_name",
)

DATES = Table(
    "dim_dates",
    (
        Field("date_id", "bigint", required=True),
        Field("fecha_real", "date", required=True),
        Field("anio_added", "int", required=True),
        Field("mes_added", "int", required=True),
        Field("mes_nombre", required=True, width=20),
        Field("trimestre", "int", required=True),
        Field("dia_semana", required=True, width=20),
    ),
    key="date_id",
    natural_key="fecha_real",
)

FACTS = Table(
    "fact_catalogo",
    (
        Field("fact_id", "bigint", required=True),
        Field("contenido_id", "bigint", required=True),
        Field("director_id", "bigint"),
        Field("pais_id", "bigint"),
        Field("categoria_id", "bigint"),
        Field("date_id", "bigint"),
        Field("release_year", "int", required=True),
    ),
    key="fact_id",
    clustering=("release_year", "contenido_id", "fact_id"),
)

# Each row in these dimensions stores an entire comma-separated list, such as "Spain, France".
LIST_DIMENSIONS = (DIRECTORS, COUNTRIES, GENRES)

# Foreign keys to these dimensions are nullable; a fact's content key is required.
OPTIONAL_DIMENSIONS = (*LIST_DIMENSIONS, DATES)

DIMENSIONS = (CONTENT, *OPTIONAL_DIMENSIONS)
STAR = (*DIMENSIONS, FACTS)

# Staging rows rejected by a load, with the rejection reason.
QUARANTINE = Table(
    "quarantine", (*STAGING.fields, Field("outcome", required=True)), key="src_ord"
)

# New and corrected titles. A record may be delivered more than once with the same feed_id.
FEED = Table(
    "catalog_feed",
    (
        Field("feed_id", "bigint", required=True),
        Field("delivery_id", "bigint", required=True),
        Field("received_at", "timestamp_ntz", required=True),
        Field("exported_at", "timestamp_ntz"),
        *SOURCE_FIELDS,
    ),
    key="feed_id",
)

# CSV exports archived line by line.
EXPORT_LINES = Table(
    "catalog_csv",
    (
        Field("line_id", "bigint", required=True),
        Field("file_name", required=True),
        Field("line_text", required=True),
    ),
    key="line_id",
)

# Each request references at most one row to delete per dimension.
REMOVAL_REQUESTS = Table(
    "removal_requests",
    (
        Field("request_id", "bigint", required=True),
        Field("requested_at", "timestamp_ntz", required=True),
        *(Field(dimension.key, "bigint") for dimension in DIMENSIONS),
    ),
    key="request_id",
)
