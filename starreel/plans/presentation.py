"""Format the twelve standard reports for display, with Spanish headings and sorted rows."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc, col, desc, inline, lit, struct

from starreel.operators.groups import union_all
from starreel.plans.credits import Match
from starreel.plans.report_run import REPORT_CONTENT_COLUMNS, get_standard_reports
from starreel.schema import FACTS
from starreel.session import run_concurrently
from starreel.sources.store import Snapshot, Store
from starreel.sources.tables import table_like
from starreel.warehouse import PrejoinedWarehouse, Warehouse


class ReportLayout(NamedTuple):
    """A report's sort columns (prefixed with ``-`` for descending) and column headings."""

    order: tuple[str, ...]
    headings: dict[str, str]


# Ordered by report number. Columns without a heading are omitted from the output.
REPORT_LAYOUTS = {
    "q01_type_share": ReportLayout(
        ("tipo",),
        {
            "tipo": "Tipo de Contenido",
            "total_titulos": "Total Títulos",
            "porcentaje": "Porcentaje %",
        },
    ),
    "q02_top_countries": ReportLayout(
        ("-total_producciones", "pais"),
        {"pais": "País", "total_producciones": "Total Producciones"},
    ),
    "q03_coproductions": ReportLayout(
        ("total",),
        {
            "total": "Total Contenido con Sello Español",
            "produccion_propia": "Producción 100% Española",
            "coproduccion": "Co-producción Internacional",
        },
    ),
    "q04_added_by_year": ReportLayout(
        ("-anio",), {"anio": "Año de Incorporación", "titulos": "Títulos Añadidos"}
    ),
    "q05_month_seasonality": ReportLayout(
        ("mes_numero", "mes"),
        {
            "mes": "Mes",
            "titulos": "Títulos Añadidos",
            "ranking": "Ranking de Popularidad",
        },
    ),
    "q06_top_directors": ReportLayout(
        ("-total_obras", "director"),
        {"director": "Director", "total_obras": "Total Obras en Catálogo"},
    ),
    "q07_top_genres": ReportLayout(
        ("-titulos", "genero"),
        {"genero": "Género/Categoría", "titulos": "Cantidad de Títulos"},
    ),
    "q08_runtime_by_year": ReportLayout(
        ("-anio_estreno",),
        {
            "anio_estreno": "Año de Estreno",
            "duracion_media": "Duración Media (Minutos)",
        },
    ),
    "q09_rating_mix": ReportLayout(
        ("-total", "clasificacion"),
        {
            "clasificacion": "Clasificación de Edad",
            "peliculas": "Películas",
            "series": "Series",
            "total": "Total acumulado",
        },
    ),
    "q10_market_formats": ReportLayout(
        ("-total", "pais"),
        {
            "pais": "País",
            "total_peliculas": "Total Películas",
            "total_series": "Total Series",
            "total": "Producción Total",
        },
    ),
    "q11_duration_segments": ReportLayout(
        ("-cantidad", "segmento"),
        {
            "segmento": "Segmento de Duración",
            "cantidad": "Cantidad de Contenidos",
            "estrategia": "Estrategia IT",
        },
    ),
    "q12_top_genres_by_country": ReportLayout(
        ("pais", "-total_titulos", "genero"),
        {"pais": "pais", "genero": "genero", "total_titulos": "total_titulos"},
    ),
}

DECIMAL_PLACES = {"porcentaje": 2, "duracion_media": 1}


def present_reports(
    warehouse: Warehouse, output_dir: str, match: Match = Match.SUBSTRING
) -> Snapshot:
    """Write all reports from one warehouse snapshot, atomically replacing the previous run.

    The facts are aggregated in parallel. Each final report has only a few rows and is written as
    a single file so that every tool reads them in order.
    """
    store = Store(warehouse[FACTS].sparkSession, output_dir)
    with store.transaction() as draft:
        builders = get_standard_reports(
            PrejoinedWarehouse(warehouse, REPORT_CONTENT_COLUMNS), match
        )

        def write_report(name: str) -> None:
            report = _apply_layout(builders[name](), REPORT_LAYOUTS[name])
            draft.replace(table_like(name, report), report)

        run_concurrently(
            store.spark, [partial(write_report, name) for name in REPORT_LAYOUTS]
        )
    return store.snapshot()


def unpivot_reports(snapshot: Snapshot) -> DataFrame:
    """Return each cell as a string, keyed by 1-based ``report``, ``row_no`` and ``column_no``."""

    def unpivot_report(report_no: int, name: str) -> DataFrame:
        report = snapshot.read_as_written(name)
        cells = [
            struct(
                lit(column_no).alias("column_no"),
                lit(heading).alias("heading"),
                report[heading].cast("string").alias("value"),
            )
            for column_no, heading in enumerate(report.columns, start=1)
        ]
        row_no = (col("_metadata.row_index") + 1).cast("int").alias("row_no")
        return report.select(
            lit(report_no).alias("report"), row_no, inline(array(cells))
        )

    tasks = [
        partial(unpivot_report, report_no, name)
        for report_no, name in enumerate(REPORT_LAYOUTS, start=1)
    ]
    return union_all(run_concurrently(snapshot.spark, tasks))


def _apply_layout(report: DataFrame, layout: ReportLayout) -> DataFrame:
    order = [
        desc(name[1:]) if name.startswith("-") else asc(name) for name in layout.order
    ]
    decimal_columns = {
        name: col(name).cast(f"decimal(38,{scale})")
        for name, scale in DECIMAL_PLACES.items()
        if name in layout.headings
    }
    ordered = (
        report.repartition(1).sortWithinPartitions(order).withColumns(decimal_columns)
    )
    return ordered.select(*layout.headings).toDF(*layout.headings.values())
