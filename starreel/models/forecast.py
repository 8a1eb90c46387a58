"""Forecasting of monthly film and series additions.

Each forecast starts from the same month of the previous year and applies two adjustments:

Seasonality
    Small counts are noisy, so the latest year is blended with the seasonal pattern of all years,
    with older years weighted less. The more the two differ beyond Poisson noise, the more weight
    the latest year gets.

Growth
    A change in the yearly total is extrapolated, with damping, only if it has been sustained.
    Slowing growth is treated as a plateau.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from starreel.functions.dates import month_index, month_start
from starreel.functions.titles import title_format
from starreel.models.training import report_score
from starreel.schema import CONTENT, DATES, FILM, SERIES
from starreel.sources.tables import write_table
from starreel.warehouse import Warehouse

# The weight of a year in the seasonal pattern, relative to the following year.
YEARLY_DECAY = 0.8

# Caps the seasonal pattern's weight, so the latest year is always at least half of the blend.
SEASONALITY_WEIGHT = 0.5

# A change is sustained if it is at least this fraction of each of the two previous changes, and at
# least this many standard deviations of Poisson noise.
MIN_TREND_PERSISTENCE = 0.8
TREND_YEARS = 3
TREND_STDDEVS = 3
GROWTH_DAMPING = 0.7


def forecast_additions(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Forecast the twelve months after the last month with additions, per format, with a backtest.

    The backtest covers the twelve months ending with that month. It includes their ``actual``
    counts, and its forecasts use only earlier data.
    """
    months = _months_with_history(warehouse)
    forecasts = months.select(
        "tipo",
        month_start(col("month")).alias("month_start"),
        when(col("is_backtest"), _additions_years_ago(0)).alias("actual"),
        _forecast().alias("forecast"),
        _additions_years_ago(1).alias("year_before"),
    )
    forecasts = write_table(forecasts, f"{output_dir}/predictions")
    errors = forecasts.groupBy("tipo").agg(
        F.sum(F.abs(col("actual") - col("forecast"))).alias("total_error"),
        F.sum(F.abs(col("actual") - col("year_before"))).alias("baseline_total_error"),
    )
    report_score(errors, output_dir)
    return forecasts.drop("year_before").orderBy("tipo", "month_start")


def _months_with_history(warehouse: Warehouse) -> DataFrame:
    """Return 24 months per format, each with ``added``: a map of (format, month) to additions."""
    columns = {
        CONTENT: [title_format("tipo").alias("tipo")],
        DATES: [month_index("fecha_real").alias("month")],
    }
    monthly = (
        warehouse.facts_with(columns)
        .dropna(subset="tipo")
        .groupBy("tipo", "month")
        .count()
    )
    entry = struct(struct("tipo", "month"), "count")
    history = monthly.agg(
        F.max("month").alias("last"),
        map_from_entries(collect_list(entry)).alias("added"),
    )
    last_month = col("last")
    return (
        history.withColumn("tipo", explode(lit([FILM, SERIES])))
        .withColumn("month", explode(sequence(last_month - 11, last_month + 12)))
        .withColumn("is_backtest", col("month") <= last_month)
    )


def _additions_years_ago(years: int) -> Column:
    month_key = struct("tipo", (col("month") - 12 * years).alias("month"))
    return coalesce(try_element_at("added", month_key), lit(0))


def _sum_over_year(value: Column) -> Column:
    """Sum ``value`` over the twelve-month forecast or backtest window of each format."""
    return F.sum(value).over(Window.partitionBy("tipo", "is_backtest"))


def _decayed_history(decay: float) -> Column:
    """Sum this month's additions over prior years with exponential decay (latest weight is 1)."""
    return expr(f"""aggregate(
        filter(
            map_entries(added),
            e -> e.key.tipo = tipo AND e.key.month < month AND (month - e.key.month) % 12 = 0
        ),
        0D,
        (total, e) -> total + e.value * pow({decay}, (month - e.key.month) / 12 - 1)
    )""")


def _forecast() -> Column:
    counts = [
        _additions_years_ago(years).cast("double")
        for years in range(1, TREND_YEARS + 2)
    ]
    totals = [_sum_over_year(count) for count in counts]
    return greatest(_seasonal_count(counts[0]) * (1 + _growth_rate(totals)), lit(0.0))


def _seasonal_count(latest: Column) -> Column:
    pooled = _decayed_history(YEARLY_DECAY)
    total = _sum_over_year(latest)
    scale = try_divide(total, _sum_over_year(pooled))
    # Squared distance between the latest year and the scaled pattern, expanded into plain sums.
    distance = (
        _sum_over_year(latest * latest)
        - 2 * scale * _sum_over_year(latest * pooled)
        + scale * scale * _sum_over_year(pooled * pooled)
    )
    pattern_variance = _sum_over_year(_decayed_history(YEARLY_DECAY**2))
    noise_variance = total * (1 - 2 * scale) + scale * scale * pattern_variance
    noise_ratio = when(distance > noise_variance, try_divide(noise_variance, distance))
    noise_ratio = greatest(coalesce(noise_ratio, lit(1)), lit(0))
    return latest + SEASONALITY_WEIGHT * noise_ratio * (scale * pooled - latest)


def _growth_rate(totals: list[Column]) -> Column:
    delta, *prior_deltas = (
        current - previous for current, previous in zip(totals, totals[1:])
    )
    persistence = least(*(coalesce(try_divide(delta, d), lit(0)) for d in prior_deltas))
    is_significant = F.abs(delta) >= TREND_STDDEVS * sqrt(totals[0] + totals[1])
    rate = GROWTH_DAMPING * try_divide(delta, totals[0])
    return when(
        is_significant & (persistence >= MIN_TREND_PERSISTENCE), rate
    ).otherwise(0)
