"""Profile an export before loading it. Each profile scans the export once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from starreel.functions.text import fold, is_blank
from starreel.operators.groups import first_per_key, union_all
from starreel.plans.cleaning import broken_rule, clean, content_version
from starreel.plans.dimensions import (
    CONTENT_COLUMN_MAPPING,
    SOURCE_COLUMN,
    match_column,
    match_key,
    extract_natural_key,
    wanted_key,
)
from starreel.schema import (
    CONTENT,
    COUNTRIES,
    DATES,
    OPTIONAL_DIMENSIONS,
    STAGING,
    Table,
)
from starreel.sources.scratch import materialize

TEXT_COLUMNS = [field.name for field in STAGING.fields if field.type == "string"]


def profile_text_columns(staging: DataFrame) -> DataFrame:
    """Return null, blank, padded, list and distinct value counts and max length per text column."""
    value = col("value")
    cells = staging.unpivot([], TEXT_COLUMNS, "column_name", "value").withColumn(
        "rows", lit(1)
    )
    # Add a zero-count placeholder per column so that all columns appear even for an empty export.
    placeholders = staging.sparkSession.range(1, numPartitions=1).select(
        explode(lit(TEXT_COLUMNS)), lit(None), lit(0)
    )
    conditions = {
        "total_rows": lit(True),
        "null_rows": isnull(value),
        "blank_rows": trim(value) == "",
        "padded_rows": ~is_blank(value) & (value.startswith(" ") | value.endswith(" ")),
        "comma_rows": value.contains(","),
    }
    value_stats = (
        cells.union(placeholders)
        .groupBy("column_name", fold(value).alias("key"))
        .agg(
            *(
                F.sum(when(condition, col("rows")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.max(length(value)).alias("max_length"),
        )
    )
    return value_stats.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in conditions),
        count("key").alias("distinct_values"),
        F.max("max_length").alias("max_length"),
    )


def preview_reload_changes(staging: DataFrame, content: DataFrame) -> DataFrame:
    """Return the changes that a full load of ``staging`` would make to ``content``.

    One row per title that would be ``added``, ``changed`` or ``dropped``. Descriptions are compared
    by hash to avoid shuffling them. Text is normalized as in a load, so a title that differs only
    in case or accents is not ``changed``, although merging the feed would update it.
    """
    staged = _get_first_versions(
        staging.filter(isnull(broken_rule())), STAGING.key, "staged"
    )
    renamed_content = content.withColumnsRenamed(
        {new: old for old, new in CONTENT_COLUMN_MAPPING.items()}
    )
    change_type = (
        when(isnull("stored"), "added")
        .when(isnull("staged"), "dropped")
        .when(col("staged.version") != col("stored.version"), "changed")
    )
    return (
        staged.join(
            _get_first_versions(renamed_content, CONTENT.key, "stored"),
            "show_key",
            "full",
        )
        .select(
            coalesce("stored.show_id", "staged.show_id").alias("show_id"),
            "stored.contenido_id",
            "staged.src_ord",
            change_type.alias("change"),
        )
        .dropna(subset="change")
    )


def _get_first_versions(df: DataFrame, order_column: str, alias: str) -> DataFrame:
    version = struct(order_column, "show_id", content_version().alias("version")).alias(
        alias
    )
    versions = df.select(fold("show_id").alias("show_key"), version)
    return first_per_key(versions, ["show_key"], f"{alias}.{order_column}")


def count_lookup_misses(staging: DataFrame) -> DataFrame:
    """Count rows that would load with a null director, country, genre or date key, by cause."""
    columns = [SOURCE_COLUMN[dimension] for dimension in OPTIONAL_DIMENSIONS]
    value_counts = materialize(
        clean(staging)
        .unpivot("src_ord", columns, "column_name", "cell")
        .groupBy("column_name", "cell")
        .agg(count("*").alias("rows"), F.min("src_ord").alias("src_ord"))
    )
    unmatched = union_all(
        _find_lookup_misses(value_counts, dimension)
        for dimension in OPTIONAL_DIMENSIONS
    )
    return unmatched.groupBy("column_name", "cause").agg(
        F.sum("rows").alias("missed_rows"), F.min("src_ord").alias("first_src_ord")
    )


def _find_lookup_misses(value_counts: DataFrame, dimension: Table) -> DataFrame:
    column = SOURCE_COLUMN[dimension]
    values = value_counts.filter(col("column_name") == column).withColumnRenamed(
        "cell", column
    )
    dimension_keys = values.select(match_key(dimension, extract_natural_key(dimension)))
    with_lookup_key = values.select("*", wanted_key(dimension))
    unmatched = with_lookup_key.join(
        dimension_keys, match_column(dimension), "left_anti"
    )

    cause = when(is_blank(column), "missing")
    if dimension == DATES:
        cause = cause.otherwise("bad_date")
    else:
        if dimension == COUNTRIES:
            cause = cause.when(col(column).startswith(","), "leading_comma")
        too_long = length(column) > STAGING.field(column).width
        cause = cause.when(too_long, "too_long").otherwise("padded")
    return unmatched.select("column_name", cause.alias("cause"), "rows", "src_ord")
