"""Country and genre co-occurrence analyses, based on exact matching of list items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    when,
)

from starreel.operators.groups import top_n_per_group
from starreel.plans.credits import DimensionItems
from starreel.schema import COUNTRIES, DIRECTORS, GENRES
from starreel.warehouse import Warehouse


def genre_profiles(warehouse: Warehouse) -> DataFrame:
    """Count ``titles`` per ``country`` and ``genre``, with their ``share`` of ``country_titles``.

    ``country_titles`` counts the country's facts that have at least one genre. Each fact adds to
    it only through its first genre, so a single aggregation yields both counts.
    """
    countries = DimensionItems(warehouse, COUNTRIES)
    genres = DimensionItems(warehouse, GENRES)
    pair_counts = (
        warehouse.fact_counts(COUNTRIES.key, GENRES.key)
        .join(countries.lists("countries"), COUNTRIES.key)
        .join(genres.lists("genres"), GENRES.key)
        .select("facts", "genres", explode("countries").alias("country"))
        .select("facts", "country", posexplode("genres").alias("position", "genre"))
        .groupBy("country", "genre")
        .agg(
            F.sum("facts").alias("titles"),
            F.sum(when(col("position") == 0, col("facts"))).alias("as_first_genre"),
        )
    )
    return (
        countries.spell(genres.spell(pair_counts, "genre"), "country")
        .withColumn(
            "country_titles",
            F.sum("as_first_genre").over(Window.partitionBy("country")),
        )
        .withColumn("share", col("titles") / col("country_titles"))
        .drop("as_first_genre")
    )


def country_genre_matrix(warehouse: Warehouse) -> DataFrame:
    """Return each genre's title count, share and rank within each country."""
    rank = F.rank().over(Window.partitionBy("country").orderBy(desc("titles")))
    return genre_profiles(warehouse).select(
        "country", "genre", "titles", "share", rank.cast("bigint").alias("genre_rank")
    )


def coproduction_rates(warehouse: Warehouse) -> DataFrame:
    """Return each country's solo and co-production counts, co-production share and top partner."""
    countries = DimensionItems(warehouse, COUNTRIES)
    solo_count = when(size("countries") == 1, col("facts")).otherwise(0)
    totals = (
        countries.counted_lists("countries")
        .withColumn("country", explode("countries"))
        .groupBy("country")
        .agg(F.sum("facts").alias("titles"), F.sum(solo_count).alias("alone"))
    )
    top_partner = min_by("partner", struct(-col("facts"), "partner"))
    partners = (
        countries.spell(countries.shared_facts("country", "partner"), "partner")
        .groupBy("country")
        .agg(count("*").alias("partners"), top_partner.alias("top_partner"))
    )
    coproduced = col("titles") - col("alone")
    return countries.spell(totals.join(partners, "country", "left"), "country").select(
        "country",
        "titles",
        "alone",
        coproduced.alias("coproduced"),
        (coproduced / col("titles")).alias("coproduced_share"),
        coalesce("partners", lit(0)).alias("partners"),
        "top_partner",
    )


def genre_affinity(warehouse: Warehouse) -> DataFrame:
    """Compute association rules between genres. A ``lift`` of 1 indicates independence."""
    genres = DimensionItems(warehouse, GENRES)
    list_counts = genres.counted_lists("genres")
    totals = (
        list_counts.withColumn("genre", explode("genres")).groupBy("genre").sum("facts")
    )
    confidence = col("facts") / col("genre_facts")
    total_facts = list_counts.agg(F.sum("facts")).scalar()
    rules = (
        genres.shared_facts("genre", "other_genre")
        .join(totals.toDF("genre", "genre_facts"), "genre")
        .join(totals.toDF("other_genre", "other_facts"), "other_genre")
        .select(
            "genre",
            "other_genre",
            col("facts").alias("together"),
            confidence.alias("confidence"),
            (confidence * total_facts / col("other_facts")).alias("lift"),
        )
    )
    return genres.spell(rules, "other_genre", "genre")


def top_directors_by_country(warehouse: Warehouse, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` directors by title count in each country, breaking ties by name."""
    countries = DimensionItems(warehouse, COUNTRIES)
    directors = DimensionItems(warehouse, DIRECTORS)
    list_columns = {
        DIRECTORS: [directors.keys("directors")],
        COUNTRIES: [countries.keys("countries")],
    }
    pair_counts = (
        warehouse.facts_with(list_columns)
        .withColumn("country", explode("countries"))
        .withColumn("director", explode("directors"))
        .groupBy("country", "director")
        .agg(count("*").alias("works"))
    )
    order = [desc("works"), "director"]
    top_directors = top_n_per_group(
        directors.spell(pair_counts, "director"), ["country"], order, top_n
    )
    return countries.spell(top_directors, "country")
