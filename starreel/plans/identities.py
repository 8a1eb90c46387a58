"""Entity resolution for director names.

Four rules generate candidate matches between a *variant* and a *full* name:

``misspelled``
    The names have an edit distance of one. The name with fewer works is the variant.
``double_barrelled``
    ``Ana Ruiz-Soto`` for ``Ana Ruiz`` or ``Ana Soto``.
``shortened``
    ``Ana Ruiz``, ``A. Ruiz``, ``Ruiz`` or ``Ana`` for ``Ana Maria Ruiz``. A short name with more
    works than the long one is treated as a separate name.
``cut``
    The name appears truncated: it occurs only at the end of lists that reach the column width,
    and is a prefix of the full name.

Every rule is an equi-join on a derived blocking key, which avoids an all-pairs comparison.

A false merge is more harmful than a missed variant, so candidates are checked against the fact
table: two names are *related* if they have works in the same genre and country. A variant is
linked to a full name if that is its only candidate and the variant is long enough to be
distinctive, or if that is its only related candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    length,
    lit,
    max_by,
    min_by,
    regexp_replace,
    sequence,
    struct,
    substring,
    substring_index,
    xxhash64,
)

from starreel.functions.lists import item_key, item_keys
from starreel.operators.edits import find_one_edit_pairs
from starreel.operators.graphs import connected_components
from starreel.operators.groups import union_all
from starreel.operators.joins import Lookup, lookup, apply_lookups
from starreel.plans.credits import DimensionItems
from starreel.schema import COUNTRIES, DIRECTORS, FACTS, GENRES
from starreel.sources.scratch import materialize, materialize_all
from starreel.warehouse import Warehouse

# A variant at least this long is unlikely to match another person's name by chance.
MIN_DISTINCTIVE_LENGTH = 12

# Edit-distance and prefix matches are unreliable below this length.
MIN_FUZZY_NAME_LENGTH = 6


def resolve_directors(
    warehouse: Warehouse,
    min_distinctive_length: int = MIN_DISTINCTIVE_LENGTH,
    min_fuzzy_length: int = MIN_FUZZY_NAME_LENGTH,
) -> DataFrame:
    """Return one row per director name, with the canonical ``person`` it resolves to.

    ``works`` counts the facts under this name, and ``person_works`` counts the distinct facts under
    any of the person's ``names``. The canonical name is the untruncated name with the most works.
    ``rule`` is the matching rule that identified a variant, and is null for other names.

    A variant of at least ``min_distinctive_length`` characters matches its only candidate even
    without related works. Names shorter than ``min_fuzzy_length`` are excluded from misspelling
    and truncation matching.
    """
    exploded_names = materialize(_explode_director_names(warehouse))
    names = materialize(
        exploded_names.groupBy("name")
        .agg(F.sum("facts").alias("works"), bool_and("is_cut").alias("is_cut"))
        .join(
            DimensionItems(warehouse, DIRECTORS).spellings().toDF("name", "director"),
            "name",
        )
    )
    candidates = materialize(_generate_candidate_pairs(names, min_fuzzy_length))
    flagged_candidates = materialize(
        _flag_related_candidates(candidates, exploded_names, warehouse)
    )
    links = materialize(_resolve_links(flagged_candidates, min_distinctive_length))

    clusters = connected_components(
        links.selectExpr("variant AS source", "full AS target")
    )
    clusters = clusters.toDF("name", "group")
    name_priority = struct("is_cut", -col("works"), length("name"), "director")
    persons = (
        names.join(clusters, "name")
        .groupBy("group")
        .agg(
            min_by("director", name_priority).alias("person"), count("*").alias("names")
        )
    )
    work_counts = (
        lookup(exploded_names, clusters, "name", row_id=DIRECTORS.key, how="inner")
        .dropDuplicates(["group", DIRECTORS.key])
        .groupBy("group")
        .agg(F.sum("facts").alias("person_works"))
    )
    merged = lookup(
        clusters,
        materialize(persons.join(work_counts, "group")),
        "group",
        row_id="name",
    )
    merged = merged.join(links.selectExpr("variant AS name", "rule"), "name", "left")
    return names.join(merged, "name", "left").select(
        "director",
        coalesce("person", "director").alias("person"),
        "rule",
        "works",
        coalesce("person_works", "works").alias("person_works"),
        coalesce("names", lit(1)).alias("names"),
    )


def _explode_director_names(warehouse: Warehouse) -> DataFrame:
    """Explode each director list into one row per normalized name, with the list's fact count."""
    director_list = col(DIRECTORS.natural_key)
    is_max_width = length(director_list) == DIRECTORS.field(DIRECTORS.natural_key).width
    is_last = col("name") == item_key(substring_index(director_list, ",", -1))
    return (
        warehouse[DIRECTORS]
        .join(warehouse.fact_counts(DIRECTORS.key), DIRECTORS.key, "left")
        .fillna({"facts": 0})
        .withColumn("name", explode(item_keys(director_list)))
        .select(
            DIRECTORS.key, "name", "facts", (is_max_width & is_last).alias("is_cut")
        )
    )


def _generate_candidate_pairs(names: DataFrame, min_length: int) -> DataFrame:
    complete_names = names.filter("NOT is_cut")
    pairs_by_rule = {
        "misspelled": _match_misspelled_names(complete_names, min_length),
        "double_barrelled": _match_compound_surnames(complete_names),
        "shortened": _match_shortened_names(complete_names),
        "cut": _match_truncated_names(
            names.filter("is_cut"), complete_names, min_length
        ),
    }
    candidates = union_all(
        pairs.select("variant", "full", lit(rule).alias("rule"))
        for rule, pairs in pairs_by_rule.items()
    )
    return candidates.groupBy("variant", "full").agg(F.min("rule").alias("rule"))


def _match_misspelled_names(names: DataFrame, min_length: int) -> DataFrame:
    # Skip names with digits: a different number, as with two studios or units, is not a typo.
    is_eligible = (length("name") >= min_length) & ~col("name").rlike("[0-9]")
    priorities = names.select("name", struct("works", -length("name"), "name"))
    return (
        find_one_edit_pairs(
            names.filter(is_eligible).withColumn("id", col("name")), "id", "name"
        )
        .join(priorities.toDF("left_id", "one"), "left_id")
        .join(priorities.toDF("right_id", "other"), "right_id")
        .selectExpr(
            "least(one, other).name AS variant", "greatest(one, other).name AS full"
        )
    )


def _match_compound_surnames(names: DataFrame) -> DataFrame:
    pattern = r"^(.+ )([^ -]+)-([^ -]+)$"
    single_surname_forms = [
        regexp_replace("name", pattern, replacement) for replacement in ("$1$2", "$1$3")
    ]
    return (
        names.filter(col("name").rlike(pattern))
        .select(
            col("name").alias("variant"),
            explode(array(*single_surname_forms)).alias("full"),
        )
        .join(names.selectExpr("name AS full"), "full")
    )


def _match_shortened_names(names: DataFrame) -> DataFrame:
    first = substring_index("name", " ", 1)
    last = substring_index("name", " ", -1)
    initial = substring("name", 1, 1)
    short_forms = [
        first,
        last,
        concat_ws(" ", first, last),
        concat_ws(". ", initial, last),
    ]
    aliases = array_remove(array(*short_forms), col("name"))
    shortened = names.withColumn("variant", explode(aliases))
    variants = names.selectExpr("name AS variant", "works AS variant_works")
    matches = lookup(shortened, variants, "variant", row_id="name", how="inner")
    return matches.filter("variant_works <= works").withColumnRenamed("name", "full")


def _match_truncated_names(
    truncated_names: DataFrame, complete_names: DataFrame, min_length: int
) -> DataFrame:
    prefix_lengths = sequence(lit(min_length), length("name") - 1)
    prefixes = (
        complete_names.filter(length("name") > min_length)
        .withColumn("length", explode(prefix_lengths))
        .selectExpr("left(name, length) AS variant", "name AS full")
    )
    variants = materialize(truncated_names.selectExpr("name AS variant"))
    return lookup(prefixes, variants, "variant", row_id="full", how="inner")


def _flag_related_candidates(
    candidates: DataFrame, exploded_names: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Flag candidate pairs as ``related`` if both names have works in the same genre and country.

    Each name's (country, genre) pairs are collected into one set, whose size is bounded by the
    country and genre dimensions.
    """
    candidate_names = candidates.select(
        explode(array("variant", "full")).alias("name")
    ).distinct()
    candidate_lists = lookup(
        exploded_names,
        materialize(candidate_names),
        "name",
        row_id=DIRECTORS.key,
        how="left_semi",
    )
    fact_keys = warehouse[FACTS].select(
        FACTS.key, DIRECTORS.key, COUNTRIES.key, GENRES.key
    )
    lookup_tables = materialize_all(
        candidate_lists.select(DIRECTORS.key, "name"),
        DimensionItems(warehouse, COUNTRIES).lists("countries"),
        DimensionItems(warehouse, GENRES).lists("genres"),
    )
    lookups = [Lookup(table, table.columns[0], "inner") for table in lookup_tables]
    country_genre_sets = materialize(
        apply_lookups(fact_keys, lookups, row_id=FACTS.key)
        .withColumn("country", explode("countries"))
        .withColumn("genre", explode("genres"))
        .groupBy("name")
        .agg(collect_set(xxhash64("country", "genre")).alias("fields"))
    )
    pair_lookups = [
        Lookup(country_genre_sets.toDF(side, f"{side}_fields"), side)
        for side in ("full", "variant")
    ]
    related_expr = "int(arrays_overlap(full_fields, variant_fields) IS TRUE) AS related"
    hashed_candidates = candidates.withColumn("proposal", F.hash("variant", "full"))
    return apply_lookups(hashed_candidates, pair_lookups, row_id="proposal").selectExpr(
        *candidates.columns, related_expr
    )


def _resolve_links(candidates: DataFrame, min_distinctive_length: int) -> DataFrame:
    """Select matches in two passes, so candidates merged in the first count as one in the second."""
    first_pass = _select_accepted_matches(
        candidates, min_distinctive_length
    ).selectExpr("variant AS full", "full AS target")
    merged_candidates = (
        lookup(candidates, materialize(first_pass), "full", row_id="variant")
        .groupBy("variant", coalesce("target", "full").alias("full"))
        .agg(F.min("rule").alias("rule"), F.max("related").alias("related"))
    )
    return _select_accepted_matches(merged_candidates, min_distinctive_length)


def _select_accepted_matches(
    candidates: DataFrame, min_distinctive_length: int
) -> DataFrame:
    per_variant = candidates.groupBy("variant").agg(
        count("*").alias("proposed"),
        F.sum("related").alias("related"),
        max_by(struct("full", "rule"), "related").alias("best"),
    )
    is_unambiguous = (col("proposed") == 1) & (
        length("variant") >= min_distinctive_length
    )
    return per_variant.filter(is_unambiguous | (col("related") == 1)).select(
        "variant", "best.*"
    )
