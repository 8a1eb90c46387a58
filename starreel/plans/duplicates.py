"""Detection and removal of duplicate title listings.

A *listing* is identified by title, director list and release year. Content type is ignored, and
null directors compare as equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from starreel.functions.text import fold, default_if_empty
from starreel.operators.edits import find_one_edit_pairs
from starreel.operators.graphs import connected_components
from starreel.operators.groups import (
    first_per_key,
    find_duplicate_rows,
    find_duplicate_keys,
)
from starreel.operators.joins import Lookup, lookup, apply_lookups
from starreel.schema import CONTENT, FACTS, UNKNOWN
from starreel.sources.scratch import materialize, materialize_all
from starreel.sources.store import Store
from starreel.warehouse import Warehouse

LISTING_KEY_COLUMNS = ("title_key", "director_id", "release_year")

# Shorter titles often differ by one character, so fuzzy matching gives too many false positives.
MIN_FUZZY_TITLE_LENGTH = 5


def title_key() -> Column:
    return fold("title").alias("title_key")


def staged_listing_key() -> Column:
    """Build a string listing key for staging or feed rows, which have no surrogate keys yet."""
    director = fold(default_if_empty("director", UNKNOWN))
    return to_json(array(fold("title"), director, col("release_year").cast("string")))


def with_title_key(facts: DataFrame, content: DataFrame) -> DataFrame:
    """Add ``title_key`` to each fact, or null if it has no matching content row."""
    return lookup(
        facts, content.select(CONTENT.key, title_key()), CONTENT.key, row_id=FACTS.key
    )


def first_listings(keyed_facts: DataFrame) -> DataFrame:
    """Deduplicate facts, keeping the first per listing and all those with a null ``title_key``."""
    untitled_fact_id = when(isnull("title_key"), col(FACTS.key)).alias("untitled")
    value_columns = [name for name in FACTS.columns if name not in LISTING_KEY_COLUMNS]
    first_values = [min_by(name, FACTS.key).alias(name) for name in value_columns]
    return (
        keyed_facts.groupBy(*LISTING_KEY_COLUMNS, untitled_fact_id)
        .agg(*first_values)
        .select(FACTS.columns)
    )


def find_duplicate_fact_ids(keyed_facts: DataFrame) -> DataFrame:
    """Return the ``fact_id`` of each duplicate that :func:`first_listings` drops."""
    candidates = _find_duplicate_candidates(
        keyed_facts.select(FACTS.key, *LISTING_KEY_COLUMNS).dropna(subset="title_key")
    )
    candidates = candidates.select(
        FACTS.key, struct(*LISTING_KEY_COLUMNS).alias("listing")
    )
    first_ids = materialize(
        find_duplicate_keys(candidates, "listing", FACTS.key, first="first")
    )
    duplicates = lookup(candidates, first_ids, "listing", row_id=FACTS.key, how="inner")
    return duplicates.filter(col(FACTS.key) > col("first")).select(FACTS.key)


def duplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Return facts that duplicate an earlier listing, with ``numero_fila`` as the occurrence number."""
    facts = warehouse.facts_with_content("title").select("*", title_key())
    candidates = _find_duplicate_candidates(
        facts.select(FACTS.key, "title", *LISTING_KEY_COLUMNS)
    )
    duplicates = find_duplicate_rows(
        candidates, LISTING_KEY_COLUMNS, FACTS.key, "numero_fila"
    )
    return duplicates.select("fact_id", "title", "numero_fila")


def _find_duplicate_candidates(facts: DataFrame) -> DataFrame:
    """Prefilter to the few facts that share a listing hash, aggregating on the hash alone."""
    hashed = materialize(facts.withColumn("hash", xxhash64(*LISTING_KEY_COLUMNS)))
    duplicate_hashes = materialize(
        hashed.groupBy("hash").count().filter("count > 1").drop("count")
    )
    return lookup(
        hashed, duplicate_hashes, "hash", row_id=FACTS.key, how="left_semi"
    ).drop("hash")


def remove_duplicate_facts(store: Store, content: DataFrame) -> None:
    """Deduplicate stored facts, keeping the first per listing. Keys and dimensions are unchanged."""
    with store.transaction() as draft:
        draft.replace(FACTS, first_listings(with_title_key(draft.read(FACTS), content)))


def find_near_duplicate_listings(warehouse: Warehouse) -> DataFrame:
    """Find listing pairs with the same director and year whose titles have an edit distance of one.

    Each listing is identified by its first fact. All pairs are found, even for the directors with
    the most titles.
    """
    facts = (
        warehouse.facts_with_content("title")
        .select("fact_id", "title", title_key(), "director_id", "release_year")
        .filter(length("title_key") >= MIN_FUZZY_TITLE_LENGTH)
    )
    listings = materialize(first_per_key(facts, LISTING_KEY_COLUMNS, "fact_id"))
    titles = listings.select("fact_id", "title")
    return (
        find_one_edit_pairs(
            listings, "fact_id", "title_key", within=["director_id", "release_year"]
        )
        .toDF("fact_id", "other_fact_id")
        .join(titles.toDF("other_fact_id", "other_title"), "other_fact_id")
        .join(titles, "fact_id")
        .select("fact_id", "other_fact_id", "title", "other_title")
    )


def cluster_staged_rows(staging: DataFrame) -> DataFrame:
    """Cluster staged rows that are transitively linked by a shared show_id or listing.

    Each row gets its cluster's lowest ``src_ord`` as ``cluster_id``, along with ``cluster_size``.
    Rows that share a key are first aggregated to one representative (``anchor``). The graph only
    links representatives, so exact duplicates do not increase its size.
    """
    has_listing_key = (col("title") != "") & isnotnull("release_year")
    keyed = materialize(
        staging.select(
            "src_ord",
            when(col("show_id") != "", fold("show_id")).alias("show"),
            when(has_listing_key, staged_listing_key()).alias("listing"),
        )
    )
    duplicate_shows, duplicate_listings = materialize_all(
        find_duplicate_keys(keyed, "show", "src_ord", first="source"),
        find_duplicate_keys(keyed, "listing", "src_ord", first="target"),
    )
    linked = apply_lookups(
        keyed,
        [Lookup(duplicate_shows, "show"), Lookup(duplicate_listings, "listing")],
        row_id="src_ord",
    ).select(
        "src_ord", "source", "target", coalesce("source", "target").alias("anchor")
    )
    linked = materialize(linked.dropna(subset="anchor"))

    components = connected_components(linked.dropna()).toDF("anchor", "component")
    members = lookup(linked, components, "anchor", row_id="src_ord").select(
        "src_ord", coalesce("component", "anchor").alias("cluster_id")
    )
    cluster_sizes = materialize(members.groupBy("cluster_id").count())
    members = lookup(members, cluster_sizes, "cluster_id", row_id="src_ord")
    return keyed.join(members, "src_ord", "left").select(
        "src_ord",
        coalesce("cluster_id", "src_ord").alias("cluster_id"),
        coalesce("count", lit(1)).alias("cluster_size"),
    )
