"""Tests for director entity resolution on synthetic names with deliberate typos and truncation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from starreel.plans.identities import resolve_directors
from starreel.queries.credits import resolve_director_identities
from starreel.queries.shared_sql import DIRECTOR_ITEMS
from starreel.schema import COUNTRIES, DIRECTORS, FACTS, GENRES
from tests.support.duck import run_sql
from tests.support.tables import make_warehouse

SPAIN, JAPAN = 1, 2

# (director list, fact count, country ID)
DIRECTOR_CREDITS = [
    ("Marta Villanueva", 5, SPAIN),
    ("Marta Vilanueva", 1, JAPAN),
    ("Marta Villanueva-Ortiz", 2, SPAIN),
    ("Marta Villanueva, Marta Vilanueva", 1, SPAIN),
    ("M. Villanueva", 1, SPAIN),
    (", Marta Villan".rjust(150, "x"), 9, SPAIN),
    ("Kenji Okabe", 3, JAPAN),
    ("Kenji Okabo", 1, JAPAN),
    ("Luis Mora", 3, SPAIN),
    ("Luis Mori", 1, JAPAN),
    ("Pablo Serrano", 2, SPAIN),
    ("Paula Serrano", 2, SPAIN),
    ("P. Serrano", 1, SPAIN),
    ("Hana Ishikawa", 2, JAPAN),
    ("Hugo Ishikawa", 2, SPAIN),
    ("Ishikawa", 1, JAPAN),
    ("Pablo", 8, SPAIN),
    ("Second Unit Crew 1", 2, SPAIN),
    ("Second Unit Crew 2", 1, SPAIN),
    ("Unknown", 4, SPAIN),
]


@pytest.fixture(scope="module")
def people(spark):
    credits = [
        (key, country)
        for key, (_, n, country) in enumerate(DIRECTOR_CREDITS)
        for _ in range(n)
    ]
    tables = {
        DIRECTORS: [(key, row[0]) for key, row in enumerate(DIRECTOR_CREDITS)],
        COUNTRIES: [(SPAIN, "Spain"), (JAPAN, "Japan")],
        GENRES: [(1, "Dramas")],
        FACTS: [(n, n, key, country, 1) for n, (key, country) in enumerate(credits)],
    }
    return {
        row.director: row
        for row in resolve_directors(make_warehouse(spark, tables)).collect()
    }


def test_only_unambiguous_variants_are_merged(people):
    assert {
        name: (row.person, row.rule)
        for name, row in people.items()
        if row.person != name
    } == {
        "Marta Vilanueva": ("Marta Villanueva", "misspelled"),
        "Marta Villanueva-Ortiz": ("Marta Villanueva", "double_barrelled"),
        "M. Villanueva": ("Marta Villanueva", "shortened"),
        "Marta Villan": ("Marta Villanueva", "cut"),
        "Kenji Okabo": ("Kenji Okabe", "misspelled"),
        "Ishikawa": ("Hana Ishikawa", "shortened"),
    }


def test_fact_with_two_aliases_of_same_person_counts_once(people):
    marta = people["Marta Vilanueva"]
    assert (marta.works, marta.person_works, marta.names) == (2, 19, 5)


def test_precision_and_recall_on_generated_variants(shuffling_spark):
    rng = random.Random(4)

    def random_name() -> str:
        return "".join(
            rng.choice("bdgklmnrstv") + rng.choice("aeiou") for _ in range(3)
        ).title()

    first_names = ["Ana"] * 20 + [random_name() for _ in range(40)]
    person_markets = {
        f"{rng.choice(first_names)} {random_name()}": rng.randrange(20)
        for _ in range(4500)
    }
    ground_truth = {}
    for name in rng.sample(sorted(person_markets), 600):
        typo_index = rng.randrange(len(name) - 5, len(name))
        last_name = name.split()[1]
        variants = [
            name[:typo_index] + name[typo_index + 1 :],
            f"{name}-{random_name()}",
            f"{name[0]}. {last_name}",
        ]
        ground_truth[rng.choice(variants)] = name
    # About 20% of variants appear only in a different market from their canonical name.
    variant_markets = {
        v: (person_markets[name] + (rng.random() < 0.2)) % 20
        for v, name in ground_truth.items()
    }
    markets = {**person_markets, **variant_markets, "Ana": 0}
    credits = [
        (key, market)
        for key, (name, market) in enumerate(markets.items())
        for _ in range(2 if name in person_markets else 1)
    ]
    tables = {
        DIRECTORS: list(enumerate(markets)),
        COUNTRIES: [(market, f"Country {market}") for market in range(20)],
        GENRES: [(1, "Dramas")],
        FACTS: [(n, n, key, market, 1) for n, (key, market) in enumerate(credits)],
    }
    resolved_df = resolve_directors(make_warehouse(shuffling_spark, tables))
    merged = dict(
        resolved_df.filter("person != director").select("director", "person").collect()
    )
    true_positives = len(merged.items() & ground_truth.items())
    print(
        f"precision {true_positives / len(merged):.3f}, recall {true_positives / len(ground_truth):.3f}"
    )
    assert "Ana" not in merged
    assert true_positives >= 0.9 * len(merged) and true_positives >= 0.8 * len(
        ground_truth
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_every_name_is_resolved_with_correct_work_counts(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    fact_ids_by_name = dict(
        run_sql(
            data_dir,
            f"""SELECT item, list_distinct(list(fact_id))
                FROM {DIRECTOR_ITEMS} LEFT JOIN fact_catalogo USING (director_id) GROUP BY 1""",
        )
    )
    rows = resolve_director_identities(spark, data_dir).collect()
    assert sorted(row.director for row in rows) == sorted(fact_ids_by_name)

    aliases_by_person = defaultdict(set)
    for row in rows:
        aliases_by_person[row.person].add(row.director)
    for row in rows:
        aliases = aliases_by_person[row.person]
        assert row.person in aliases and row.names == len(aliases)
        assert row.works == len(fact_ids_by_name[row.director])
        assert row.person_works == len(
            {fact_id for name in aliases for fact_id in fact_ids_by_name[name]}
        )
