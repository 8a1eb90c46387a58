"""Synthetic test documents and plain Python reference implementations of the operators."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

# Covers null and blank text, multibyte and unusual characters, and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "One  two\tTHREE",
    "ÉCOLE école Straße ΟΔΟΣ 星空 🎬🎬 é ́x",
    "no\xa0break\xa0  wide　  \n\x85  end \x1c  \x00 ",
    "it's  they'll 12345 <|endoftext|> a<|endoftext|>\n\n\nb  ",
    "x" * 3000,
]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def mutate_text(rng: random.Random, text: str, num_changes: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and the edge cases, then add a duplicate row, duplicate id and null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        (-1, "sent twice"),
        (-1, "sent twice"),
        (-1, "same id"),
        (None, "no id"),
    ]


def documents(spark, rows, *extra_columns: str):
    """Create a DataFrame with ``doc_id``, ``text`` and constant-valued ``extra_columns``."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def expected_cluster_ids(texts: dict) -> dict:
    """Map each key to the minimum key in its connected component (Jaccard similarity >= 0.75)."""
    shingle_sets = {key: shingles(text) for key, text in texts.items()}
    cluster_ids = {key: key for key in texts}
    for a, b in combinations(texts, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = {
                key: low if label == high else label
                for key, label in cluster_ids.items()
            }
    return cluster_ids
