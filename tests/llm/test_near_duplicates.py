from __future__ import annotations

import numpy as np
import pytest

from starreel.llm import linking
from starreel.llm.minhash import Shingles
from starreel.llm.near_duplicates import (
    HammingIndex,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    expected_cluster_ids,
    random_text,
    shingles,
)
from tests.support.tables import sorted_rows


def generate_similar_texts(rng) -> list[str | None]:
    """Generate texts with varying degrees of overlap.

    Includes exact duplicates, a chain of successive edits, pairs on both sides of the similarity
    threshold, a loose cluster of variants and texts that share a passage.
    """
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE two three"]
    chain_text = random_text(rng, 150)
    texts += [chain_text := mutate_text(rng, chain_text, 3) for _ in range(12)]
    for extra_words in (18, 19, 20, 21, 22):
        texts += [
            prefix := random_text(rng, 64),
            f"{prefix} {random_text(rng, extra_words)}",
        ]
    template = random_text(rng, 120)
    passage = random_text(rng, 60)
    long_text = random_text(rng, 60_000)
    texts += [mutate_text(rng, template, rng.randint(0, 5)) for _ in range(90)]
    texts += [f"{random_text(rng, rng.randint(2, 40))} {passage}" for _ in range(40)]
    texts += [long_text, mutate_text(rng, long_text, 500)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "part_bytes", [2**22, 100_000], ids=["whole circles", "divided circles"]
)
def test_connected_components_match_brute_force(spark, rng, part_bytes):
    texts = dict(enumerate(generate_similar_texts(rng)))
    cluster_ids = expected_cluster_ids(texts)
    docs_df = documents(spark, list(texts.items()), "key", "node", "kept", "row")
    result_df = find_near_duplicates(docs_df, HammingIndex(part_bytes=part_bytes))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert sorted_rows(result_df) == [
        (key, len(shingles(text)), cluster_ids[key], cluster_ids[key] == key)
        for key, text in texts.items()
    ]


def test_compares_one_representative_per_duplicate_group_in_a_bucket(
    spark, rng, monkeypatch
):
    original_compare = linking._compare
    candidate_counts = []

    def compare_spy(candidates_df, rule):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, rule)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    passage = random_text(rng, 100)
    texts = [f"{passage} {random_text(rng, 25)}" for _ in range(2)]
    # Ids 0 and 1 also have identical blank texts, which must not merge their components.
    rows = [(n, texts[n % 2]) for n in range(600)] + [(0, " "), (1, " ")]
    result_df = find_near_duplicates(
        documents(spark, rows), HammingIndex(part_bytes=100_000)
    )
    assert sorted_rows(result_df, "doc_id", "component_id") == sorted(
        (n, n % 2) for n, _ in rows
    )
    assert candidate_counts[1:] == [2]


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(bits=1, chunks=4, chunk_places=12, chunk_errors=2)],
)
def test_signatures_share_a_key_up_to_the_guaranteed_distance(spark, index):
    far = np.zeros((index.chunks, index.chunk_places), np.uint32)
    far[:, -index.chunk_errors - 1 :] = 2**index.bits - 1
    near = far.copy()
    near[-1, -1] = 0
    assert np.count_nonzero(near) == index.max_distance
    packed = index.pack(np.array([far * 0, near, far])).tolist()
    signatures_df = spark.createDataFrame(
        list(enumerate(packed)), "n int, chunks array<long>"
    )
    rows = sorted_rows(index.with_keys(signatures_df), "n", "key")
    keys = [{key for n, key in rows if n == signature_id} for signature_id in range(3)]
    assert keys[0] & keys[1]
    assert not keys[0] & keys[2]


def test_signature_distance_distribution_matches_independent_permutations(rng):
    prefixes = [random_text(rng, 64) for _ in range(1000)]
    texts = [
        text.encode()
        for prefix in prefixes
        for text in (prefix, f"{prefix} {random_text(rng, 20)}")
    ]
    signatures = HammingIndex().signatures(Shingles.sets_of(texts, 5))
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(64 * 0.25, abs=0.4)
    assert distances.var() == pytest.approx(64 * 0.25 * 0.75, rel=0.15)


def test_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c d"),
        (3, "c d"),
        (4, None),
        (None, "a b"),
    ]
    docs_df = documents(spark, rows, "copy", "kept", "odd``na.me")
    assert sorted_rows(
        find_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *[(1, 1, True)] * 2,
        *[(2, 1, False)] * 2,
        (3, 1, False),
        (4, 4, True),
        (None, None, True),
    ]
    expected = [
        (*row, *["extra"] * 3) for row in [(1, "a b"), (4, None), (None, "a b")]
    ]
    assert sorted_rows(drop_near_duplicates(docs_df)) == expected


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
