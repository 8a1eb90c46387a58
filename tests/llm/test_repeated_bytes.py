from __future__ import annotations

from collections import Counter
from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest

from starreel.llm.repeated_bytes import remove_repeated_bytes
from starreel.llm.suffix_sort import sort_suffixes
from starreel.llm.words import HASH_BASE
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import sorted_rows

RESULT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "remaining")


def expected_span_removal(rows, length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                keep_mask[i : i + length] = [False] * length
        num_spans = sum(not keep for keep, _ in groupby(keep_mask))
        result.append(
            (
                doc_id,
                len(text),
                keep_mask.count(False),
                num_spans,
                bytes(compress(text, keep_mask)),
            )
        )
    return sort_rows(result)


def expected_repeated_passages(rows, length: int) -> list[tuple]:
    texts = [tuple(split_words(text)) for _, text in rows]
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        spans = []
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                spans.append(
                    (spans.pop()[0] if spans and spans[-1][1] >= i else i, i + length)
                )
        result.append((doc_id, spans))
    return sort_rows(result)


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1, 0], ids=["sound", "colliding", "useless"]
)
def test_suffix_sort_handles_hash_collisions(base):
    suffixes = np.random.default_rng(3).choice([0, 255], (300, 9)).astype(np.uint8)
    group_offsets = np.array([0, 1, 3, 10, 300])
    order, lcp_lengths = sort_suffixes(suffixes, group_offsets, base)
    for start, end in pairwise(group_offsets):
        expected = sorted(map(bytes, suffixes[start:end]))
        assert [bytes(row) for row in suffixes[order[start:end]]] == expected
        assert list(lcp_lengths[start:end]) == [
            -1,
            *map(len, map(commonprefix, pairwise(expected))),
        ]


def test_repeated_span_removal_matches_brute_force(spark, rng):
    long_text = random_text(rng, 30_000)
    passage = random_text(rng, 90)
    short_text = random_text(rng, 40)
    boundary_text = "".join(rng.choices("abcdefgh", k=799))
    texts = [
        long_text,
        mutate_text(rng, long_text[100_000:], 60),
        "na " * 20_000,
        "é" * 200,
        "é" * 201,
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 80))}{passage}{random_text(rng, 20)}"
        for _ in range(9)
    ]
    texts += [
        f"1{boundary_text[:400]}2",
        f"3{boundary_text[:400]}4",
        f"5{boundary_text[400:]}6",
        f"7{boundary_text[400:]}8",
    ]
    rows = (
        with_edge_case_rows([*texts, short_text, short_text, short_text, short_text])
        + [(500, random_text(rng, 100))] * 2
    )
    docs_df = documents(spark, rows, "spans", "row_id", "core", "n_bytes")
    assert sorted_rows(
        remove_repeated_bytes(docs_df), *RESULT_COLUMNS
    ) == expected_span_removal(rows, 400)


def test_finds_all_repeats_when_skewed_groups_are_split(spark, rng):
    def random_noise(max_length: int) -> str:
        return "".join(rng.choices("ab\0", k=rng.randint(0, max_length)))

    passages = [random_text(rng, 20)[:size] for size in (30, 37, 45)]
    rows = [
        (doc_id, f"{random_noise(30)}{rng.choice(passages)}{random_noise(30)}")
        for doc_id in range(300)
    ]
    result_df = remove_repeated_bytes(documents(spark, rows), length=40, part_pieces=8)
    assert sorted_rows(result_df, *RESULT_COLUMNS) == expected_span_removal(rows, 40)


def test_passages_match_brute_force_without_affecting_span_removal(spark, rng):
    long_text = random_text(rng, 20_000)
    shared_text = random_text(rng, 53)
    short_text = random_text(rng, 30)
    texts = [
        long_text,
        mutate_text(rng, long_text[40_000:], 250),
        "na " * 51,
        "ba " * 52,
        short_text,
        short_text,
        short_text,
        short_text,
    ]
    texts += [
        shared_text.replace(" ", " \n\t"),
        shared_text.replace("a", "A"),
        f"{shared_text} {shared_text}",
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 40))} {shared_text} {random_text(rng, 9)}"
        for _ in range(20)
    ]
    for passage in (random_text(rng, num_words) for num_words in range(48, 72)):
        texts += [
            f"{random_text(rng, 7)} {passage}",
            f"{passage} {random_text(rng, 7)}",
        ]
    rows = with_edge_case_rows(texts) + [(500, random_text(rng, 55))] * 2
    docs_df = documents(spark, rows, "spans", "word_spans", "passages")
    result_df = remove_repeated_bytes(docs_df, part_pieces=8, passage_words=51)
    assert sorted_rows(result_df, *RESULT_COLUMNS) == expected_span_removal(rows, 400)
    passages = [
        (row.doc_id, list(map(tuple, row.passages))) for row in result_df.collect()
    ]
    assert sort_rows(passages) == expected_repeated_passages(rows, 51)
    assert result_df.columns == [*docs_df.columns, *RESULT_COLUMNS[1:]]


def test_empty_table_has_no_passages(spark):
    assert remove_repeated_bytes(documents(spark, []), passage_words=51).collect() == []


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
