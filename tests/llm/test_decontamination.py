from __future__ import annotations

import re

import pytest

from starreel.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from tests.llm.corpus import documents, sort_rows, random_text, with_edge_case_rows
from tests.support.tables import sorted_rows


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_contamination(text, items) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 400], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force(spark, rng, broadcast_bytes):
    items = [
        (item_id, random_text(rng, rng.randint(9, 30))) for item_id in range(5, 13)
    ]
    items += [
        (20, items[0][1]),
        (21, "ONE, two"),
        (21, "école"),
        (22, None),
        (23, "?!"),
    ]
    items += [(None, "no id"), items[1]]

    def random_excerpt() -> str:
        words = rng.choice(items[:8])[1].split()
        return rng.choice([" ", ", ", "_\n"]).join(
            words[rng.randint(0, 3) : rng.randint(8, 30)]
        )

    texts = [
        f"{random_text(rng, 9)} {random_excerpt()} {random_excerpt()}"
        for _ in range(40)
    ]
    item_words = items[2][1].split()
    texts += [
        " ".join(item_words[:5]),
        " ".join(item_words[5:12]),
        f"{random_text(rng, 9000)} {items[3][1]}",
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(spark, rows, "findings", "n_hit")
    result_df = find_contamination(
        docs_df, benchmark(spark, items), broadcast_bytes=broadcast_bytes
    )
    assert sorted_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "findings"
    ) == sort_rows(
        (doc_id, *expected_contamination(text, items), "extra") for doc_id, text in rows
    )


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, "what is é")])
    rows = [(1, "Né: WHAT is é\nnext what-is-é"), (2, "what is e"), (3, None)]
    docs_df = documents(spark, rows, "spans", "row")
    clean_rows = [(*row, "extra", "extra") for row in rows[1:]]
    assert sorted_rows(drop_contaminated(docs_df, benchmark_df)) == clean_rows
    assert sorted_rows(remove_contaminated_spans(docs_df, benchmark_df)) == [
        (1, "Né:\nnext", "extra", "extra"),
        *clean_rows,
    ]


def test_empty_tables(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert sorted_rows(result_df, "n_words", "n_hit", "item_ids", "spans") == [
        (2, 0, [], [])
    ]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )
