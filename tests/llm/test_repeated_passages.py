from __future__ import annotations

from starreel.llm.repeated_passages import ParagraphLSH, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    expected_cluster_ids,
    random_text,
    with_edge_case_rows,
)
from tests.support.tables import sorted_rows


def test_lsh_uses_fewest_bands_that_meet_target_recall():
    for lsh in (ParagraphLSH(), ParagraphLSH(band_rows=5, recall=0.99)):
        miss_prob = 1 - 0.75**lsh.band_rows
        assert miss_prob**lsh.bands <= 1 - lsh.recall < miss_prob ** (lsh.bands - 1)


def test_keeps_only_first_paragraph_per_cluster(spark, rng):
    originals = [random_text(rng, 90) for _ in range(6)]
    paragraphs = {
        (doc_id, line_no): mutate_text(rng, rng.choice(originals), rng.randint(0, 3))
        for doc_id in range(40)
        for line_no in range(3)
    }
    cluster_ids = expected_cluster_ids(paragraphs)
    rows, expected = [], []
    for doc_id in range(40):
        keys = [(doc_id, line_no) for line_no in range(3)]
        retained = [paragraphs[key] for key in keys if cluster_ids[key] == key]
        rows.append((doc_id, "\n".join(paragraphs[key] for key in keys)))
        expected.append((doc_id, "\n".join(retained), 90 * (3 - len(retained))))
    # Every document is shorter than passage_words, so only paragraph deduplication applies.
    lsh = ParagraphLSH(recall=0.99999, part_bytes=60_000)
    deduped_df = remove_repeated_passages(
        documents(spark, rows), lsh, passage_words=1000
    )
    assert sorted_rows(deduped_df) == expected


def test_removes_repeated_passage_inside_unrelated_paragraphs(spark, rng):
    passages = [random_text(rng, num_words) for num_words in (50, 51, 80, 200)]
    rows = [
        (
            doc_id,
            f"{random_text(rng, rng.randint(90, 300))} {passages[doc_id % 4]} {random_text(rng, 200)}",
        )
        for doc_id in range(20)
    ]
    rows.append(
        (20, f"{random_text(rng, 200_000)} {passages[0].upper().replace('É', 'é')}")
    )
    actual = sorted_rows(remove_repeated_passages(documents(spark, rows)))
    assert actual[:4] == [(*row, 0) for row in rows[:4]]
    for (doc_id, text, num_removed), (_, original_text) in zip(actual[4:], rows[4:]):
        num_words = len(passages[doc_id % 4].split())
        prefix, suffix = original_text.lower().split(passages[doc_id % 4])
        assert (text, num_removed) == (prefix.strip() + suffix, num_words)


def test_removes_exactly_the_words_in_duplicate_windows(shuffling_spark, rng):
    passages = [random_text(rng, num_words) for num_words in (50, 53, 67, 140)] + [
        f"{random_text(rng, 7)} " * 20
    ]
    texts = [
        " ".join(f"{random_text(rng, 200)} {rng.choice(passages)}" for _ in range(3))
        for _ in range(30)
    ]
    texts += [f"{passage} {random_text(rng, 200)}" for passage in passages]
    seen, expected = set(), []
    for doc_id, words in enumerate(map(str.split, texts)):
        covered = set()
        for start in range(len(words) - 49):
            if (window := tuple(words[start : start + 50])) in seen:
                covered.update(range(start, start + 50))
            seen.add(window)
        expected.append(
            (doc_id, [word for index, word in enumerate(words) if index not in covered])
        )
    rows = list(enumerate(texts))
    actual = sorted_rows(
        remove_repeated_passages(documents(shuffling_spark, rows[:1] + rows))
    )
    assert [(doc_id, text.split()) for doc_id, text, _ in actual] == expected[
        :1
    ] + expected


def test_deduplicates_within_document_and_preserves_short_repeats_and_edge_cases(
    spark, rng
):
    short_line = random_text(rng, 31)
    passage = random_text(rng, 60)
    rows = with_edge_case_rows(
        f"{random_text(rng, 70)}\n{short_line}\n{random_text(rng, 70)} "
        for _ in range(5)
    )
    repeated_rows = [(100, f"start\n{passage}\n\n{passage}\nend")] * 2 + [
        (None, passage)
    ]
    docs_df = documents(
        spark, rows + repeated_rows, "spans", "row_id", "row_hash", "n_removed"
    )
    deduped_df = remove_repeated_passages(docs_df)
    expected = [(*row, 0) for row in rows] + [(100, f"start\n{passage}\n\nend", 60)] * 2
    assert sorted_rows(deduped_df, "doc_id", "text", "n_removed") == sort_rows(
        [*expected, (None, "", 60)]
    )
    assert deduped_df.columns == docs_df.columns


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
