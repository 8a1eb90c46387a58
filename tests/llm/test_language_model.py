from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starreel.llm.language_model import score_documents
from starreel.llm.log_bilinear import LogBilinear
from tests.llm.corpus import (
    documents,
    sort_rows,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support.tables import sorted_rows


def test_counts_and_base_scores_match_unigram_reference(spark, rng):
    rows = with_edge_case_rows(
        [random_text(rng, 40_000), *(random_text(rng, 60) for _ in range(40))]
    )
    tokenized = [
        (doc_id, doc_id is not None and doc_id % 4 == 1, [*split_words(text), ""])
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in tokenized
    ]
    docs_df = documents(spark, rows, "training", "score", "row")
    scored_rows = sorted_rows(score_documents(docs_df, col("doc_id") % 4 == 1))
    assert [row[:-1] for row in scored_rows] == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert all(-math.inf < row[-1] < 0 for row in scored_rows)


def test_learned_word_order_improves_held_out_scores(spark, rng):
    vocabulary = random_text(rng, 60).split()

    def sample_markov_chain() -> list[str]:
        state = rng.randrange(60)
        return [
            vocabulary[state := (7 * state + rng.randint(1, 2)) % 60]
            for _ in range(300)
        ]

    texts = [sample_markov_chain() for _ in range(1000)]
    texts += [rng.sample(text, len(text)) for text in texts[950:]]
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    scored_df = score_documents(docs_df, col("doc_id") >= 950)
    base_scores, scores = np.array(
        sorted_rows(scored_df, "doc_id", "base_score", "score")
    )[:, 1:].T
    assert (scores[950:1000] > 0.6 * base_scores[950:1000]).all()
    assert scores[950:1000].mean() < 300 * math.log10(0.5)
    assert (scores[1000:] < base_scores[1000:]).all()


def test_next_class_probabilities_sum_to_one():
    prior = np.array([0.5, 0.3, 0.15, 0.05])
    model = LogBilinear(prior)
    sequences = [bytes([2, 0, next_class]) for next_class in range(4)]
    assert 10 ** model.log10_probabilities(sequences)[2::3] == pytest.approx(
        prior, rel=1e-5
    )
    model.learn([bytes([2, 0, 3] * 20_000)], np.random.default_rng(1))
    probabilities = 10 ** model.log10_probabilities(sequences)[2::3]
    assert probabilities.sum() == pytest.approx(1, rel=1e-5)
    assert probabilities[3] > 0.5


def test_empty_training_set(spark):
    scored_df = score_documents(documents(spark, [(1, "a b")]), lit(True))
    assert sorted_rows(scored_df) == [pytest.approx((1, True, 3, 0, 0, 0.0, 0.0))]
    assert score_documents(documents(spark, []), lit(False)).count() == 0
