from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from starreel.llm.outliers import RobustCovariance, chi_square_quantile
from starreel.llm.quality import STATISTICS, assess_quality, drop_low_quality
from starreel.llm.queries import quality_verdicts, read_corpus
from tests.llm.corpus import documents, sort_rows, random_text, with_edge_case_rows
from tests.support.tables import sorted_rows


def expected_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_quality_metrics_match_reference(spark, rng):
    fragments = ["a ", "a ", "A ", "b ", "é# ", "<🎬>", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(80)]
    texts += [
        random_text(rng, 49),
        random_text(rng, 50),
        f"{random_text(rng, 50)}{' z' * 50}",
        random_text(rng, 100_000),
    ]
    rows = with_edge_case_rows(texts)
    docs_df = documents(
        spark, rows, "lang", "source", "words", "group", "kept", "row_id"
    )
    assert sorted_rows(
        assess_quality(docs_df), "doc_id", *STATISTICS, "base_failed"
    ) == sort_rows((doc_id, *expected_quality_metrics(text)) for doc_id, text in rows)


def test_robust_covariance_tolerates_one_third_outliers(shuffling_spark):
    rng = np.random.default_rng(5)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    inliers = rng.multivariate_normal([3, -1], covariance, 2000)
    points = np.vstack([inliers, rng.normal([6, -4], 0.5, (1000, 2))])
    rows = [(n, 1, point) for n, point in enumerate(points.tolist())] + [
        (-1, 2, [0.0, 0.0])
    ]
    points_df = shuffling_spark.createDataFrame(
        rows, "row long, group long, point array<double>"
    )
    model = RobustCovariance([0.01, 0.01])
    estimates_df = model.fit(points_df.coalesce(2), min_points=10)
    ((center, (a, b, c)),) = sorted_rows(estimates_df, "center", "factor")
    fitted_covariance = np.array([[a * a, a * b], [a * b, b * b + c * c]])
    assert center == pytest.approx([3, -1], abs=0.1)
    assert fitted_covariance == pytest.approx(covariance, abs=0.2)

    distances = [
        d
        for _, d in sorted_rows(
            model.measure(points_df, estimates_df), "row", "distance"
        )
    ]
    expected = np.einsum(
        "ni,ij,nj->n",
        points - center,
        np.linalg.inv(fitted_covariance),
        points - center,
    )
    assert distances[0] is None
    assert distances[1:] == pytest.approx(expected, rel=0.01, abs=0.01)


def test_chi_square_quantiles():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.3778, abs=1e-4)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.3219, abs=1e-4)


def test_outliers_are_detected_per_document_group(spark, rng):
    def random_table_text() -> str:
        return random_text(rng, 100).replace(" ", " | ")

    accepted = [(random_text(rng, 100), "en", None) for _ in range(90)]
    accepted += [(random_table_text(), "en", "tables") for _ in range(31)] + [
        (random_table_text(), None, None)
    ]
    rejected = [
        (random_table_text(), "en", None),
        (random_table_text(), "en", "tiny"),
        (None, "en", None),
    ]
    rejected += [(random_text(rng, 100).upper(), "en", None)] * 2
    rows = [(i % 3 or None, *row, "extra") for i, row in enumerate(accepted + rejected)]
    schema = "doc_id long, text string, lang string, source string, row_id string"
    filtered_df = drop_low_quality(spark.createDataFrame(rows, schema))
    assert sorted_rows(filtered_df) == sort_rows(rows[: len(accepted)])


def test_quality_filter_agrees_with_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_corpus(spark, sample_dir, "labels"), "doc_id"
    )
    counts = Counter(
        sorted_rows(labelled_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]


def test_empty_table(spark):
    assert assess_quality(documents(spark, [], "lang", "source")).count() == 0
