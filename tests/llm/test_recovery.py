"""Tests that operators return the same results when shuffle output is lost during execution."""

from __future__ import annotations

import pytest

from starreel.llm import queries
from tests.support.tables import sorted_rows
from tests.test_recovery import losing_shuffle_output


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.token_file_index, queries.token_round_trip],
    ids=lambda query: query.__name__,
)
def test_results_unchanged_after_shuffle_output_loss(
    spark, shuffling_spark, data_root, query
):
    data_dir = str(data_root / "sf0.001")
    with losing_shuffle_output(shuffling_spark):
        rows = sorted_rows(query(shuffling_spark, data_dir))
    assert rows == sorted_rows(query(spark, data_dir))
