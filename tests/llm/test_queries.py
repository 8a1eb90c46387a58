"""Tests for the digests that the queries compute from operator output."""

from __future__ import annotations

import hashlib
import struct
import zlib

import pytest

from starreel.llm import queries
from tests.llm.corpus import documents, random_text
from tests.support.tables import sorted_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, [(1, "Hello world"), (2, None)]).write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(9, "hello"), (10, "World!")], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


EXPECTED = {
    queries.contamination: [
        (1, 2, 2, 2, sha256("10,9"), True),
        (2, 0, 0, 0, sha256(""), False),
    ],
    queries.repeated_bytes: [
        (1, 11, 0, 0, sha256("Hello world"), 0, False),
        (2, 0, 0, 0, sha256(""), 0, False),
    ],
    queries.token_round_trip: [
        (1, 2, sha256("15496,995"), sha256("Hello world")),
        (2, 0, sha256(""), sha256("")),
    ],
    queries.token_file_index: [
        (1, 0, 3, zlib.crc32(struct.pack("<3I", 3306, 1002, 1))),
        (2, 3, 1, zlib.crc32(struct.pack("<I", 1))),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_digests(spark, folder, query):
    assert sorted_rows(query(spark, folder)) == EXPECTED[query]


def test_reports_passages_of_at_least_51_words_below_removal_threshold(
    spark, rng, tmp_path
):
    long_passage = random_text(rng, 51)
    short_passage = random_text(rng, 50)
    long_word = "x" * 401
    texts = [
        f"1 {long_passage} 2",
        f"3 {long_passage} 4",
        f"5 {short_passage} 6",
        f"7 {short_passage} 8",
        long_word,
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = queries.repeated_bytes(spark, str(tmp_path))
    columns = ("doc_id", "n_removed", "kept_sha256", "n_passage_words", "has_repeats")
    assert sorted_rows(result_df, *columns) == [
        (0, 0, sha256(texts[0]), 51, True),
        (1, 0, sha256(texts[1]), 51, True),
        (2, 0, sha256(texts[2]), 0, False),
        (3, 0, sha256(texts[3]), 0, False),
        (4, 401, sha256(""), 0, True),
    ]
