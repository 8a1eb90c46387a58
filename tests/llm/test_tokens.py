"""Test encoding, decoding and token files against full-text results from the tokenizers library."""

from __future__ import annotations

import io
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starreel.llm.bpe import decode_documents, encode_documents
from starreel.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from starreel.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from starreel.llm.token_files import read_token_files, write_token_files
from starreel.llm.vocabularies import (
    TextEncoder,
    read_tokenizer_json,
    resolve_tokenizer_path,
)
from starreel.llm.word_table import pack_numbers, unpack_numbers
from tests.llm.corpus import documents, sort_rows, random_text, with_edge_case_rows
from tests.support.tables import sorted_rows

SPACES = " \t\n\r\x1c\x85\xa0 ᠎    　"
PIECES = [*SPACES, " ", " ", *"aSé́'.1星Σİà", "'s", "'ll", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=40).map("".join) | st.text()


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return Tokenizer.from_file(path), TextEncoder(read_tokenizer_json(path))


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    tokenizer, encoder = encoders
    actual = encoder.encode([text.encode() for text in texts]).to_pylist()
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoders, rng, monkeypatch):
    monkeypatch.setattr("starreel.llm.vocabularies.MEMO_BYTES", 2000)
    tokenizer, encoder = encoders
    for text in [random_text(rng, 200), random_text(rng, 200)] * 2:
        assert encoder.encode([text.encode()]).to_pylist() == [
            encode_text(tokenizer, text)
        ]


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_pack_numbers_round_trip(numbers):
    assert unpack_numbers(pack_numbers(np.array(numbers, np.int64))).tolist() == numbers


def test_document_encoding_round_trip(spark, rng):
    path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = with_edge_case_rows(
        [random_text(rng, 500) * 400, *(random_text(rng, 50) for _ in range(30))]
    )
    encoded_df = encode_documents(
        documents(spark, rows, "ids", "row", "block"), path, decode=True
    )
    expected = sort_rows(
        (doc_id, encode_text(tokenizer, text), text or "") for doc_id, text in rows
    )
    assert sorted_rows(encoded_df) == expected
    assert sorted_rows(decode_documents(encoded_df.drop("text"), path)) == expected


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input_produces_no_tokens(spark, rows):
    encoded_df = encode_documents(
        documents(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    assert sorted_rows(encoded_df) == [(doc_id, []) for doc_id, _ in rows]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, rng):
    path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    sequences = [rng.choices(range(300), k=30) for _ in range(30)] + [
        list(range(50_300))
    ]
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", "!"]
    rows = list(enumerate([*sequences, None, [None, -4, 0]]))
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "n int, ids array<int>"), path
    )
    assert sorted_rows(decoded_df, "n", "text") == list(enumerate(expected))


def test_token_files_store_corpus_in_doc_id_order(shuffling_spark, rng, tmp_path):
    spark = shuffling_spark
    output_dir = tmp_path / "a corpus"
    path = resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    rows = with_edge_case_rows(
        [random_text(rng, 500) * 100, *(random_text(rng, 40) for _ in range(60))]
    )
    docs_df = documents(spark, rng.sample(rows, len(rows)), "start", "file")
    manifest_df = write_token_files(
        docs_df, str(output_dir), path, end_id=1, file_tokens=500
    )

    rows.sort(key=lambda row: (row[0] is not None, row))
    sequences = [
        np.array([*encode_text(tokenizer, text), 1], "<u4") for _, text in rows
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    assert sorted_rows(read_token_files(spark, str(output_dir))) == sort_rows(expected)

    files = [output_dir / name for _, name in sorted_rows(manifest_df, "start", "file")]
    stream = io.BytesIO(b"".join(file.read_bytes() for file in files))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert len(files) > 8
    assert decompressed == np.concatenate(sequences).astype("<u2").tobytes()

    # Deliberately corrupt the first frame, which contains none of the requested documents.
    files[0].write_bytes(b"junk" + files[0].read_bytes()[4:])
    selected_df = read_token_files(spark, str(output_dir), doc_ids=[40, -1, 10**9])
    assert sorted_rows(selected_df) == [row for row in expected if row[0] in (-1, 40)]
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), path, end_id=1)


def test_empty_corpus_round_trip(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        1,
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_frame_reader_detects_corruption():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, id_bytes=4)
    writer.add(7, np.array([70_000, 0x01020304]))
    writer.finish()
    content = sink.getvalue().to_pybytes()
    assert FrameReader(pa.BufferReader(content)).read(0).tolist() == [
        70_000,
        0x01020304,
    ]
    for corrupted in (
        content.replace(b"\4\3\2\1", b"\4\3\2\2"),
        content[:-1],
        content[-12:],
    ):
        with pytest.raises(CorruptFileError):
            FrameReader(pa.BufferReader(corrupted)).read(0)
