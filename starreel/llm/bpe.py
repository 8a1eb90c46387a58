"""Byte-pair encoding using a table of distinct words, and decoding using a token lookup table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, decoders

from starreel.llm.arrays import concat_by_offsets, sizes_to_offsets
from starreel.llm.tasks import Columns, make_arrow_udf, bounded_slices
from starreel.llm.vocabularies import (
    encode_words,
    group_ids_by_text,
    load_tokenizer,
    read_tokenizer_json,
    split_for_encoding,
)
from starreel.llm.word_table import WordTable

DECODE_BATCH_TOKENS = 2**18

# Bytes that a byte-level vocabulary maps to themselves. The rest map to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def encode_documents(
    docs: DataFrame, tokenizer_path: str, decode: bool = False
) -> DataFrame:
    """Tokenize ``text``, returning ``doc_id`` and token ``ids`` for each row of ``docs``.

    The ids match the ``tokenizers`` library's output without added special tokens, but each
    distinct word in the corpus is encoded only once. If ``decode`` is set, the task that assembles
    the ids also adds the ``text`` column that :func:`decode_documents` would produce.

    Null or empty text produces no tokens, and long text is never truncated. Document ids may be
    null or duplicated, and duplicate rows are preserved. Other columns are ignored, and empty input
    produces an empty result.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json_bc = sc.broadcast(read_tokenizer_json(tokenizer_path))
    token_bytes_bc = sc.broadcast(load_token_bytes(tokenizer_path)) if decode else None

    def encode(words: pa.Array, _counts: np.ndarray) -> pa.ListArray:
        return encode_words(load_tokenizer(tokenizer_json_bc.value), words)

    def build_columns(
        rows: pa.StructArray, ids: pa.ListArray, offsets: np.ndarray
    ) -> Columns:
        columns = {
            "doc_id": rows.field("doc_id"),
            "ids": group_ids_by_text(ids, offsets),
        }
        if decode:
            columns["text"] = _decode_token_ids(columns["ids"], token_bytes_bc.value)
        return columns

    word_table = WordTable(
        docs.select(col("doc_id").cast("long"), "text"), split_for_encoding
    )
    ddl = "doc_id long, ids array<int>"
    return word_table.join_back(
        encode, build_columns, f"{ddl}, text string" if decode else ddl
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column using a byte-level vocabulary.

    The token lookup table has one row per vocabulary entry. It is broadcast and applied within
    each task, which preserves token order and avoids a shuffle.

    Special tokens are decoded to their literal text. Null and unknown ids are skipped, a null list
    produces empty text, and invalid UTF-8 becomes U+FFFD. All rows and other columns are preserved.
    """
    token_bytes_bc = encoded.sparkSession.sparkContext.broadcast(
        load_token_bytes(tokenizer_path)
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, token_bytes_bc.value)

    return encoded.withColumn(
        "text", make_arrow_udf(encoded.sparkSession, decode, "string")("ids")
    )


def _decode_token_ids(id_lists: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    unknown_id, texts = len(token_bytes) - 1, []
    for batch in bounded_slices(sizes, DECODE_BATCH_TOKENS):
        ids = pc.list_flatten(id_lists[batch]).fill_null(-1).to_numpy()
        tokens = token_bytes.take(
            np.where((0 <= ids) & (ids < unknown_id), ids, unknown_id)
        )
        doc_bytes = concat_by_offsets(tokens, sizes_to_offsets(sizes[batch]))
        texts.append(
            pa.array([text.decode(errors="replace") for text in doc_bytes], pa.string())
        )
    return pa.concat_arrays(texts)


def load_token_bytes(tokenizer_path: str) -> pa.Array:
    """Load each token's bytes, indexed by token id, plus a final empty entry for unknown ids."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(f"{tokenizer_path} is not a byte-level vocabulary.")
    non_printable = [code for code in range(256) if code not in _PRINTABLE]
    unicode_to_byte = {0x100 + i: code for i, code in enumerate(non_printable)}
    token_bytes = {
        token_id: token.translate(unicode_to_byte).encode("latin-1")
        for token, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
    }
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = token.content.encode()
    return pa.array(
        [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)],
        pa.binary(),
    )
