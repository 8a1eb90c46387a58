"""Tokenization with the ``tokenizers`` library, encoding distinct words instead of whole texts."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starreel.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    to_utf8_bytes,
)
from starreel.llm.words import WHITE_SPACE

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

WORDS_PER_CALL = 4096

# Size limit for each worker process's cache of encoded words.
MEMO_BYTES = 64 * 2**20

_IS_SPACE = bytes(code in WHITE_SPACE for code in range(256))
_IS_LETTER = bytes(bytes([code]).isalpha() for code in range(256))
_IS_PUNCTUATION = bytes(code in b".,;:!?" for code in range(256))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_PROBE_TEXT = "It's  a test,\n\n of 12 words\u00a0  and\tspaces. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer as JSON without truncation or padding. Raise if it encodes across words."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = " ".join((_PROBE_TEXT, *added_tokens, _PROBE_TEXT))
    ids_per_word = encode_words(tokenizer, split_for_encoding([probe.encode()])[0])
    if (
        ids_per_word.flatten().to_pylist()
        != tokenizer.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(f"{path} does not encode words independently of each other.")
    return tokenizer.to_str()


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    # A task has one core; the library's own threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(tokenizer_json)


def split_for_encoding(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly, returning words with leading whitespace and each text's offsets.

    Splits only at boundaries that no token crosses: where whitespace follows a character known not
    to be whitespace, and where punctuation follows an ASCII letter.
    """
    data = b"".join(texts)
    codes = np.frombuffer(data, np.uint8)
    tables = (_IS_SPACE, _IS_LETTER, _IS_PUNCTUATION)
    is_space, is_letter, is_punct = (
        np.frombuffer(data.translate(table), bool) for table in tables
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space[1:] & (codes[:-1] > 32)) | (
        is_punct[1:] & is_letter[:-1]
    )
    after_multibyte = 2 + np.flatnonzero(is_boundary[2:] & (codes[1:] > 127))
    is_boundary[after_multibyte] = ~np.isin(
        codes[after_multibyte - 2], _UNICODE_SPACE_BYTES
    )
    text_offsets = sizes_to_offsets([*map(len, texts)])
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word."""
    sizes, ids = [], [np.empty(0, np.int32)]
    for start in range(0, len(words), WORDS_PER_CALL):
        texts = [
            word.decode(errors="replace")
            for word in to_utf8_bytes(words.slice(start, WORDS_PER_CALL))
        ]
        batch_ids = [
            item.ids
            for item in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
        sizes.extend(map(len, batch_ids))
        ids.append(np.fromiter(chain.from_iterable(batch_ids), np.int32))
    return list_array(np.concatenate(ids), sizes_to_offsets(sizes))


def group_ids_by_text(ids_per_word: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    return list_array(ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets])


class TextEncoder:
    """In-process text encoder that caches token ids by word and tokenizes only cache misses."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = load_tokenizer(tokenizer_json)
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        words, offsets = split_for_encoding(texts)
        encoded = words.dictionary_encode()
        return group_ids_by_text(
            self._ids_of(encoded.dictionary).take(encoded.indices), offsets
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays(
            [self._ids, encode_words(self._tokenizer, new_words)]
        )
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return ids


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """Return the encoder shared by all tasks in this worker process."""
    return TextEncoder(tokenizer_json)
