"""Tokenization of text batches and hashing of word n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from starreel.llm.arrays import binary_array, merge_spans, sizes_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

HASH_BASE = 0x9E3779B97F4A7C15

_LOWER_CASE = bytes(range(256)).lower()
_LOW_HALF = np.uint64(2**32 - 1)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, with ASCII letters lowercased.

    Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``. ``starts`` and ``ends``
    are byte offsets relative to the text that contains the word.
    """

    letters: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def values(self) -> pa.Array:
        return binary_array(self.letters, sizes_to_offsets(self.ends - self.starts))

    def hashes(self) -> np.ndarray:
        encoded = self.values().dictionary_encode()
        return hash_values(encoded.dictionary)[encoded.indices.to_numpy()]

    def runs(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge word ranges into maximal spans without crossing text boundaries."""
        stride = self.offsets[-1] + 1
        shift = stride * np.searchsorted(self.offsets, starts, side="right")
        starts, ends = merge_spans(starts + shift, ends + shift)
        return starts % stride, ends % stride


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE
) -> TokenizedTexts:
    data = b" ".join((b"", *texts, b""))
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    shift = np.repeat(text_starts[:-1], np.diff(offsets))
    return TokenizedTexts(
        data.translate(_LOWER_CASE, separators), offsets, starts - shift, ends - shift
    )


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value, stable across processes."""
    hashes = map(xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(values))


def window_hashes(
    values: np.ndarray, window_size: int, base: int = HASH_BASE
) -> np.ndarray:
    """Compute the polynomial hash of each sliding window by repeated doubling."""
    terms = hashes = values * np.uint64(base)
    span = 1
    for bit in f"{window_size:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(base, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(base) + terms[span:]
            span += 1
    return hashes


def minimizers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each sliding window.

    The selection depends only on the window's contents, so identical windows select the same
    relative position wherever they occur (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
    """
    packed = (hashes & ~_LOW_HALF) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        packed = np.minimum(packed[:-step], packed[step:])
        span += step
    return (packed & _LOW_HALF).view(np.int64)
