"""Remove near-duplicate paragraphs using MinHash LSH.

Paragraphs whose signatures match in at least one band are candidates and are compared exactly.
Verified pairs form connected components, and only the first paragraph in each is kept.

Paragraph similarity misses a passage copied into otherwise unrelated paragraphs. The same scan
therefore also selects *excerpts* by winnowing: the n-gram with the smallest hash in each sliding
window of words. Identical windows yield identical excerpts regardless of position. The first
occurrence is kept, and the spans of the others are extended to remove the whole passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, monotonically_increasing_id, struct, when

from starreel.llm.arrays import (
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    to_utf8_bytes,
)
from starreel.llm.linking import SimilarityRule, find_verified_edges
from starreel.llm.margins import (
    MARGIN_COLUMNS,
    count_matching_words,
    widen,
    with_margins,
)
from starreel.llm.minhash import Shingles
from starreel.llm.spans import remove_word_spans, collect_spans_per_row, with_spans
from starreel.llm.tasks import (
    ROW_KEY,
    Batches,
    Columns,
    map_batches,
    row_key,
    iter_text_blocks,
    unique_column_name,
)
from starreel.llm.words import (
    HASH_BASE,
    TokenizedTexts,
    minimizers,
    split_words,
    window_hashes,
)
from starreel.operators.graphs import connected_components
from starreel.operators.groups import find_duplicate_keys
from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize, materialize_steps

_CHECKSUM_BASE = 0xD6E8FEB86659FD93

_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
# Paragraph rows set ``text`` and ``bands``; excerpt rows set ``fingerprint`` and ``check``. All
# four are null for duplicate spans found within a single document.
_PASSAGE_SCHEMA = """row_id long, row_hash long, start int, end int,
    text binary, bands array<long>, fingerprint long, check int"""


@dataclass(frozen=True)
class ParagraphLSH(SimilarityRule):
    """LSH with enough bands of ``band_rows`` rows to reach ``recall`` at the similarity cutoff."""

    band_rows: int = 3
    recall: float = 0.999

    @property
    def bands(self) -> int:
        miss_prob = 1 - (self.similarity_percent / 100) ** self.band_rows
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return one LSH bucket key per band for each paragraph."""
        minhashes = shingles.minima(self.bands * self.band_rows)
        band_keys = np.arange(self.bands, dtype=np.uint64)
        for values in np.split(minhashes, self.band_rows, axis=1):
            band_keys = band_keys * np.uint64(HASH_BASE) + values
        return band_keys.view(np.int64)

    def are_close(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return (candidates == signature).any(axis=1)


def remove_repeated_passages(
    docs: DataFrame,
    bands: ParagraphLSH = ParagraphLSH(),
    min_words: int = 32,
    passage_words: int = 50,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_removed``, the number of words removed.

    A paragraph is a line of at least ``min_words`` words; nothing shorter is removed. Exact matches
    of ``passage_words`` or more words are found at any position and extended in both directions
    while the words match the earlier occurrence. The first occurrence is kept, ordered by
    ``doc_id`` (nulls last), then text hash, then position.

    All rows are returned, and long text is searched in full. Null texts and texts with nothing to
    remove are unchanged. Rows with the same id and text count as one document and get the same
    result. Other columns pass through, except that an existing ``n_removed`` is overwritten. Empty
    input produces an empty result.
    """
    if not 0 < min_words <= passage_words:
        raise ValueError("min_words must lie between 1 and passage_words.")

    def find_duplicate_spans() -> DataFrame:
        extract_fn = partial(_extract_passages, bands, min_words, passage_words)
        extracted_df = map_batches(
            docs.select(*row_key("text"), "text"), extract_fn, _PASSAGE_SCHEMA
        )
        node_id = when(isnotnull("text"), monotonically_increasing_id())
        extracted_df = materialize(extracted_df.withColumn("node", node_id))
        excerpts_df = _find_duplicate_excerpts(
            extracted_df.filter("fingerprint IS NOT NULL")
        )
        passages_df = with_margins(excerpts_df, docs, passage_words - min_words)
        paragraphs_df = _find_duplicate_paragraphs(
            extracted_df.filter("node IS NOT NULL"), bands
        )
        intra_doc_spans_df = extracted_df.filter(
            "node IS NULL AND fingerprint IS NULL"
        ).select(_SPAN_COLUMNS)
        complete_spans_df = paragraphs_df.unionByName(intra_doc_spans_df)
        return collect_spans_per_row(
            passages_df.unionByName(complete_spans_df, allowMissingColumns=True),
            *MARGIN_COLUMNS,
        )

    spans_col = unique_column_name(docs, "spans")
    annotated_df = with_spans(
        docs, materialize_steps(docs.sparkSession, find_duplicate_spans), spans_col
    )
    return remove_word_spans(annotated_df, spans_col, widen)


def _find_duplicate_paragraphs(
    paragraphs_df: DataFrame, bands: ParagraphLSH
) -> DataFrame:
    band_keys_df = paragraphs_df.selectExpr(
        "explode(bands) AS key", "node", "end - start AS size"
    )
    edges_df = find_verified_edges(
        band_keys_df, paragraphs_df.select("node", "text"), bands
    )
    locations_df = paragraphs_df.select("node", struct(*_SPAN_COLUMNS).alias("place"))
    clustered_df = materialize(
        locations_df.join(connected_components(edges_df), "node")
    )
    first_occurrences_df = clustered_df.groupBy("component").agg(
        F.min("place").alias("first")
    )
    joined_df = lookup(clustered_df, first_occurrences_df, "component", row_id="node")
    return joined_df.filter("place != first").select("place.*")


def _find_duplicate_excerpts(excerpts_df: DataFrame) -> DataFrame:
    """Return duplicate excerpts, each with the location of its ``first`` occurrence.

    Excerpts are matched on a 96-bit key made of ``fingerprint`` and ``check``.
    """
    locations_df = excerpts_df.select(
        struct("fingerprint", "check").alias("excerpt"),
        struct(*_SPAN_COLUMNS).alias("place"),
    )
    first_occurrences_df = materialize(
        find_duplicate_keys(locations_df, "excerpt", "place", first="first")
    )
    joined_df = lookup(
        locations_df, first_occurrences_df, "excerpt", row_id="place", how="inner"
    )
    return joined_df.filter("place != first").select("place.*", "first")


def _extract_passages(
    bands: ParagraphLSH, min_words: int, passage_words: int, batches: Batches
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        texts = to_utf8_bytes(block["text"])
        words = split_words(texts)
        hashes = words.hashes()
        yield _extract_paragraphs(block, texts, words, hashes, bands, min_words)
        yield from _extract_excerpts(block, words, hashes, min_words, passage_words)


def _build_span_columns(
    block: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    row_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    row_keys = {name: block[name].take(row_indices) for name in ROW_KEY}
    return {**row_keys, "start": words.starts[starts], "end": words.ends[ends - 1]}


def _extract_paragraphs(
    block: pa.RecordBatch,
    texts: Sequence[bytes],
    words: TokenizedTexts,
    hashes: np.ndarray,
    bands: ParagraphLSH,
    min_words: int,
) -> Columns:
    lines = b"\n".join(texts).split(b"\n")
    text_starts, line_starts = (
        sizes_to_offsets([len(x) + 1 for x in xs]) for xs in (texts, lines)
    )
    word_offsets = np.searchsorted(
        words.starts + text_starts[offsets_to_parent_indices(words.offsets)],
        line_starts,
    )
    paragraph_indices = np.flatnonzero(np.diff(word_offsets) >= min_words)
    starts = word_offsets[paragraph_indices]
    ends = word_offsets[paragraph_indices + 1]
    band_keys = bands.signatures(
        Shingles.of_words(hashes, starts, ends - starts, bands.shingle_words)
    )
    return {
        **_build_span_columns(block, words, starts, ends),
        "text": [lines[i] for i in paragraph_indices],
        "bands": list_array(
            band_keys.ravel(), bands.bands * np.arange(len(paragraph_indices) + 1)
        ),
    }


def _extract_excerpts(
    block: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    ngram_size: int,
    passage_words: int,
) -> Iterator[Columns]:
    """Yield each excerpt's first occurrence per document, then the spans of later occurrences."""
    fingerprints = window_hashes(hashes, ngram_size)
    window_counts = np.maximum(np.diff(words.offsets) - passage_words + 1, 0)
    starts = minimizers(fingerprints, passage_words - ngram_size + 1)
    starts = starts[concat_ranges(words.offsets[:-1], window_counts)]
    starts = starts[run_offsets(starts)[:-1]]
    row_indices = offsets_to_parent_indices(words.offsets)[starts]
    fingerprints = fingerprints[starts].view(np.int64)
    checksums = (
        window_hashes(hashes, ngram_size, _CHECKSUM_BASE)[starts].view(np.int64) >> 32
    )

    order = np.lexsort((checksums, fingerprints, row_indices))
    group_offsets = run_offsets(
        row_indices[order], fingerprints[order], checksums[order]
    )
    original_starts = np.empty_like(starts)
    original_starts[order] = np.repeat(
        starts[order[group_offsets[:-1]]], np.diff(group_offsets)
    )
    is_first = original_starts == starts
    first_starts = starts[is_first]
    yield {
        **_build_span_columns(block, words, first_starts, first_starts + ngram_size),
        "fingerprint": fingerprints[is_first],
        "check": checksums[is_first],
    }

    duplicate_starts = starts[~is_first]
    original_starts = original_starts[~is_first]
    row_indices = row_indices[~is_first]
    max_words_before = np.minimum(
        original_starts - words.offsets[row_indices], passage_words - ngram_size
    )
    max_words_after = (
        np.minimum(words.offsets[row_indices + 1] - duplicate_starts, passage_words)
        - ngram_size
    )
    matches_before = count_matching_words(
        hashes, duplicate_starts - 1, original_starts - 1, -1, max_words_before
    )
    matches_after = count_matching_words(
        hashes,
        duplicate_starts + ngram_size,
        original_starts + ngram_size,
        1,
        max_words_after,
    )
    yield _build_span_columns(
        block,
        words,
        *words.runs(
            duplicate_starts - matches_before,
            duplicate_starts + ngram_size + matches_after,
        ),
    )
