"""Detect benchmark contamination in training documents using a broadcast n-gram hash index.

Documents are scanned within their existing partitions and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from starreel.llm.arrays import (
    byte_sizes,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_utf8_bytes,
)
from starreel.llm.spans import SPANS_TYPE, remove_word_spans, iter_span_bounds
from starreel.llm.tasks import make_arrow_udf, bounded_slices, unique_column_name
from starreel.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from starreel.sources.scratch import materialize

WINDOW_WORDS = 10

# Benchmark text size limit per broadcast. Its index takes about ten times as much memory.
BROADCAST_BYTES = 8 * 2**20

SCAN_BATCH_BYTES = 4 * 2**20

_CONTAMINATION_FIELDS = {
    "n_words": "long",
    "n_hit": "long",
    "item_ids": "array<string>",
    "spans": SPANS_TYPE,
}
_CONTAMINATION_TYPE = f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in _CONTAMINATION_FIELDS.items())}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add the contamination columns ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` to ``docs``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is ``ngram_size`` consecutive words of a benchmark item's ``text``, or all words of a shorter
    item. ``n_hit`` counts the document's words covered by any matching n-gram, and ``spans`` holds
    the matched ranges as UTF-8 byte offsets. ``item_ids`` lists the matched items, sorted as
    strings. Every hash match is verified word for word. A benchmark larger than ``broadcast_bytes``
    is processed in multiple passes, with the same result.

    Null text has no words, and long text is never truncated. Rows are evaluated independently, so
    duplicate rows get identical results. Items sharing an id are treated as one item; an item with
    a null id still matches but is omitted from ``item_ids``. Existing columns are preserved unless
    they share a name with one of the four output columns. An empty benchmark matches nothing, and
    empty ``docs`` produces an empty result.
    """
    spark = docs.sparkSession
    temp_column = unique_column_name(docs, "findings")
    scanned = docs.withColumn(temp_column, lit(None).cast(_CONTAMINATION_TYPE))
    for chunk_index, items in enumerate(
        _iter_benchmark_chunks(benchmark, broadcast_bytes)
    ):
        index = BenchmarkIndex(items, ngram_size)
        scanned = materialize(scanned) if chunk_index else scanned
        scanned = scanned.withColumn(
            temp_column, _scan_for_contamination(spark, index, col(temp_column))
        )
    return scanned.withColumns(
        {field: col(temp_column)[field] for field in _CONTAMINATION_FIELDS}
    ).drop(temp_column)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows with any :func:`find_contamination` match, preserving all columns."""
    scanned = find_contamination(_wrap_rows_in_struct(docs), benchmark, ngram_size)
    return scanned.filter("n_hit = 0").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words matched by :func:`find_contamination`, preserving all rows and columns."""
    cleaned = remove_word_spans(
        find_contamination(_wrap_rows_in_struct(docs), benchmark, ngram_size), "spans"
    )
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    return docs.select(struct("*").alias("row"), "text")


def _iter_benchmark_chunks(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield chunks of items, each verified to fit in ``max_bytes`` excluding its largest item."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("binary"))
    items = items.filter("text IS NOT NULL").distinct()
    item_size = octet_length("text") + octet_length(coalesce("item_id", lit("")))
    n_chunks = 1
    while True:
        chunk_key = pmod(xxhash64("item_id", "text"), lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_key).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        largest_chunk_size = max(
            (row["size"] for row in chunk_sizes.collect()), default=0
        )
        if largest_chunk_size <= max_bytes:
            break
        n_chunks = n_chunks * largest_chunk_size // max_bytes + 1
    for i in range(n_chunks):
        yield [
            (item_id, bytes(text))
            for item_id, text in items.filter(chunk_key == i).collect()
        ]


class _NgramIndex:
    """Index of distinct fixed-length n-grams of word ids, sorted by a collision-free hash."""

    def __init__(self, ngrams: np.ndarray, item_indices: np.ndarray):
        for seed in count():
            rng = np.random.default_rng(seed)
            self.multipliers = rng.integers(2**63, size=ngrams.shape[1])
            self.hashes, first_indices, slots = np.unique(
                ngrams @ self.multipliers, return_index=True, return_inverse=True
            )
            self.windows = ngrams[first_indices]
            if (self.windows[slots] == ngrams).all():
                break
        self.items = item_indices[np.argsort(slots)]
        self.item_offsets = sizes_to_offsets(np.bincount(slots))

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching ``ngrams`` and their slots in the index."""
        hashes = ngrams @ self.multipliers
        slots = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        hits = np.flatnonzero(self.hashes[slots] == hashes)
        hits = hits[(self.windows[slots[hits]] == ngrams[hits]).all(axis=1)]
        return hits, slots[hits]

    def items_in(self, slots: np.ndarray) -> np.ndarray:
        slots = np.unique(slots)
        starts = self.item_offsets[slots]
        return np.unique(
            self.items[concat_ranges(starts, self.item_offsets[slots + 1] - starts)]
        )


class BenchmarkIndex:
    """Index of the n-grams in a set of benchmark items, grouped by n-gram length."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], ngram_size: int):
        words = split_words([text for _, text in items], NOT_ALPHANUMERIC)
        encoded = words.values().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, ngram_size)
        self.item_ids = [item_id for item_id, _ in items]
        self.vocabulary = encoded.dictionary
        self.by_length = {}
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            ngram_counts = word_counts[item_indices] - length + 1
            ngrams = word_ids[
                concat_ranges(words.offsets[item_indices], ngram_counts)[:, None]
                + np.arange(length)
            ]
            self.by_length[length] = _NgramIndex(
                ngrams, np.repeat(item_indices, ngram_counts)
            )

    def scan(
        self, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
    ) -> pa.StructArray:
        """Find matches in each text and merge them with earlier ``item_ids`` and ``spans``."""
        words = split_words(to_utf8_bytes(texts), NOT_ALPHANUMERIC)
        word_ids = pc.index_in(words.values(), self.vocabulary).fill_null(-1).to_numpy()
        positions = np.arange(len(word_ids))
        # A candidate n-gram cannot include an out-of-vocabulary word or cross a document boundary.
        stops = np.where(
            word_ids < 0,
            positions,
            words.offsets[offsets_to_parent_indices(words.offsets) + 1],
        )
        max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions

        matched_ids = [set(previous_ids or ()) for previous_ids in item_ids.to_pylist()]
        matched_ranges = [
            np.empty((2, 0), np.int64),
            *_spans_to_word_ranges(words, spans),
        ]
        for length, ngram_index in self.by_length.items():
            starts = np.flatnonzero(max_lengths >= length)
            hits, slots = ngram_index.find(
                word_ids[starts[:, None] + np.arange(length)]
            )
            starts = starts[hits]
            matched_ranges.append(np.array([starts, starts + length]))
            for ids, (start, end) in zip(
                matched_ids, pairwise(starts.searchsorted(words.offsets))
            ):
                if start < end:
                    ids.update(
                        self.item_ids[i] for i in ngram_index.items_in(slots[start:end])
                    )

        run_starts, run_ends = words.runs(*np.concatenate(matched_ranges, axis=1))
        run_offsets = np.searchsorted(run_starts, words.offsets)
        bounds = [
            words.starts[run_starts].astype(np.int32),
            words.ends[run_ends - 1].astype(np.int32),
        ]
        result_columns = [
            np.diff(words.offsets),
            np.diff(sizes_to_offsets(run_ends - run_starts)[run_offsets]),
            pa.array(
                [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
            ),
            list_array(
                pa.StructArray.from_arrays(bounds, ["start", "end"]), run_offsets
            ),
        ]
        return pa.StructArray.from_arrays(result_columns, list(_CONTAMINATION_FIELDS))


def _spans_to_word_ranges(
    words: TokenizedTexts, spans: pa.Array
) -> Iterator[np.ndarray]:
    for (start, end), bounds in zip(pairwise(words.offsets), iter_span_bounds(spans)):
        if len(bounds[0]):
            yield start + np.searchsorted(words.starts[start:end], bounds)


def _scan_for_contamination(
    spark: SparkSession, index: BenchmarkIndex, previous_result: Column
) -> Column:
    index_bc = spark.sparkContext.broadcast(index)

    def scan(texts: pa.Array, item_ids: pa.Array, spans: pa.Array) -> pa.Array:
        batches = bounded_slices(byte_sizes(texts), SCAN_BATCH_BYTES)
        return pa.concat_arrays(
            [
                index_bc.value.scan(texts[batch], item_ids[batch], spans[batch])
                for batch in batches
            ]
        )

    scan_udf = make_arrow_udf(spark, scan, _CONTAMINATION_TYPE)
    return scan_udf("text", previous_result["item_ids"], previous_result["spans"])
