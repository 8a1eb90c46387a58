"""Utilities for collecting and removing spans of text, given as UTF-8 byte offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, coalesce, col, collect_set, struct, when

from starreel.llm.arrays import merge_spans, sizes_to_offsets, to_utf8_bytes
from starreel.llm.tasks import ROW_KEY, make_arrow_udf, row_join_condition

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Maps a text column and its spans column to the spans to remove.
SpanAdjuster = Callable[[pa.Array, pa.Array], pa.Array]


def collect_spans_per_row(spans: DataFrame, *extra_fields: str) -> DataFrame:
    """Collect distinct spans into a ``spans`` array per row key. Text length bounds its size."""
    span = struct("start", "end", *extra_fields)
    return spans.groupBy(*ROW_KEY).agg(collect_set(span).alias("spans"))


def with_spans(docs: DataFrame, row_spans: DataFrame, output_col: str) -> DataFrame:
    """Left join each row's collected spans as ``output_col``, which is null if it has none."""
    joined = docs.join(row_spans, row_join_condition(row_spans, "text"), "left")
    return joined.select(docs["*"], row_spans["spans"].alias(output_col))


def iter_span_bounds(spans: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end offsets for each row of a spans column."""
    flat = pc.list_flatten(spans)
    starts = flat.field("start").to_numpy()
    ends = flat.field("end").to_numpy()
    for first, last in pairwise(
        sizes_to_offsets(pc.list_value_length(spans).fill_null(0)).tolist()
    ):
        yield starts[first:last], ends[first:last]


def split_around_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> list[bytes]:
    """Merge the spans and return the text segments before, between and after them."""
    if not len(starts):
        return [text]
    starts, ends = merge_spans(starts, ends)
    return [text[end:start] for end, start in zip([0, *ends], [*starts, len(text)])]


def remove_word_spans(
    docs: DataFrame, spans_col: str, adjust: SpanAdjuster | None = None
) -> DataFrame:
    """Remove the word spans in ``spans_col`` from ``text``, then drop ``spans_col``.

    Adds ``n_removed``, the number of words removed. Text is unchanged in rows without spans.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_word_spans(texts, adjust(texts, spans) if adjust else spans)

    remove_udf = make_arrow_udf(
        docs.sparkSession, remove_spans, "struct<text: string, n_removed: long>"
    )
    result = remove_udf(when(array_size(spans_col) > 0, col("text")), col(spans_col))
    columns = {
        "text": coalesce(col(spans_col)["text"], "text"),
        "n_removed": col(spans_col)["n_removed"],
    }
    return docs.withColumn(spans_col, result).withColumns(columns).drop(spans_col)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    cleaned_texts, n_removed = [], []
    for text, (starts, ends) in zip(to_utf8_bytes(texts), iter_span_bounds(spans)):
        cleaned = (
            _rejoin(split_around_spans(text, starts, ends)) if len(starts) else None
        )
        cleaned_texts.append(cleaned)
        n_removed.append(
            0 if cleaned is None else len(text.split()) - len(cleaned.split())
        )
    columns = [
        pa.array(cleaned_texts, pa.binary()).view(pa.string()),
        pa.array(n_removed, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_removed"])


def _rejoin(segments: Sequence[bytes]) -> bytes:
    """Join segments using the adjacent whitespace with the most newlines, and trim both ends."""
    parts, separators = [], []
    for segment in segments:
        separators.append(segment[: len(segment) - len(segment.lstrip())])
        if words := segment.strip():
            if parts:
                parts.append(max(separators, key=lambda sep: sep.count(b"\n")) or b" ")
            parts.append(words)
            separators = [segment[len(segment.rstrip()) :]]
    return b"".join(parts)
