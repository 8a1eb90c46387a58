"""Extend duplicate spans over adjacent words that also match.

A matching excerpt identifies a duplicate passage but not its boundaries. Those are found by
comparing the *margins* of two occurrences: the hashes of the context words on either side, ordered
nearest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct

from starreel.llm.arrays import to_utf8_bytes
from starreel.llm.spans import iter_span_bounds, collect_spans_per_row, with_spans
from starreel.llm.tasks import (
    ROW_KEY,
    Batches,
    Columns,
    map_batches,
    row_key,
    iter_text_blocks,
)
from starreel.llm.words import split_words
from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize

MARGIN_COLUMNS = ["before", "after"]

_MARGINS_SCHEMA = (
    "row_id long, row_hash long, start int, end int, before binary, after binary"
)
_BOUNDS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def with_margins(duplicate_spans: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Join duplicate spans to the margins of ``first``, their retained occurrence in ``docs``.

    In a run of overlapping spans, only the two outermost get margins. Each retained occurrence is
    read once, regardless of how many duplicates it has.
    """
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    overlaps_previous = lag("end").over(doc_window) >= col("start")
    overlaps_next = lead("start").over(doc_window) <= col("end")
    is_inner = coalesce(overlaps_previous & overlaps_next, lit(False))
    flagged_spans = materialize(
        duplicate_spans.distinct().withColumn("is_inner", is_inner)
    )
    outer_spans = flagged_spans.filter("NOT is_inner")

    source_spans = collect_spans_per_row(outer_spans.select("first.*"))
    source_docs = with_spans(
        docs.select("doc_id", "text"), source_spans, "spans"
    ).filter("spans IS NOT NULL")
    source_docs = source_docs.select(*row_key("text"), "text", "spans")
    raw_margins = map_batches(
        source_docs, partial(_read_margins, width), _MARGINS_SCHEMA
    )
    margins = raw_margins.select(
        struct(*ROW_KEY, "start", "end").alias("first"), *MARGIN_COLUMNS
    ).distinct()
    joined = lookup(outer_spans, materialize(margins), "first", row_id="row_id")
    return joined.unionByName(
        flagged_spans.filter("is_inner"), allowMissingColumns=True
    )


def widen(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Extend each text's spans over the adjacent words that match their margins."""
    return pa.array(
        list(map(_extend_text_spans, to_utf8_bytes(texts), spans.to_pylist())),
        _BOUNDS_TYPE,
    )


def count_matching_words(
    hashes: np.ndarray,
    starts: np.ndarray,
    other_starts: np.ndarray,
    step: int,
    limits: np.ndarray,
) -> np.ndarray:
    """Count consecutive matches from each pair of starts, moving by ``step``, up to ``limits``."""
    match_counts = np.zeros(len(starts), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        shift = step * match_counts[active]
        active = active[
            hashes[starts[active] + shift] == hashes[other_starts[active] + shift]
        ]
        match_counts[active] += 1
        active = active[match_counts[active] < limits[active]]
    return match_counts


def _read_margins(width: int, batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        before, after = [], []
        for text, bounds in zip(
            to_utf8_bytes(block["text"]), iter_span_bounds(block["spans"])
        ):
            words = split_words([text])
            hashes = words.hashes()
            for start, stop in np.searchsorted(words.starts, bounds).T.tolist():
                before.append(hashes[:start][::-1][:width].tobytes())
                after.append(hashes[stop:][:width].tobytes())
        spans = block["spans"].flatten()
        row_indices = np.repeat(np.arange(len(block)), block["spans"].value_lengths())
        yield {
            **{name: block[name].take(row_indices) for name in ROW_KEY},
            "start": spans.field("start"),
            "end": spans.field("end"),
            "before": before,
            "after": after,
        }


def _extend_text_spans(text: bytes, spans: list[dict] | None) -> list[tuple[int, int]]:
    bounds = [(span["start"], span["end"]) for span in spans or ()]
    if outer_spans := [span for span in spans or () if span["before"] or span["after"]]:
        words = split_words([text])
        hashes = words.hashes()
        for span in outer_spans:
            start, stop = words.starts.searchsorted((span["start"], span["end"]))
            start -= _common_prefix_length(hashes[:start][::-1], span["before"])
            stop += _common_prefix_length(hashes[stop:], span["after"])
            bounds.append((words.starts[start], words.ends[stop - 1]))
    return bounds


def _common_prefix_length(hashes: np.ndarray, margin: bytes) -> int:
    margin_hashes = np.frombuffer(margin, np.uint64)[: len(hashes)]
    return np.logical_and.accumulate(
        hashes[: len(margin_hashes)] == margin_hashes
    ).sum()
