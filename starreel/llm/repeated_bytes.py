"""Exact substring deduplication: remove all repeated fixed-length substrings by suffix sorting.

Each *window* of that length is anchored at its minimizer (the ``core`` column), the k-gram inside
it with the smallest hash, so identical windows have the same anchor at the same offset. Adjacent
windows that share an anchor form one *segment*. Only segments whose minimizer occurs more than once
are shuffled, to a task that sorts them by the bytes after the anchor and by the bytes before it.
Two windows are equal if and only if their common prefix is long enough in both sort orders.

A skewed minimizer with too many segments for one task is salted into parts that are sorted
separately. Each part emits one copy of every distinct window, re-keyed by a longer k-gram, until
all copies have been compared.

The same sort finds repeated word sequences after each word is replaced by a fixed-width hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starreel.llm.arrays import (
    binary_array,
    byte_sizes,
    merge_spans,
    run_offsets,
    to_utf8_bytes,
)
from starreel.llm.spans import (
    SPANS_TYPE,
    split_around_spans,
    iter_span_bounds,
    collect_spans_per_row,
    with_spans,
)
from starreel.llm.suffix_sort import sort_suffixes
from starreel.llm.tasks import (
    ROW_KEY,
    Batches,
    Columns,
    make_arrow_udf,
    map_batches,
    row_key,
    iter_text_blocks,
    unique_column_name,
    iter_group_blocks,
)
from starreel.llm.words import minimizers, split_words, window_hashes
from starreel.operators.groups import union_all
from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize, materialize_steps

# Initial limit on windows per anchor, and the factor it shrinks by each round for skewed keys.
MAX_ANCHOR_WINDOW = 256
ANCHOR_WINDOW_DIVISOR = 16

WINDOWS_PER_SLICE = 2**15
SORT_BATCH_BYTES = 2 * 2**20

WORD_CODE_DTYPE = np.dtype("<u4")

_SPAN_COLUMNS = [*ROW_KEY, "start", "end"]
# A row with a non-null ``core`` is a segment whose anchor is ``lead`` bytes after its start. Any
# other row is a confirmed duplicate span.
_SEGMENT_SCHEMA = "row_id long, row_hash long, start int, end int, lead int, core long"
_SEGMENT_TEXT_SCHEMA = f"{_SEGMENT_SCHEMA}, parts long, text binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    part_pieces: int = 1024,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a repeated substring of ``length`` bytes.

    Text is compared as UTF-8. All occurrences are removed, including overlapping ones and those
    within one document. Substrings never cross document boundaries. The result is exact regardless
    of hash collisions. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (the number of maximal removed
    spans) and ``remaining``, which is binary because a span may split a multi-byte character.
    ``part_pieces`` only bounds how many segments a task sorts together.

    A passage of many short words may have too few bytes to be removed. Setting ``passage_words``
    also adds ``passages``: the maximal ranges covered by repeated sequences of that many words,
    removed or not, as half-open, zero-based word spans of the input. Words are split on whitespace,
    ASCII-lowercased and compared by a 32-bit hash. There are no false negatives, and two different
    words collide with probability 2^-32.

    Null text is treated as empty, and long text is never truncated. Each row is a separate
    document, so ids may be null or non-unique, and duplicate rows count as repeats. Other columns
    pass through unless an output column has the same name. Empty input produces an empty result.
    """
    texts_df = docs.select(*row_key("text"), "text")
    find_spans = partial(_find_repeated_spans, texts_df, length, part_pieces)
    temp_col = unique_column_name(docs, "spans")
    annotated_df = with_spans(
        docs, materialize_steps(docs.sparkSession, find_spans), temp_col
    )
    if passage_words is not None:
        annotated_df = _with_repeated_passages(
            annotated_df, texts_df, passage_words, part_pieces
        )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession,
        _remove_byte_spans,
        "struct<remaining: binary, n_spans: long>",
    )
    udf_result = col(temp_col)
    text_bytes = coalesce("text", lit("")).cast("binary")
    remaining = when(udf_result["n_spans"] > 0, udf_result["remaining"]).otherwise(
        text_bytes
    )
    output_columns = {
        "n_bytes": octet_length(text_bytes).cast("long"),
        "n_removed": (octet_length(text_bytes) - octet_length(remaining)).cast("long"),
        "n_spans": udf_result["n_spans"],
        "remaining": remaining,
    }
    annotated_df = annotated_df.withColumn(
        temp_col, remove_spans_udf(when(isnotnull(temp_col), text_bytes), col(temp_col))
    )
    return annotated_df.withColumns(output_columns).drop(temp_col)


def _with_repeated_passages(
    docs: DataFrame, texts_df: DataFrame, passage_words: int, part_pieces: int
) -> DataFrame:
    encoded_df = map_batches(
        texts_df, _encode_word_hashes, "row_id long, row_hash long, text binary"
    )
    find_spans = partial(
        _find_repeated_spans,
        encoded_df,
        passage_words * WORD_CODE_DTYPE.itemsize,
        part_pieces,
    )
    spans_col = unique_column_name(docs, "word_spans")
    annotated_df = with_spans(
        docs, materialize_steps(docs.sparkSession, find_spans), spans_col
    )
    word_spans_udf = make_arrow_udf(docs.sparkSession, _to_word_spans, SPANS_TYPE)
    return annotated_df.withColumn("passages", word_spans_udf(col(spans_col))).drop(
        spans_col
    )


def _encode_word_hashes(batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        words = split_words(to_utf8_bytes(block["text"]))
        hash_bytes = words.hashes().astype(WORD_CODE_DTYPE).tobytes()
        row_keys = {name: block[name] for name in ROW_KEY}
        yield {
            **row_keys,
            "text": binary_array(hash_bytes, words.offsets * WORD_CODE_DTYPE.itemsize),
        }


def _to_word_spans(spans: pa.Array) -> pa.Array:
    """Convert byte spans over word hashes to merged word spans, ignoring partly matched hashes."""
    passages = []
    bytes_per_word = WORD_CODE_DTYPE.itemsize
    for starts, ends in iter_span_bounds(spans):
        starts, ends = merge_spans(-(-starts // bytes_per_word), ends // bytes_per_word)
        passages.append(list(zip(starts.tolist(), ends.tolist())))
    return pa.array(passages, spans.type)


def _find_repeated_spans(
    texts_df: DataFrame, length: int, part_pieces: int
) -> DataFrame:
    anchor_window = max(min(MAX_ANCHOR_WINDOW, length * 2 // 3), 1)
    round_df = materialize(
        map_batches(
            texts_df, partial(_find_segments, length, anchor_window), _SEGMENT_SCHEMA
        )
    )
    candidates_by_doc = _filter_candidate_segments(round_df, part_pieces).groupBy(
        *ROW_KEY
    )
    segment = struct("start", "end", "lead", "core", "parts")
    candidates_by_doc = materialize(
        candidates_by_doc.agg(collect_set(segment).alias("pieces"))
    )
    segments_df = map_batches(
        texts_df.join(candidates_by_doc, ROW_KEY),
        _extract_segment_text,
        _SEGMENT_TEXT_SCHEMA,
    )

    round_dfs = [round_df]
    for round_index in count():
        salt = pmod(xxhash64(lit(round_index), *ROW_KEY, "start"), "parts")
        salted_df = segments_df.withColumn("part", salt).repartition("core", "part")
        sort_fn = partial(_sort_segments, length, anchor_window)
        round_df = map_batches(
            salted_df.sortWithinPartitions("core", "part"),
            sort_fn,
            _SEGMENT_TEXT_SCHEMA,
        )
        round_dfs.append(round_df := materialize(round_df.drop("parts")))
        if round_df.filter("core IS NOT NULL").isEmpty():
            break
        segments_df = _filter_candidate_segments(round_df, part_pieces)
        anchor_window = _shrink_anchor_window(anchor_window)
    return collect_spans_per_row(
        union_all(df.filter("core IS NULL").select(_SPAN_COLUMNS) for df in round_dfs)
    )


def _shrink_anchor_window(anchor_window: int) -> int:
    return -(-anchor_window // ANCHOR_WINDOW_DIVISOR)


def _filter_candidate_segments(round_df: DataFrame, part_pieces: int) -> DataFrame:
    """Keep segments with a repeated ``core`` and add ``parts``, that key's salt bucket count."""
    segments_df = round_df.filter("core IS NOT NULL").withColumn(
        "place", F.hash(*ROW_KEY, "start")
    )
    duplicate_keys_df = segments_df.groupBy("core").count().filter("count > 1")
    duplicate_keys_df = materialize(
        duplicate_keys_df.select(
            "core", ceil(col("count") / part_pieces).alias("parts")
        )
    )
    return lookup(
        segments_df, duplicate_keys_df, "core", row_id="place", how="inner"
    ).drop("place")


def _find_segments(
    length: int, anchor_window: int, batches: Batches
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        segments, spans = zip(
            *(
                _segment_text(text, length, anchor_window)
                for text in to_utf8_bytes(block["text"])
            )
        )
        for tables in (segments, spans):
            row_indices = np.repeat(
                np.arange(len(block)), [table.shape[1] for table in tables]
            )
            columns = zip(
                ("start", "end", "lead", "core"), np.concatenate(tables, axis=1)
            )
            yield {**_take_row_keys(block, row_indices), **dict(columns)}


def _take_row_keys(
    block: pa.RecordBatch | pa.Table, row_indices: np.ndarray
) -> Columns:
    return {name: block[name].take(row_indices) for name in ROW_KEY}


def _segment_text(
    text: bytes, length: int, anchor_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's segments (rows: start, end, lead, core) and the spans of duplicate segments.

    Periodic text has an anchor in every period. Its identical segments are deduplicated map-side
    so that only one of them is shuffled.
    """
    data = np.frombuffer(text, np.uint8)
    segments = [np.empty((4, 0), np.int64)]
    spans = [np.empty((2, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, WINDOWS_PER_SLICE):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_SLICE + length - 1]
        hashes = window_hashes(chunk, length - anchor_window + 1)
        anchors = minimizers(hashes, anchor_window)
        bounds = run_offsets(anchors)
        anchors = anchors[bounds[:-1]]
        hashes = hashes[anchors].view(np.int64)
        starts, ends = chunk_start + bounds[:-1], chunk_start + bounds[1:] + length - 1
        table = np.array([starts, ends, anchors - bounds[:-1], hashes])
        if len(set(hashes.tolist())) < len(hashes):
            seen: dict[bytes, int] = {}
            segment_texts = (
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            )
            first_indices = np.array(
                [seen.setdefault(segment, i) for i, segment in enumerate(segment_texts)]
            )
            is_duplicate = np.bincount(first_indices)[first_indices] > 1
            spans.append(
                np.array(merge_spans(starts[is_duplicate], ends[is_duplicate]))
            )
            table = table[:, list(seen.values())]
        segments.append(table)
    return np.concatenate(segments, axis=1), np.concatenate(spans, axis=1)


def _extract_segment_text(batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        texts, flattened = to_utf8_bytes(block["text"]), pc.list_flatten(
            block["pieces"]
        )
        row_indices = np.repeat(
            np.arange(len(block)), pc.list_value_length(block["pieces"])
        )
        segments = {
            field.name: flattened.field(field.name).to_numpy()
            for field in flattened.type
        }
        locations = zip(
            row_indices.tolist(), segments["start"].tolist(), segments["end"].tolist()
        )
        segment_texts = [texts[row][start:end] for row, start, end in locations]
        yield {**_take_row_keys(block, row_indices), **segments, "text": segment_texts}


def _sort_segments(
    length: int, anchor_window: int, batches: Batches
) -> Iterator[Columns]:
    width = anchor_window - 1 + length
    columns = np.arange(anchor_window)
    for block, groups in iter_group_blocks(batches, ["core", "part"], SORT_BATCH_BYTES):
        # Pad the segments to align all anchors at column anchor_window - 1.
        left_pads = anchor_window - 1 - block["lead"].to_numpy()
        pads_and_texts = zip(left_pads.tolist(), to_utf8_bytes(block["text"]))
        padded = b"".join(
            (bytes(pad) + text).ljust(width, b"\0") for pad, text in pads_and_texts
        )
        aligned = np.frombuffer(padded, np.uint8).reshape(-1, width)
        last_starts = left_pads + byte_sizes(block["text"]) - length
        window_mask = (left_pads[:, None] <= columns) & (
            columns <= last_starts[:, None]
        )
        is_duplicate, has_earlier_match = _find_duplicate_windows(
            aligned, groups, window_mask
        )

        base_offsets = block["start"].to_numpy() - left_pads
        row_indices, bounds = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        bounds = bounds + base_offsets[row_indices]
        yield {
            **_take_row_keys(block, row_indices[::2]),
            "start": bounds[::2],
            "end": bounds[1::2] + length - 1,
        }

        pending_mask = (
            window_mask & ~has_earlier_match & (block["parts"].to_numpy() > 1)[:, None]
        )
        if pending_mask.any():
            yield from _refine_segments(
                block, aligned, base_offsets, pending_mask, length
            )


def _find_duplicate_windows(
    aligned: np.ndarray, groups: np.ndarray, window_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, start column) masks of windows with any match and with an earlier match."""
    anchor_window = window_mask.shape[1]
    anchor_offsets = np.arange(anchor_window)[::-1]
    forward = aligned[:, anchor_window - 1 :]
    backward = aligned[:, : anchor_window - 1][:, ::-1]
    rank_bits = len(aligned).bit_length()
    index_bits = window_mask.size.bit_length()

    flat_indices = np.flatnonzero(window_mask)
    keys = flat_indices % anchor_window
    for suffixes, match_lengths in (
        (forward, forward.shape[1] - anchor_offsets),
        (backward, anchor_offsets),
    ):
        order, lcp = sort_suffixes(np.ascontiguousarray(suffixes), groups)
        ranks = np.empty(window_mask.shape, np.int32)
        ranks[order] = np.cumsum(lcp[:, None] < match_lengths, axis=0, dtype=np.int32)
        keys = keys << rank_bits | ranks.take(flat_indices)
    packed_keys = np.sort(keys << index_bits | flat_indices)
    keys = packed_keys >> index_bits
    flat_indices = packed_keys & (2**index_bits - 1)

    matches_next = keys[1:] == keys[:-1]
    has_later_match, has_earlier_match = np.zeros((2, window_mask.size), bool)
    has_later_match[flat_indices[:-1]], has_earlier_match[flat_indices[1:]] = (
        matches_next,
        matches_next,
    )
    return (has_later_match | has_earlier_match).reshape(
        window_mask.shape
    ), has_earlier_match.reshape(window_mask.shape)


def _refine_segments(
    block: pa.Table,
    aligned: np.ndarray,
    base_offsets: np.ndarray,
    pending_mask: np.ndarray,
    length: int,
) -> Iterator[Columns]:
    """Split pending windows into narrower segments, keyed by a hash of the bytes they all share."""
    anchor_window = _shrink_anchor_window(pending_mask.shape[1])
    for anchor in range(pending_mask.shape[1] - 1, -1, -anchor_window):
        first_column = max(anchor - anchor_window + 1, 0)
        row_indices = np.flatnonzero(
            pending_mask[:, first_column : anchor + 1].any(axis=1)
        )
        submask = pending_mask[row_indices, first_column : anchor + 1]
        starts, ends = (
            first_column + submask.argmax(axis=1),
            anchor - submask[:, ::-1].argmax(axis=1) + length,
        )
        kgrams = aligned[row_indices, anchor : anchor + length - anchor_window + 1]
        yield {
            **_take_row_keys(block, row_indices),
            "start": base_offsets[row_indices] + starts,
            "end": base_offsets[row_indices] + ends,
            "lead": anchor - starts,
            "core": [
                xxh3_64_intdigest(kgram.tobytes(), anchor) >> 1 for kgram in kgrams
            ],
            "text": [
                aligned[row, start:end].tobytes()
                for row, start, end in zip(row_indices, starts, ends)
            ],
        }


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    remaining, span_counts = [], []
    for text, (starts, ends) in zip(texts, iter_span_bounds(spans)):
        fragments = split_around_spans(text.as_py() or b"", starts, ends)
        remaining.append(b"".join(fragments))
        span_counts.append(len(fragments) - 1)
    columns = [pa.array(remaining, pa.binary()), pa.array(span_counts, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["remaining", "n_spans"])
