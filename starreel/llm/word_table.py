"""A dictionary-encoded corpus: a table of distinct words and the positions where they occur.

Each task splits its documents into *blocks* and encodes each block as its distinct words and a
*layout*, the dictionary index of the word at each position. Words are hash-partitioned into
*shards*, so all occurrences of a word reach one task, which looks it up once. The lookup results
are shuffled back to their blocks and joined by position using the layout.

Even the most frequent word is therefore shuffled only once per block, and nothing the size of the
vocabulary is broadcast or collected. Lists are compressed before shuffling, so total disk usage is
roughly the size of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, monotonically_increasing_id, struct

from starreel.llm.arrays import (
    binary_array,
    byte_sizes,
    concat_by_offsets,
    list_array,
    sizes_to_offsets,
    run_offsets,
    to_utf8_bytes,
)
from starreel.llm.tasks import (
    BLOCK_BYTES,
    Batches,
    Columns,
    arrow_schema,
    bounded_slices,
    map_batches,
    iter_text_blocks,
    to_arrow_table,
)
from starreel.llm.words import hash_values
from starreel.sources.scratch import materialize

# Maps texts to a flat array of words and each text's offsets into it.
Splitter = Callable[[Sequence[bytes]], tuple[pa.Array, np.ndarray]]
# Maps distinct words and their counts to a list of non-negative integers per word.
WordLookup = Callable[[pa.Array, np.ndarray], pa.ListArray]
# Builds output rows from passthrough columns, per-position lookup results and document offsets.
Assembler = Callable[[pa.StructArray, pa.ListArray, np.ndarray], Columns]

LAYOUT_BYTES = 24 * 2**20
STORED_BYTES_PER_SHARD = 32 * 2**20
WORD_LIST_COMPRESSION_LEVEL = 9

_WORD_LISTS_TYPE = (
    "array<struct<shard: long, sizes: binary, letters: binary, counts: binary>>"
)
_LOOKUP_RESULTS_SCHEMA = (
    "block long, shard long, sizes binary, values binary, ranks binary"
)


class WordTable:
    """Eagerly splits the ``text`` of ``docs``. Other columns pass through to ``join_back``.

    If ``counted`` names a boolean column, words are counted in the rows where it is true.
    """

    def __init__(self, docs: DataFrame, split: Splitter, counted: str | None = None):
        rows = docs.select(struct(*docs.drop("text").columns).alias("row"), "text")
        row_type = rows.schema["row"].dataType.simpleString()
        ddl = f"rows array<{row_type}>, sizes binary, layout binary, shards binary, lists {_WORD_LISTS_TYPE}"
        blocks = map_batches(
            rows,
            partial(_split_blocks, split, counted, _estimate_shard_count(docs)),
            ddl,
        )
        self._blocks = materialize(
            blocks.withColumn("block", monotonically_increasing_id())
        )

    def describe(
        self, func: Callable[[pa.Array, np.ndarray], Columns], ddl: str
    ) -> DataFrame:
        """Build a DataFrame by applying ``func`` to each shard's distinct words and counts."""
        schema = arrow_schema(ddl)

        def describe_shard(word_lists: pa.Table) -> pa.Table:
            words, counts, _ = _distinct_words(word_lists)
            return to_arrow_table(func(words, counts), schema)

        return self._lists().groupBy("shard").applyInArrow(describe_shard, ddl)

    def join_back(self, lookup: WordLookup, assemble: Assembler, ddl: str) -> DataFrame:
        """Look up each distinct word once and assemble the documents from the results."""
        schema = arrow_schema(ddl)
        lookup_schema = arrow_schema(_LOOKUP_RESULTS_SCHEMA)

        def look_up_shard(word_lists: pa.Table) -> pa.Table:
            return to_arrow_table(
                _look_up_word_lists(word_lists, lookup), lookup_schema
            )

        def assemble_block(block: pa.Table, results: pa.Table) -> pa.Table:
            parts = _join_by_position(block, results)
            return pa.concat_tables(
                to_arrow_table(assemble(*part), schema) for part in parts
            )

        results = (
            self._lists()
            .groupBy("shard")
            .applyInArrow(look_up_shard, _LOOKUP_RESULTS_SCHEMA)
        )
        layouts = self._blocks.drop("lists").groupBy("block")
        return layouts.cogroup(results.groupBy("block")).applyInArrow(
            assemble_block, ddl
        )

    def _lists(self) -> DataFrame:
        return self._blocks.select("block", inline("lists"))


def _estimate_shard_count(docs: DataFrame) -> int:
    """Use one shard per shuffle partition, or more if the input file size requires it."""
    conf = docs.sparkSession._jsparkSession.sessionState().conf()
    leaves = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    input_bytes = sum(size for size in sizes if size < conf.defaultSizeInBytes())
    return max(conf.numShufflePartitions(), input_bytes // STORED_BYTES_PER_SHARD)


def _split_blocks(
    split: Splitter, counted: str | None, shard_count: int, batches: Batches
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches, LAYOUT_BYTES):
        words, shards, layout, sizes = _encode_block(block, split, shard_count)
        counts = np.zeros(len(words), np.int64)
        if counted:
            is_counted = block["row"].field(counted).to_numpy(zero_copy_only=False)
            counts = np.bincount(
                layout[np.repeat(is_counted, sizes)], minlength=len(words)
            )

        order = np.argsort(shards, kind="stable")
        words, counts, bounds = (
            words.take(order),
            counts[order],
            run_offsets(shards[order]),
        )
        word_sizes = byte_sizes(words)
        word_lists = [
            {
                "shard": shards[order[start]],
                "sizes": pack_numbers(word_sizes[start:end]),
                "letters": zstandard.compress(word_bytes, WORD_LIST_COMPRESSION_LEVEL),
                "counts": pack_numbers(counts[start:end]),
            }
            for (start, end), word_bytes in zip(
                pairwise(bounds), concat_by_offsets(words, bounds)
            )
        ]
        yield {
            "rows": list_array(block["row"], np.array([0, len(block)])),
            "sizes": [pack_numbers(sizes)],
            "layout": [pack_numbers(layout)],
            "shards": [pack_numbers(shards)],
            "lists": [word_lists],
        }


def _encode_block(
    block: pa.RecordBatch, split: Splitter, shard_count: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct words, their shards, its layout and each document's word count.

    To improve compression, frequent words get the lowest indices, with ties sorted by shard and word.
    """
    words, offsets = zip(
        *(split(to_utf8_bytes(part["text"])) for part in iter_text_blocks([block]))
    )
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    words = encoded.dictionary
    layout = encoded.indices.to_numpy()
    shards = (hash_values(words) % np.uint64(shard_count)).view(np.int64)
    keys = {"rarity": -np.bincount(layout), "shard": shards, "word": words}
    order = pc.sort_indices(
        pa.record_batch(keys), [(key, "ascending") for key in keys]
    ).to_numpy()
    ranks = np.argsort(order).astype(np.int32)
    return (
        words.take(order),
        shards[order],
        ranks[layout],
        np.concatenate([*map(np.diff, offsets)]),
    )


def _distinct_words(
    word_lists: pa.Table,
) -> tuple[pa.Array, np.ndarray, list[np.ndarray]]:
    """Return a shard's distinct words, their counts and each word list's dictionary indices."""
    sizes = [unpack_numbers(packed) for packed in to_utf8_bytes(word_lists["sizes"])]
    word_bytes = b"".join(
        map(zstandard.decompress, to_utf8_bytes(word_lists["letters"]))
    )
    encoded = binary_array(
        word_bytes, sizes_to_offsets(np.concatenate(sizes))
    ).dictionary_encode()
    indices = encoded.indices.to_numpy()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(counts, indices, _unpack_column(word_lists["counts"]))
    return (
        encoded.dictionary,
        counts,
        np.split(indices, sizes_to_offsets([*map(len, sizes)])[1:-1]),
    )


def _look_up_word_lists(word_lists: pa.Table, lookup: WordLookup) -> Columns:
    words, counts, list_indices = _distinct_words(word_lists)
    results = lookup(words, counts)
    sizes, values, ranks = zip(
        *(_pack_lookup_results(results.take(indices)) for indices in list_indices)
    )
    packed = {"sizes": sizes, "values": values, "ranks": ranks}
    return {"block": word_lists["block"], "shard": word_lists["shard"], **packed}


def _pack_lookup_results(results: pa.ListArray) -> tuple[bytes, bytes, bytes]:
    """Pack results as list lengths, distinct values by frequency, and the rank of each value."""
    encoded = results.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    order = np.argsort(-np.bincount(codes))
    return (
        pack_numbers(results.value_lengths().to_numpy()),
        pack_numbers(encoded.dictionary.to_numpy()[order]),
        pack_numbers(np.argsort(order)[codes]),
    )


def _join_by_position(
    block: pa.Table, results: pa.Table
) -> Iterator[tuple[pa.StructArray, pa.ListArray, np.ndarray]]:
    results = results.sort_by("shard")
    packed = zip(to_utf8_bytes(results["values"]), to_utf8_bytes(results["ranks"]))
    decoded = (
        unpack_numbers(values)[unpack_numbers(ranks)] for values, ranks in packed
    )
    decoded = np.concatenate([np.empty(0, np.int64), *decoded])
    by_shard = list_array(decoded, sizes_to_offsets(_unpack_column(results["sizes"])))
    by_rank = by_shard.take(
        np.argsort(np.argsort(_unpack_column(block["shards"]), kind="stable"))
    )
    rows = pc.list_flatten(block["rows"]).combine_chunks()
    layout = _unpack_column(block["layout"])
    sizes = _unpack_column(block["sizes"])
    offsets = sizes_to_offsets(sizes)
    for row_slice in bounded_slices(sizes, BLOCK_BYTES // 8):
        word_indices = layout[offsets[row_slice.start] : offsets[row_slice.stop]]
        yield rows[row_slice], by_rank.take(word_indices), sizes_to_offsets(
            sizes[row_slice]
        )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers as varints split into 7-bit planes, lowest bits first."""
    planes = [len(numbers).to_bytes(4, "little")]
    while len(numbers):
        has_more = numbers > 127
        planes.append(
            (numbers.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7).tobytes()
        )
        numbers = numbers[has_more] >> 7
    return zstandard.compress(b"".join(planes), 1)


def unpack_numbers(packed: bytes) -> np.ndarray:
    def decode_planes(planes: np.ndarray, count: int) -> np.ndarray:
        numbers = (planes[:count] & 127).astype(np.int64)
        if len(continued := np.flatnonzero(planes[:count] > 127)):
            numbers[continued] |= decode_planes(planes[count:], len(continued)) << 7
        return numbers

    data = zstandard.decompress(packed)
    return decode_planes(
        np.frombuffer(data, np.uint8)[4:], int.from_bytes(data[:4], "little")
    )


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.int64), *map(unpack_numbers, to_utf8_bytes(column))]
    )
