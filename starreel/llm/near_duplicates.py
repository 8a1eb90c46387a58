"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature is split into ``m`` chunks. If two signatures differ in fewer than ``m * (e + 1)``
positions, some chunk differs in at most ``e`` (Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing", 2012). Each chunk is indexed once per combination of ``e`` masked
positions, so every such pair is guaranteed to share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)

from starreel.llm.arrays import byte_sizes, list_array, to_utf8_bytes
from starreel.llm.linking import SimilarityRule, find_verified_edges
from starreel.llm.minhash import Shingles
from starreel.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_text_blocks,
    unique_column_name,
)
from starreel.operators.graphs import connected_components
from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize, materialize_steps

_SIGNATURE_SCHEMA = "doc_id long, size int, n_shingles long, chunks array<long>"


@dataclass(frozen=True)
class HammingIndex(SimilarityRule):
    """Index of ``chunks`` x ``chunk_places`` MinHash values, each truncated to its low ``bits``.

    The defaults find all pairs that differ in at most 31 of 64 positions. A pair exceeds that
    Hamming distance with probability 0.000015 at similarity 0.75, and less than 0.0000001 at 0.8.
    """

    bits: int = 16
    chunks: int = 16
    chunk_places: int = 4
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.bits * self.chunk_places > 64 or self.chunk_errors >= self.chunk_places:
            raise ValueError(
                "A chunk must fit 64 bits and have more places than errors."
            )

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def signatures(self, shingles: Shingles) -> np.ndarray:
        return shingles.minima(self.chunks * self.chunk_places) & np.uint32(
            2**self.bits - 1
        )

    def are_close(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return (candidates != signature).sum(axis=1) <= self.max_distance

    def pack(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each signature chunk into a 64-bit integer."""
        values = signatures.reshape(-1, self.chunks, self.chunk_places).astype(np.int64)
        return np.bitwise_or.reduce(
            values << self.bits * np.arange(self.chunk_places), axis=2
        )

    def with_keys(self, signatures: DataFrame) -> DataFrame:
        """Explode the packed ``chunks`` into one bucket ``key`` row per chunk and position mask."""
        value_mask = lit(2**self.bits - 1).cast("long")
        masks = [
            sum(
                (shiftleft(value_mask, self.bits * pos) for pos in masked_positions),
                lit(0),
            )
            for masked_positions in combinations(
                range(self.chunk_places), self.chunk_errors
            )
        ]
        key = xxhash64("pos", "mask", col("col").bitwiseOR(col("mask")))
        return (
            signatures.select("*", posexplode("chunks"))
            .withColumn("mask", explode(array(*masks)))
            .select(*signatures.columns, key.alias("key"))
        )


def find_near_duplicates(
    docs: DataFrame, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Documents share an edge if the exact
    Jaccard similarity of their shingle sets meets the index's threshold. ``component_id`` is the
    minimum ID in the connected component, and that document is marked ``kept``.

    A null or blank text has no shingles and no edges. Long texts are never truncated. Rows with the
    same ID count as one document with the edges of all their texts. A row with a null ID is not
    compared: it is kept, with a null component. Other columns are ignored, and empty input returns
    an empty result.
    """

    def assign_components() -> DataFrame:
        texts = docs.select(col("doc_id").cast("long"), "text")
        signatures = map_batches(
            texts, partial(_compute_signatures, index), _SIGNATURE_SCHEMA
        )
        signatures = materialize(
            signatures.withColumn("row", monotonically_increasing_id())
        )
        entries = index.with_keys(
            signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
        )
        entries = entries.selectExpr("key", "doc_id AS node", "size")
        edges = find_verified_edges(entries, texts.toDF("node", "text"), index)
        components = connected_components(edges).toDF("doc_id", "least")
        return lookup(signatures, components, "doc_id", row_id="row").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least, doc_id) AS component_id",
            "coalesce(least = doc_id, true) AS kept",
        )

    return materialize_steps(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, index: HammingIndex = HammingIndex()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their columns.

    Rows with the same ID and text are deduplicated, using the other columns as the tie-breaker.
    """
    duplicate_ids = (
        find_near_duplicates(docs, index).filter("NOT kept").select("doc_id")
    )
    rank_col = unique_column_name(docs, "copy")
    # Spark also applies this top-1 limit before the shuffle, so duplicate rows do not cause skew.
    dedup_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(rank_col)
    return (
        docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti")
        .withColumn(rank_col, to_json(struct("*").dropFields("text")))
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _compute_signatures(index: HammingIndex, batches: Batches) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        shingle_sets = Shingles.sets_of(
            to_utf8_bytes(block["text"]), index.shingle_words
        )
        chunks = index.pack(index.signatures(shingle_sets))
        yield {
            "doc_id": block["doc_id"],
            "size": byte_sizes(block["text"]),
            "n_shingles": shingle_sets.sizes,
            "chunks": list_array(
                chunks.ravel(), index.chunks * np.arange(len(block) + 1)
            ),
        }
