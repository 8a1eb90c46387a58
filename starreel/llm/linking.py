"""Turn hash bucket collisions into verified similarity edges without materializing every pair.

Buckets with the same minimum node ID are merged into a candidate group (``circle``), so duplicates
that collide on every key are compared only once. A task compares the members of a group, skips
pairs that are already connected, and emits one edge per member.

A group that is too large for one task is hash-partitioned (``part``), and its member with the most
collisions, the pivot (``head``), is replicated to every partition. Members connected to the pivot
need no further comparison with each other, so a large duplicate cluster resolves in linear time.
Only the unresolved members are then compared against every partition. Identical texts are
deduplicated first, so exact duplicates never multiply that work.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from starreel.llm.arrays import to_utf8_bytes
from starreel.llm.minhash import Shingles
from starreel.llm.tasks import Batches, Columns, map_batches, iter_group_blocks
from starreel.operators.groups import find_duplicate_keys, union_all
from starreel.operators.joins import lookup
from starreel.sources.scratch import materialize

# Added to each member's text size, so the byte limit also caps the members per partition.
MEMBER_OVERHEAD_BYTES = 8192

_PARTITION_KEY = ["circle", "part"]
_LABELS_SCHEMA = (
    "circle long, part long, parts long, head long, node long, label long, text binary"
)


@dataclass(frozen=True)
class SimilarityRule(ABC):
    """Match rule that filters pairs by signature, then verifies their shingle set similarity."""

    shingle_words: int = 5
    similarity_percent: int = 75
    part_bytes: int = 4 * 2**20

    @abstractmethod
    def signatures(self, shingles: Shingles) -> np.ndarray:
        """Return a signature matrix with one row per text."""

    @abstractmethod
    def are_close(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the rows of ``candidates`` that qualify for an exact comparison."""


def find_verified_edges(
    entries: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return enough (``source``, ``target``) edges to connect all matching nodes sharing a bucket.

    ``entries`` maps each ``node``, with the ``size`` of its text, to its bucket ``key``s. It is
    scanned several times. ``texts`` maps each ``node`` to its ``text``.
    """
    assigned = texts.join(_assign_partitions(entries, rule), "node").withColumn(
        "label", col("node")
    )
    local_labels = materialize(_compare(assigned, rule))
    results = [local_labels]
    split_groups = local_labels.filter("parts > 1 AND text IS NOT NULL")
    if not split_groups.filter("label != head").isEmpty():
        representatives, duplicates = _split_exact_duplicates(split_groups)
        results += [
            duplicates,
            _compare(_assign_cross_partitions(representatives, rule), rule),
        ]
    return union_all(
        df.selectExpr("node AS source", "label AS target") for df in results
    )


def _required_partitions(size: Column, rule: SimilarityRule) -> Column:
    return ceil(F.sum(size.cast("long") + MEMBER_OVERHEAD_BYTES) / rule.part_bytes)


def _assign_partitions(entries: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign each node to the candidate groups and partitions in which it must be compared."""
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("circle"), count("*").alias("rows")
    )
    collision_buckets = materialize(buckets.filter("rows > 1"))
    members = materialize(
        lookup(entries, collision_buckets, "key", row_id="node", how="inner")
        .groupBy("node")
        .agg(
            F.sum("rows").alias("collisions"),
            F.max("size").alias("size"),
            collect_set("circle").alias("circles"),
        )
        .select("node", "collisions", "size", explode("circles").alias("circle"))
    )
    groups = members.groupBy("circle").agg(
        least(_required_partitions(col("size"), rule), count("*")).alias("parts"),
        max_by("node", struct("collisions", "node")).alias("head"),
    )
    partitions_expr = "if(node = head, sequence(0L, parts - 1), array(pmod(xxhash64(circle, node), parts)))"
    joined = lookup(members, groups, "circle", row_id="node")
    return joined.selectExpr(
        "node", "circle", "parts", "head", f"explode({partitions_expr}) AS part"
    )


def _split_exact_duplicates(split_groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one representative per group and text, with its ``size``, and the duplicates.

    Duplicates are labelled with their representative. A member already connected to the pivot is
    preferred as the representative, since that resolves all of its duplicates.
    """
    members = split_groups.withColumns(
        {
            "size": octet_length("text"),
            "content": struct("circle", sha2("text", 256).alias("digest")),
            "seat": expr("struct(label != head AS unsettled, node, part)"),
        }
    )
    duplicate_keys = find_duplicate_keys(members, "content", "seat", first="original")
    duplicate_updates = {
        "label": expr("if(seat != original, original.node, label)"),
        "text": expr("if(seat != original, NULL, text)"),
    }
    relabelled = lookup(members, duplicate_keys, "content", row_id="seat").withColumns(
        duplicate_updates
    )
    relabelled = materialize(relabelled.select(*split_groups.columns, "size"))
    return relabelled.filter("text IS NOT NULL"), relabelled.filter("text IS NULL")


def _assign_cross_partitions(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Assign partitions for a blocked cross join of unresolved members with their whole group.

    All members are hashed to a ``part``, and those not connected to the pivot also to a ``band``.
    Each (part, band) pair becomes one partition.
    """
    groups = members.groupBy("circle").agg(
        _required_partitions(col("size"), rule).alias("parts"),
        _required_partitions(expr("if(label != head, size, NULL)"), rule).alias(
            "bands"
        ),
    )
    unresolved_groups = groups.filter("bands > 0")
    partitions_expr = """array_union(
        sequence(part, part + (bands - 1) * parts, parts),
        if(label = head, array(), sequence(band * parts, band * parts + parts - 1))
    )"""
    return (
        lookup(
            members.drop("parts"),
            unresolved_groups,
            "circle",
            row_id="node",
            how="inner",
        )
        .withColumn("part", pmod(xxhash64("circle", "node"), "parts"))
        .withColumn("band", pmod(xxhash64("node"), "bands"))
        .withColumn("part", explode(expr(partitions_expr)))
        .withColumn("parts", lit(1).cast("long"))
    )


def _compare(assigned: DataFrame, rule: SimilarityRule) -> DataFrame:
    rows = assigned.select(
        *_PARTITION_KEY, "parts", "head", "node", "label", col("text").cast("binary")
    )
    partitioned = rows.repartition(*_PARTITION_KEY).sortWithinPartitions(
        *_PARTITION_KEY
    )
    return map_batches(partitioned, partial(_label_partitions, rule), _LABELS_SCHEMA)


def _label_partitions(rule: SimilarityRule, batches: Batches) -> Iterator[Columns]:
    for block, offsets in iter_group_blocks(batches, _PARTITION_KEY):
        shingle_sets = Shingles.sets_of(
            to_utf8_bytes(block["text"]), rule.shingle_words
        )
        signatures = rule.signatures(shingle_sets)
        has_shingles = shingle_sets.sizes > 0
        labels = block["label"].to_numpy().copy()
        pivots = block["head"].to_numpy()
        for start, end in pairwise(offsets.tolist()):
            rows = start + np.flatnonzero(has_shingles[start:end])
            labels[rows] = _label_components(
                rows, labels[rows], pivots[start], shingle_sets, signatures, rule
            )
        is_done = (block["parts"].to_numpy() == 1) | ~has_shingles
        yield {
            **{
                name: block[name] for name in (*_PARTITION_KEY, "parts", "head", "node")
            },
            "label": labels,
            "text": block["text"].take(pa.array(np.arange(len(block)), mask=is_done)),
        }


def _label_components(
    rows: np.ndarray,
    labels: np.ndarray,
    pivot: int,
    shingle_sets: Shingles,
    signatures: np.ndarray,
    rule: SimilarityRule,
) -> np.ndarray:
    """Label each connected component with the pivot if present, otherwise its minimum label."""
    for i, row in enumerate(rows[:-1].tolist()):
        candidates = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        if len(candidates):
            candidates = candidates[
                rule.are_close(signatures[row], signatures[rows[candidates]])
            ]
        if len(candidates):
            candidates = candidates[
                shingle_sets.are_similar(row, rows[candidates], rule.similarity_percent)
            ]
        if len(candidates):
            labels_to_merge = np.append(labels[candidates], labels[i])
            new_label = pivot if pivot in labels_to_merge else labels_to_merge.min()
            labels[(labels[:, None] == labels_to_merge).any(axis=1)] = new_label
    return labels
