"""Score documents with a neural language model trained on the corpus itself.

A word's probability is the log-bilinear model's probability of its class given the preceding
classes, times the word's smoothed probability within that class (Goodman, "Classes for fast maximum
entropy training", 2001). The most frequent words each get their own class, and the rest are grouped
by suffix. The model is therefore exactly normalised over the full vocabulary, which stays
distributed across the cluster, and only the small network is averaged between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, pmod, xxhash64

from starreel.llm.arrays import (
    binary_array,
    byte_sizes,
    list_array,
    sizes_to_offsets,
    to_utf8_bytes,
)
from starreel.llm.log_bilinear import START_CLASS, LogBilinear
from starreel.llm.tasks import (
    Batches,
    Columns,
    make_arrow_udf,
    bounded_slices,
    map_batches,
)
from starreel.llm.word_table import WordTable
from starreel.llm.words import split_words
from starreel.sources.scratch import materialize

SMOOTHING = 0.5

WORD_CLASSES = 96
SUFFIX_CLASSES = START_CLASS - WORD_CLASSES - 1
SUFFIX_BYTES = 2

# Weights are averaged across tasks after these percentages of the training documents.
AVERAGING_POINTS = (0, 10, 40, 100)
BATCH_TOKENS = 2**20

_END_TOKEN = b""
_DOC_STATS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double"
)
_CLASSIFIED_SCHEMA = f"{_DOC_STATS_SCHEMA}, score_in_class double, classes binary"


class WordClasses(NamedTuple):
    """Mapping from words to class IDs.

    IDs cover the individual ``words``, then the suffixes in ``endings``, then one fallback class
    for all other and out-of-vocabulary words. ``masses`` holds the total smoothed count per class.
    """

    words: pa.Array
    endings: pa.Array
    masses: np.ndarray
    train_tokens: int

    def classify(self, words: pa.Array, counts: np.ndarray) -> pa.ListArray:
        """Return a (count, class ID) pair for each word."""
        suffix_ids = pc.add(
            pc.index_in(_extract_suffixes(words), self.endings), len(self.words)
        )
        fallback_id = len(self.masses) - 1
        class_ids = (
            pc.coalesce(pc.index_in(words, self.words), suffix_ids)
            .fill_null(fallback_id)
            .to_numpy()
        )
        pairs = np.column_stack([counts, np.where(counts > 0, class_ids, fallback_id)])
        return list_array(pairs.ravel(), 2 * np.arange(len(words) + 1))

    def assemble(
        self, rows: pa.StructArray, pairs: pa.ListArray, offsets: np.ndarray
    ) -> Columns:
        counts, classes = pairs.flatten().to_numpy().reshape(-1, 2).T
        sum_per_doc = partial(np.add.reduceat, indices=offsets[:-1])
        log_count_sums = sum_per_doc(np.log10(counts + SMOOTHING))
        sizes = np.diff(offsets)
        return {
            "doc_id": rows.field("doc_id"),
            "held_out": pc.invert(rows.field("training")),
            "n_tokens": sizes,
            "n_known": sum_per_doc(counts > 0, dtype=np.int64),
            "base_score": log_count_sums - sizes * np.log10(self.masses.sum()),
            "score_in_class": log_count_sums
            - sum_per_doc(np.log10(self.masses)[classes]),
            "classes": binary_array(classes.astype(np.uint8).tobytes(), offsets),
        }


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on every token of the rows that are not ``held_out``, then score all rows.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. The result
    has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the text: ``base_score`` from add-half unigram
    counts and ``score`` from the model. Both map all out-of-vocabulary words to one extra token.
    ``score`` varies slightly with the partitioning, which determines the training order.

    A null or empty text yields only the end token, and long texts are never truncated. A null
    ``held_out`` is treated as false. Every row counts as a document regardless of its ID, including
    duplicates. Without training rows both scores are 0. Other columns are ignored, and empty input
    returns an empty result.
    """
    is_training = ~coalesce(held_out, lit(False))
    rows = docs.select(
        col("doc_id").cast("long"), is_training.alias("training"), "text"
    )
    table = WordTable(rows, _tokenize, counted="training")
    classes = _build_word_classes(table)
    classified = materialize(
        table.join_back(classes.classify, classes.assemble, _CLASSIFIED_SCHEMA)
    )

    prior = classes.masses / classes.masses.sum()
    state = _fit(classified.filter("NOT held_out"), prior)

    def score_classes(sequences: pa.Array) -> pa.Array:
        model = LogBilinear(prior, state)
        sizes = byte_sizes(sequences)
        scores = []
        for chunk in bounded_slices(sizes, BATCH_TOKENS):
            token_log_probs = model.log10_probabilities(to_utf8_bytes(sequences[chunk]))
            scores.append(
                np.add.reduceat(token_log_probs, sizes_to_offsets(sizes[chunk])[:-1])
            )
        return pa.array(np.concatenate(scores))

    class_score = make_arrow_udf(docs.sparkSession, score_classes, "double")("classes")
    return classified.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(classes.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (col("score_in_class") + class_score).alias("score"),
    )


def _tokenize(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    words = split_words(texts)
    sizes = np.insert(words.ends - words.starts, words.offsets[1:], len(_END_TOKEN))
    return binary_array(
        words.letters, sizes_to_offsets(sizes)
    ), words.offsets + np.arange(len(texts) + 1)


def _extract_suffixes(words: pa.Array) -> pa.Array:
    punct_bytes = punctuation.encode()
    return pa.array(
        [word.rstrip(punct_bytes)[-SUFFIX_BYTES:] for word in to_utf8_bytes(words)],
        pa.binary(),
    )


def _build_word_classes(table: WordTable) -> WordClasses:
    def extract_vocabulary(words: pa.Array, counts: np.ndarray) -> Columns:
        words = words.filter(counts > 0)
        return {
            "word": words,
            "ending": _extract_suffixes(words),
            "count": counts[counts > 0],
        }

    vocabulary = materialize(
        table.describe(extract_vocabulary, "word binary, ending binary, count long")
    )
    n_tokens, vocab_size = vocabulary.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    smoothed = vocabulary.withColumn("mass", col("count") + SMOOTHING)
    top_words = smoothed.orderBy(col("word") != _END_TOKEN, desc("mass"), "word").take(
        WORD_CLASSES
    )
    top_suffixes = (
        smoothed.filter(~col("word").isin([row.word for row in top_words]))
        .groupBy("ending")
        .agg(F.sum("mass").alias("mass"))
        .orderBy(desc("mass"), "ending")
        .take(SUFFIX_CLASSES)
    )
    masses = [row.mass for row in (*top_words, *top_suffixes)]
    return WordClasses(
        pa.array([row.word for row in top_words], pa.binary()),
        pa.array([row.ending for row in top_suffixes], pa.binary()),
        np.array([*masses, n_tokens + SMOOTHING * (vocab_size + 1) - sum(masses)]),
        n_tokens,
    )


def _fit(train_docs: DataFrame, prior: np.ndarray) -> np.ndarray:
    """Train for one epoch, fitting partitions independently with periodic parameter averaging."""
    state = LogBilinear(prior).state
    hash_bucket = pmod(xxhash64("doc_id", "n_tokens"), lit(100))
    for low, high in pairwise(AVERAGING_POINTS):
        round_docs = train_docs.filter(hash_bucket.between(low, high - 1)).select(
            "classes"
        )
        train_fn = partial(_train_partition, prior, state, low)
        partition_states = map_batches(
            round_docs, train_fn, "cell int, value float, tokens long"
        )
        weighted_mean = expr("sum(double(value) * tokens) / sum(tokens)")
        if averages := sorted(
            partition_states.groupBy("cell").agg(weighted_mean).collect()
        ):
            state = np.array([value for _, value in averages]).reshape(state.shape)
    return state


def _train_partition(
    prior: np.ndarray, state: np.ndarray, seed: int, batches: Batches
) -> Iterator[Columns]:
    model, n_tokens = LogBilinear(prior, state), 0
    rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
    for batch in batches:
        sizes = byte_sizes(batch["classes"])
        n_tokens += int(sizes.sum())
        for chunk in bounded_slices(sizes, BATCH_TOKENS):
            model.learn(to_utf8_bytes(batch["classes"][chunk]), rng)
    if n_tokens:
        indices = np.arange(model.state.size)
        yield {
            "cell": indices,
            "value": model.state.ravel(),
            "tokens": np.full(len(indices), n_tokens),
        }
