"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

    spark-submit corpus_pipeline.py <tables> <output>

``<tables>`` must contain ``documents.parquet`` and ``benchmark.parquet``. See each operator's
docstring for how its stage handles null ids, null text, duplicate rows and empty tables. Every
stage except the last preserves its input columns, including any extra ones.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from starreel.llm.bpe import encode_documents
from starreel.llm.decontamination import drop_contaminated
from starreel.llm.near_duplicates import drop_near_duplicates
from starreel.llm.quality import drop_low_quality
from starreel.llm.queries import BYTE_TOKENIZER_FILE, read_corpus
from starreel.llm.repeated_passages import remove_repeated_passages
from starreel.llm.vocabularies import resolve_tokenizer_path
from starreel.session import build_session
from starreel.sources.scratch import materialize


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop short, repetitive and outlier documents. Null text counts as short."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Remove later copies of passages, update ``n_chars`` and drop documents this empties."""
    deduped = remove_repeated_passages(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    row = when(col("n_removed") > 0, updated_row).otherwise(col("row"))
    return (
        deduped.filter("n_removed = 0 OR text != ''")
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with the benchmark."""
    return drop_contaminated(docs, read_corpus(spark, input_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and ``n_tokens``."""
    encoded = encode_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result in the shared scratch directory."""
    docs = read_corpus(spark, input_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, input_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
