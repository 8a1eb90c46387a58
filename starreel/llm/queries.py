"""``(spark, data_dir)`` queries that run each corpus operator on a directory of Parquet tables.

The queries return per-document metrics and digests, which are small enough to store and compare
across runs. The underlying operators return the full texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starreel.llm.bpe import encode_documents
from starreel.llm.decontamination import find_contamination
from starreel.llm.language_model import score_documents
from starreel.llm.near_duplicates import find_near_duplicates
from starreel.llm.quality import assess_quality
from starreel.llm.repeated_bytes import remove_repeated_bytes
from starreel.llm.repeated_passages import remove_repeated_passages
from starreel.llm.token_files import read_token_files, write_token_files
from starreel.llm.vocabularies import resolve_tokenizer_path
from starreel.llm.wrappers import extract_main_text
from starreel.sources.scratch import new_location

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
PASSAGE_WORDS = 51


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched benchmark item ids."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return find_contamination(read_corpus(spark, data_dir), benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files and read back each document's offset and checksum."""
    output_dir = new_location(spark, "tokens")
    write_token_files(
        read_corpus(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split of the corpus."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_corpus(spark, data_dir), is_held_out)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a digest of the rest.

    ``n_passage_words`` counts the words in repeated passages of over 50 words, including those with
    too few bytes to be removed. ``has_repeats`` flags documents with either kind of duplicate.
    """
    docs = read_corpus(spark, data_dir)
    return remove_repeated_bytes(docs, passage_words=PASSAGE_WORDS).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "sha2(remaining, 256) AS kept_sha256",
        "aggregate(passages, 0L, (words, run) -> words + run.end - run.start) AS n_passage_words",
        "n_removed > 0 OR size(passages) > 0 AS has_repeats",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    return encode_documents(
        read_corpus(spark, data_dir), tokenizer_path, decode=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(trim(BOTH '[]' FROM to_json(ids)), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages across the corpus, keeping the first occurrence."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).selectExpr(
        "doc_id", "n_removed", "n_removed > 0 AS has_repeats", "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the threshold and outlier checks."""
    return assess_quality(read_corpus(spark, data_dir))
