from __future__ import annotations

from tokenizers import Tokenizer

import corpus_pipeline
from starreel.llm.queries import BYTE_TOKENIZER_FILE, read_corpus
from starreel.llm.vocabularies import resolve_tokenizer_path
from starreel.sources.scratch import materialize
from tests.llm.corpus import mutate_text, sort_rows, random_text
from tests.support.tables import sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["row", "kept", "spans", "n_removed", "n_hit", "row_id", "ids"]


def write_tables(spark, data_dir, rows, items) -> str:
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"7 `{c}`" for c in CONFLICTING_COLUMNS)
    )
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, rng, tmp_path):
    texts = {
        doc_id: f"{random_text(rng, 60)}\n{random_text(rng, 90)}"
        for doc_id in [*range(40), None]
    }
    question = random_text(rng, 14)
    shared_lines = [texts[doc_id].split("\n")[0] for doc_id in (2, 3)]
    texts |= {
        100: None,
        101: "too short",
        102: random_text(rng, 90).replace(" ", "### "),
    }
    texts |= {200: texts[0], 201: mutate_text(rng, texts[1], 2)}
    texts |= {
        300: f"{shared_lines[0]}\n{(unique_line := random_text(rng, 80))}",
        301: "\n".join(shared_lines),
    }
    texts |= {400: f"{random_text(rng, 70)} {question}"}
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in texts.items()
    ]
    data_dir = write_tables(spark, tmp_path, [*rows, rows[5]], [(1, question)])

    docs_df = read_corpus(spark, data_dir)
    removed_ids_by_stage = [{100, 101, 102}, {200, 201}, {301}, {400}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        result_df = materialize(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in removed_ids
        }
        assert result_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in result_df.collect()} == set(texts)
        docs_df = result_df

    texts[300] = unique_line
    assert sorted_rows(
        docs_df, "doc_id", "text", "n_chars", *CONFLICTING_COLUMNS
    ) == sort_rows(
        (doc_id, text, len(text), *[7] * len(CONFLICTING_COLUMNS))
        for doc_id, text in texts.items()
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    assert sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
    ) == sort_rows(
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in texts.items()
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
