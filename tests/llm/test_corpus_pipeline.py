"""Tests that check each corpus pipeline stage against the previous stage's output."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from linetally.llm.corpus import read_table
from linetally.llm.pieces import read_model
from linetally.sources.inline import from_rows
from tests.llm.support import (
    brute_force_duplicate_classes,
    edge_case_documents,
    with_colliding_columns,
    split_words,
)
from tests.support import get_dataset_path, sort_rows, rows_of


def run_corpus_pipeline(spark, docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    edge_cases = from_rows(spark, edge_case_documents(), "doc_id bigint, text string")
    sample_docs = read_table(spark, get_dataset_path("sf0.001"), "documents")
    docs = with_colliding_columns(
        sample_docs.unionByName(edge_cases, allowMissingColumns=True)
    )
    stage_inputs = []

    def spy_on(stage):
        def record_and_apply(spark, df, directory):
            assert df.dtypes == docs.dtypes
            stage_inputs.append(rows_of(df.select("doc_id", "text")))
            return stage(spark, df, directory)

        return record_and_apply

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = run_corpus_pipeline(spark, docs, tmp_path)
    _, lang_filtered, deduplicated, mixed = stage_inputs

    assert set(rows_of(sample_docs.select("doc_id", "text"))) <= set(lang_filtered)
    assert all(text and any(map(str.isalpha, text)) for _, text in lang_filtered)
    canonical_ids = [
        (class_id,)
        for doc_id, class_id, _ in brute_force_duplicate_classes(
            list(set(lang_filtered))
        )
        if doc_id == class_id
    ]
    assert [row[:1] for row in deduplicated] == canonical_ids and len(
        deduplicated
    ) < len(lang_filtered)
    size_before, size_after = (
        sum(len(split_words(text)) for _, text in rows)
        for rows in (deduplicated, mixed)
    )
    assert (
        set(mixed) <= set(deduplicated)
        and max(Counter(mixed).values()) == 2
        and 1.3 < size_after / size_before < 1.7
    )
    tokenizer = SentencePieceProcessor(model_proto=read_model())
    expected = [
        (doc_id, ids := tokenizer.encode(text), len(ids), tokenizer.decode(ids) == text)
        for doc_id, text in mixed
    ]
    assert rows_of(encoded.drop("lang", "source")) == sort_rows(expected)


def test_empty_corpus(spark, tmp_path):
    assert run_corpus_pipeline(
        spark,
        read_table(spark, get_dataset_path("sf0.001"), "documents").limit(0),
        tmp_path,
    ).isEmpty()
