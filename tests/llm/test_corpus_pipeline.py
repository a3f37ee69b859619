"""Verify that each pipeline stage removes only the test records it is meant to filter."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, make_df, library_ids, generate_text
from tests.support import to_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def write_corpus(
    spark, corpus_dir, document_rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    make_df(spark, document_rows, DOCUMENTS_SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    make_df(spark, benchmark_rows, "item_id long, text string").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.fixture
def inputs(monkeypatch) -> dict[str, tuple]:
    """Record the schema and document IDs of each stage's input."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def wrapper(spark, docs, corpus_dir):
            stage_inputs[name] = docs.dtypes, [
                doc_id for (doc_id,) in to_sorted_tuples(docs.select("doc_id"))
            ]
            return stage(spark, docs, corpus_dir)

        return name, wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_each_stage_removes_only_its_target_records(spark, tmp_path, inputs):
    clean_texts = {
        doc_id: generate_text(doc_id or 99, 120) for doc_id in (None, *range(1, 10))
    }
    question = generate_text(50, 14)
    dirty_texts = {
        10: None,
        11: "1234 5678",
        20: clean_texts[1].replace(" ", "", 3),
        30: f"{clean_texts[2]} with a new ending",
        40: f"{generate_text(40, 60)} {question} {generate_text(41, 60)}",
    }
    rows = [
        (doc_id, text, None if doc_id == 4 else "xx")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    tokens_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [*rows, rows[3]], [(1, question)])
    )

    assert to_sorted_tuples(tokens_df, "doc_id", "packed_ids", "decoded_sha256") == [
        (
            doc_id,
            np.array(library_ids(text), "<u4").tobytes(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in clean_texts.items()
    ]
    assert len({tuple(dtypes) for dtypes, _ in inputs.values()}) == 1
    assert {
        name: [n for n in ids if n in dirty_texts or ids.count(n) > 1]
        for name, (_, ids) in inputs.items()
    } == {
        "language_id": [3, 3, 10, 11, 20, 30, 40],
        "exact_dedup": [3, 3, 20, 30, 40],
        "near_dedup": [30, 40],
        "decontamination": [40],
        "bpe_encoding": [],
    }


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("language_id", [None, 1, 2, 3]),
        ("exact_dedup", [None, 1, 2, 5]),
        ("near_dedup", []),
        ("decontamination", [5, 5, 6]),
        ("bpe_encoding", []),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, removed):
    items = [(1, "one row twice"), (None, "two texts"), (2, None)]
    corpus_dir = write_corpus(
        spark, tmp_path, [(*row, "xx") for row in EDGE_CASE_ROWS], items
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert name == "bpe_encoding" or result_df.dtypes == docs.dtypes
    retained_ids = [
        doc_id for (doc_id,) in to_sorted_tuples(result_df.select("doc_id"))
    ]
    assert Counter(retained_ids + removed) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
