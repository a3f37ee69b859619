"""Test code lengths against a reference PPM coder, and language predictions on held-out documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhaul.llm.corpus import is_held_out, read_table
from tallyhaul.llm.language_id import (
    LanguageModel,
    predict_document_languages,
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tallyhaul.llm.ppm import ContextTree, extract_ngrams
from tallyhaul.llm.ragged import RaggedArray
from tests.llm.support import EDGE_CASE_ROWS, documents, make_df, generate_text
from tests.support import to_sorted_tuples

TRAINING_TEXTS = ["abracadabra", "a", "", "cadabra é abra", "barbara"]
CYRILLIC = str.maketrans("bdfgklmnprstvaeiou", "бдфгклмнпрстваеіоу")


def build_context_tree(texts: list[str], order: int) -> ContextTree:
    ngrams, counts = np.unique(
        extract_ngrams(RaggedArray.of_bytes(pa.array(texts)), order), return_counts=True
    )
    return ContextTree(ngrams.astype(np.int64), counts, order)


def reference_code_length(text: str, order: int) -> float:
    def get_contexts_per_byte(input_text: str):
        data = b"\xff" * order + input_text.encode()
        return [
            ([data[pos - size : pos] for size in range(order, -1, -1)], data[pos])
            for pos in range(order, len(data))
        ]

    counts = defaultdict(Counter)
    for contexts, byte in (
        pair for example in TRAINING_TEXTS for pair in get_contexts_per_byte(example)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in get_contexts_per_byte(text):
        excluded = set()
        for symbol_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                count
                for symbol, count in symbol_counts.items()
                if symbol not in excluded
            ) + len(symbol_counts)
            bits -= math.log2(symbol_counts.get(byte, len(symbol_counts)) / total)
            if byte in symbol_counts:
                break
            excluded.update(symbol_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def make_labelled_df(spark, rows: list[tuple]):
    return make_df(spark, rows, "doc_id long, text string, lang string")


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_coder(order):
    texts = ["abracadabra", "", "b", "rabé cab", "zzz abz", "你好"]
    model = LanguageModel(
        order, {"x": build_context_tree(TRAINING_TEXTS, order)}, {"x": 1}
    )
    lengths = model.code_lengths(RaggedArray.of_bytes(pa.array(texts)))[:, 0]
    assert lengths.tolist() == pytest.approx(
        [reference_code_length(text, order) for text in texts]
    )


@pytest.mark.parametrize("context", [b"abr", b"zbr", b"zzz", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(context):
    ngrams = int.from_bytes(context) * 256 + np.arange(256)
    assert np.exp2(
        -build_context_tree(TRAINING_TEXTS, 3).bits(ngrams)
    ).sum() == pytest.approx(1)


def test_handles_edge_case_rows_ties_and_unknown_scripts(spark):
    examples = [
        (1, generate_text(1, 3000), "b"),
        (2, generate_text(1, 3000), "a"),
        (3, generate_text(2, 3000).translate(CYRILLIC), "c"),
    ]
    model = fit_language_model(
        make_labelled_df(
            spark, [*examples, (4, None, "d"), (5, "unlabelled", None), (None, "", "e")]
        )
    )
    assert list(model.trees) == ["a", "b", "c"]

    docs = documents(
        spark,
        [*EDGE_CASE_ROWS, (7, "12 + 3½ = ?"), (8, "бадо кілу"), (9, "日本語の文章")],
    )
    result_rows = identify_languages(docs, model).collect()
    assert len(result_rows) == docs.count()
    predictions = {
        row.doc_id: (row.lang_pred, round(row.score, 3)) for row in result_rows
    }
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 7, 4, 8)] == [
        *[("und", 0)] * 4,
        ("a", 0.5),
        ("c", 1),
    ]

    identified_df = drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes
    assert to_sorted_tuples(
        identified_df.where("doc_id NOT IN (5, 6) AND doc_id > 0"), "doc_id", "score"
    ) == [(4, "score"), (8, "score")]


def test_empty_model_predicts_undetermined_and_keeps_documents_with_letters(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert to_sorted_tuples(identify_languages(docs, model)) == [
        (1, "und", 0, None),
        (2, "und", 0, None),
    ]
    assert to_sorted_tuples(drop_unidentified(docs, model), "doc_id") == [(1,)]
    assert to_sorted_tuples(identify_languages(documents(spark, []), model)) == []


def test_downsampling_majority_language_retains_rare_language(large):
    rows = [(n, generate_text(n, 100), "large") for n in range(200)] + [
        (200, "бадо кілу", "rare")
    ]
    assert list(
        fit_language_model(make_labelled_df(large, rows), training_bytes=5000).trees
    ) == ["large", "rare"]


def test_fits_language_when_every_text_exceeds_training_byte_budget(spark):
    rows = [(n, generate_text(n, 2000), f"language {n % 4}") for n in range(8)]
    model = fit_language_model(make_labelled_df(spark, rows), training_bytes=100)
    assert list(model.trees) == [f"language {n}" for n in range(4)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = read_table(spark, str(data_root / "sf0.01"), "documents")
    relabelled_df = docs.withColumn(
        "lang", F.when(is_held_out(4, 2), "wrong").otherwise(F.col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = (
        predict_document_languages(spark, str(tmp_path))
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.99
