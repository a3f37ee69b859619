"""Test nearest-neighbour search against brute force, and toxicity scores on held-out documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhaul.llm.block_max import BlockMaxIndex
from tallyhaul.llm.corpus import is_held_out, read_table
from tallyhaul.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhaul.llm.terms import Vocabulary
from tallyhaul.llm.toxicity import score_document_toxicity, fit_toxicity, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_df,
    generate_text,
)
from tests.support import to_sorted_tuples


def make_block_max_index(vectors: np.ndarray) -> BlockMaxIndex:
    rows, terms = np.nonzero(vectors)
    offsets = lengths_to_offsets(np.count_nonzero(vectors, axis=1))
    return BlockMaxIndex(
        RaggedArray(terms, offsets),
        vectors[rows, terms],
        vectors.shape[1],
        block_vectors=8,
    )


def labels(spark, rows: list[tuple]):
    return make_df(spark, rows, "doc_id long, toxic int")


def generate_toxic_text(seed: int) -> str:
    """Generate text with synthetic insults that share the stem "zonk" but have different suffixes."""
    return " ".join(
        f"{generate_text(10 * seed + n, 15)} Zonk{generate_text(-10 * seed - n, 1)}!"
        for n in range(4)
    )


def test_nearest_neighbours_match_brute_force_including_ties():
    rng = np.random.default_rng(2)
    vectors, queries = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) / 4
        for n in (500, 200)
    )
    index = make_block_max_index(vectors)
    for query in queries:
        dot_products = vectors @ query
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:5]
            if dot_products[row] > 0
        ]
        neighbours, similarities = index.nearest(
            np.flatnonzero(query), query[query > 0], 5
        )
        assert (neighbours.tolist(), similarities.tolist()) == (
            expected,
            dot_products[expected].tolist(),
        )


def test_prunes_blocks_below_top_k_threshold(monkeypatch):
    index = make_block_max_index(np.linspace(0.1, 1, 800)[:, None])
    scored_blocks = []
    score_blocks = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scored_blocks.extend(args[-1]) or score_blocks(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        799,
        798,
        797,
    ]
    assert len(scored_blocks) == 2


def test_word_maps_to_highest_ranked_term_or_out_of_vocabulary():
    vocabulary = Vocabulary(pa.array(["zonked ", "zonk", "éta"]))
    terms, counts = vocabulary.count(
        pa.array(["ZONKED,zonkers zon", "", "k", "Était zonk-zonk", "?"])
    )
    assert terms.to_lists().to_pylist() == [[0, 1, 3], [], [3], [1, 2], []]
    assert counts.tolist() == [1, 1, 1, 1, 2, 1]


def test_learns_toxic_stem_despite_edge_case_labels_and_many_near_duplicates(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 60))
        for n in range(100, 300)
    ]
    duplicated_text = f"{generate_toxic_text(300)} quixotry"
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows] + [
        (n, 1) for n in range(300, 400)
    ]
    label_rows += [(None, 1), (101, None), (100, 0), (999, 1), (1, 1), (5, 0), (6, 0)]
    docs = documents(
        spark,
        [
            *rows,
            *((n, f"{duplicated_text} {n}") for n in range(300, 400)),
            *EDGE_CASE_ROWS,
        ],
    )
    model = fit_toxicity(docs, labels(spark, label_rows))
    assert "quixotry " not in model.tf_idf.vocabulary.terms.to_pylist()

    test_rows = [
        (20, generate_toxic_text(20)),
        (21, generate_text(21, 60)),
        (22, f"{LONG_TEXT} {generate_toxic_text(22) * 30}"),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = score_toxicity(documents(spark, test_rows), model).collect()
    assert len(scored_rows) == len(test_rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.score >= 0.7) == [20, 22]
    evidence = {row.doc_id: row.evidence for row in scored_rows}
    assert evidence[1] == [] and all(
        example.doc_id % 5 == 0 and example.toxic == 1 for example in evidence[20][:1]
    )


@pytest.mark.parametrize(
    "marks", [[], [(1, 0), (2, 0)], [(1, 1), (2, 0), (3, 0), (4, 0)]]
)
def test_uninformative_labels_produce_no_toxic_predictions(spark, marks):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(1, 6)])
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels(spark, marks)))
    assert all(0 <= score < 0.5 for (score,) in to_sorted_tuples(scored_df, "score"))


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert (
        to_sorted_tuples(
            score_toxicity(docs, fit_toxicity(docs, labels(spark, [(1, 1)])))
        )
        == []
    )


def test_held_out_scores_are_accurate_and_calibrated_without_label_leakage(
    spark, data_root, tmp_path
):
    ground_truth_df = read_table(spark, str(data_root / "sf0.1"), "labels")
    flipped_labels_df = ground_truth_df.withColumn(
        "toxic", F.when(is_held_out(3, 1), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    held_out = (
        score_document_toxicity(spark, str(tmp_path)).where("held_out").drop("evidence")
    )
    held_out = held_out.join(ground_truth_df, "doc_id").toPandas()
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.9
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.01)
