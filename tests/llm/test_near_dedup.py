"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhaul.llm.minhash import MinHash
from tallyhaul.llm.near_dedup import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicates,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    documents,
    generate_text,
)
from tests.support import to_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(texts: list[str]) -> list[tuple]:
    word_lists = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in word_lists
    ]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 75 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((components[i], components[j]))
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [
        (n, len(shingle_sets[n]), component, n == component)
        for n, component in enumerate(components)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Build edited variants, a transitive chain with disjoint ends, texts sharing a passage, duplicates and threshold cases."""
    rng = random.Random(3)
    chain_words = generate_text(2, 400).split()
    passage = generate_text(3, 60)
    threshold_words = generate_text(4, 104).split()
    texts = [
        apply_random_edits(generate_text(1, 150), rng.randrange(8), rng)
        for _ in range(80)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 11)]
    texts += [
        f"{generate_text(100 + prefix_length, prefix_length)} {passage}"
        for prefix_length in range(3, 60)
    ]
    texts += ["Copied five words of text"] * 60 + [
        "COPIED five\twords  of text\n",
        "Two words",
        "two WORDS",
        "É",
        "é",
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:79]),
        " ".join(threshold_words[26:]),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("shared", [3, 30, 600])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(shared):
    minhash = MinHash(shingle_words=1)
    texts = [
        " ".join(f"{pair}.{n}" for n in range(size))
        for pair in range(300)
        for size in (shared, shared * 4 // 3)
    ]
    signatures = minhash.signatures(minhash.shingle_hashes(pa.array(texts)))
    agreement = signatures[::2] == signatures[1::2]
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.reshape(300, minhash.bands, minhash.rows).all(
        axis=2
    ).mean() == pytest.approx(0.75**5, abs=0.02)
    assert np.isin(
        signatures[0], minhash.shingle_hashes(pa.array(texts[:1])).values
    ).all()


def test_groups_match_brute_force_pairwise_comparison(any_size, corpus):
    assert to_sorted_tuples(
        find_near_duplicates(documents(any_size, list(enumerate(corpus)))),
        *RESULT_COLUMNS,
    ) == brute_force_near_dedup(corpus)


def test_finds_duplicate_pairs_dissimilar_to_bucket_representative(spark):
    # With one band of one row, each pair hashes only to the shared passage's bucket, whose representative matches neither text.
    minhash = MinHash(bands=1, rows=1)
    passages = [generate_text(seed, 200) for seed in range(200, 220)]
    passage = min(
        passages, key=lambda text: minhash.shingle_hashes(pa.array([text])).values.min()
    )
    pairs = [
        [f"{passage} {generate_text(seed, 80)}{suffix}" for suffix in ("", " more")]
        for seed in range(10, 30)
    ]
    texts = [text for pair in pairs for text in pair]
    buckets = minhash.sketch(pa.array(texts))["buckets"].flatten().to_pylist()
    assert buckets[::2] == buckets[1::2] and max(map(buckets.count, buckets)) >= 10
    assert to_sorted_tuples(
        find_near_duplicates(documents(spark, list(enumerate(texts))), minhash),
        *RESULT_COLUMNS,
    ) == brute_force_near_dedup(texts)


def test_keeps_edge_case_rows_and_drops_near_duplicates(spark):
    near_duplicates = [
        (10, f"{LONG_TEXT} and a new ending"),
        (11, "UNDER the same id"),
        (12, "one row  twice"),
    ]
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *near_duplicates,
            (13, LONG_TEXT[:700_000]),
            (14, "a row without an id"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, None, -(2**63), 1, 2, 3, 4, 5, 5, 6, 6, 13, 14)
    ]


def test_empty_input_returns_no_groups(spark):
    assert to_sorted_tuples(find_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, near_duplicate_groups, data_root / "sf0.01")
