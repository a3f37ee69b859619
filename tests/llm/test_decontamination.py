"""Test benchmark contamination detection against a brute-force search."""

from __future__ import annotations

import random

import pytest

from tallyhaul.llm.decontamination import (
    benchmark_contamination,
    measure_contamination,
    drop_contaminated,
)
from tallyhaul.llm.positional_index import find_phrases, build_inverted_index
from tallyhaul.sources.scratch import stash
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    documents,
    make_df,
)
from tests.support import to_sorted_tuples

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "items", "contaminated")


def benchmark(spark, items: list[tuple]):
    return make_df(spark, items, "item_id long, text string")


def brute_force_contamination(
    doc_id: int, words: list[str], items: dict[int, list[str]]
) -> tuple:
    matched_positions, matched_item_ids = set(), set()
    for item_id, item_words in items.items():
        for window in (
            item_words[offset : offset + 10]
            for offset in range(max(len(item_words) - 9, 1))
        ):
            for start in range(len(words)):
                if words[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(str(item_id))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


def test_matches_brute_force_with_frequent_words_and_overlapping_windows(any_size):
    rng = random.Random(8)
    items = {
        item_id: rng.choices("aab", k=rng.choice([7, 10, 13]))
        for item_id in range(5, 14)
    } | {20: ["c"]}
    texts = [rng.choices("abc", [30, 15, 1], k=rng.randrange(60)) for _ in range(40)]
    docs = documents(
        any_size, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    result_df = measure_contamination(
        docs,
        benchmark(
            any_size, [(item_id, " ".join(words)) for item_id, words in items.items()]
        ),
    )
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == [
        brute_force_contamination(doc_id, words, items)
        for doc_id, words in enumerate(texts)
    ]


def test_matching_handles_case_punctuation_and_minor_edits(spark):
    item = "One two three four five six seven eight nine tën"
    texts = [
        "So: ONE, two_three\nfour (five) six seven eight nine tën!",
        item.replace("ë", "Ë"),
        item.removesuffix(" tën"),
        item.replace("five", "five more"),
        item.replace("six seven", "seven six"),
        item.replace("five", "five and some more"),
    ]
    result_df = measure_contamination(
        documents(spark, list(enumerate(texts))), benchmark(spark, [(1, item)])
    )
    assert to_sorted_tuples(result_df, "doc_id", "n_hit", "near_items") == [
        (0, 10, []),
        (1, 0, []),
        (2, 0, []),
        (3, 0, ["1"]),
        (4, 0, ["1"]),
        (5, 0, []),
    ]


def test_persisted_full_index_supports_arbitrary_phrase_queries(spark):
    postings = stash(
        build_inverted_index(
            documents(spark, [(1, "to be or not to be"), (2, "not really to be")])
        )
    )
    phrases = make_df(
        spark,
        [(1, ["to", "be"]), (2, ["not", "to"]), (3, ["no"])],
        "phrase_id long, words array<string>",
    )
    assert to_sorted_tuples(
        find_phrases(postings, phrases, slop=1), "phrase_id", "doc_id", "start", "exact"
    ) == [
        (1, 1, 0, True),
        (1, 1, 4, True),
        (1, 2, 2, True),
        (2, 1, 3, True),
        (2, 2, 0, False),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    items = [
        (1, suffix),
        (2, "row twice"),
        (2, "row twice"),
        (None, "without"),
        (3, "the same"),
        (4, None),
        (5, "..."),
    ]
    docs = documents(spark, EDGE_CASE_ROWS)
    items = benchmark(spark, items)
    assert to_sorted_tuples(measure_contamination(docs, items), *RESULT_COLUMNS) == [
        (None, 0, 0, [], False),
        (None, 5, 1, [], True),
        (-(2**63), 7, 0, [], False),
        *((doc_id, 0, 0, [], False) for doc_id in (1, 2, 3)),
        (4, 200_000, 12, ["1"], True),
        *[(5, 3, 2, ["2"], True)] * 2,
        (6, 2, 0, [], False),
        (6, 4, 2, ["3"], True),
    ]
    decontaminated_df = drop_contaminated(docs, items)
    assert decontaminated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(decontaminated_df, "doc_id") == [
        (doc_id,) for doc_id in (None, -(2**63), 1, 2, 3, 6)
    ]


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "word")]), ([(1, "word")], [])])
def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows, items):
    result_df = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert to_sorted_tuples(result_df, *RESULT_COLUMNS) == [(1, 1, 0, [], False)] * len(
        rows
    )


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, benchmark_contamination, data_root / "sf0.01")
