"""Verify that chunk-based deduplication groups texts if and only if they are equal ignoring whitespace."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tallyhaul.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_exact_duplicates,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    documents,
    generate_text,
)
from tests.support import to_sorted_tuples

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_chunking_is_lossless_and_insertion_changes_only_nearby_chunks(spark):
    latin = generate_text(1, 20_000)
    cyrillic = latin.translate(
        str.maketrans("bdfgklmnprstvaeiou", "бдфгклмнпрстваеіоу")
    )
    texts = [latin, f"inserted {latin}", cyrillic, f"вставка {cyrillic}", "a" * 20_000]
    chunked_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", ChunkingConfig().chunks(F.col("text"))
    )
    chunk_lists = [chunks for _, chunks in to_sorted_tuples(chunked_df)]
    assert [
        "".join(chunks).encode("latin-1").decode() for chunks in chunk_lists
    ] == texts
    assert (
        max(len(chunk) for chunks in chunk_lists for chunk in chunks)
        <= ChunkingConfig.max_bytes
    )
    for before, after in (chunk_lists[0:2], chunk_lists[2:4]):
        assert len(before) > 20 and len(set(after) - set(before)) <= 3


def test_keeps_longest_original_text_and_breaks_ties_by_lowest_id(any_size):
    texts = ["ab", "a b", "a\tb", "a\x0b\x0c\r\nb", "a\xa0b", "AB", "ba", "é é", "éé "]
    assert to_sorted_tuples(
        find_exact_duplicates(documents(any_size, list(enumerate(texts)))),
        *RESULT_COLUMNS,
    ) == [
        *((doc_id, 3, 4, doc_id == 3) for doc_id in range(4)),
        *((doc_id, doc_id, 1, True) for doc_id in (4, 5, 6)),
        (7, 7, 2, True),
        (8, 7, 2, False),
    ]


def test_fingerprint_collisions_and_reordered_chunks_cause_no_false_matches(any_size):
    texts = [generate_text(seed, 12) for seed in range(40)] + [
        "aaaaaabbbbbb",
        "bbbbbbaaaaaa",
        "aaaaaa",
        "aaaaaa" * 2,
    ]
    docs = documents(any_size, list(enumerate(texts * 2)))
    groups_df = find_exact_duplicates(
        docs, ChunkingConfig(min_bytes=4, max_bytes=6, window=2, fingerprint_bits=1)
    )
    assert to_sorted_tuples(groups_df, *RESULT_COLUMNS) == [
        (n, n % len(texts), 2, n < len(texts)) for n in range(2 * len(texts))
    ]


def test_compares_long_texts_in_full_alongside_large_duplicate_group(large):
    rows = [(0, LONG_TEXT), (1, LONG_TEXT.replace(" ", "\n\n")), (2, f"{LONG_TEXT}x")]
    rows += [(doc_id, "hot") for doc_id in range(3, 99)]
    actual = to_sorted_tuples(
        find_exact_duplicates(documents(large, rows)), *RESULT_COLUMNS
    )
    assert actual[:3] == [(0, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True)]
    assert actual[3:] == [(n, 3, 96, n == 3) for n in range(3, 99)]


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    groups_df = find_exact_duplicates(docs).cache()
    blank_df = groups_df.filter(F.col("text_sha256") == hashlib.sha256().hexdigest())
    assert to_sorted_tuples(blank_df, *RESULT_COLUMNS) == [
        (doc_id, 3, 4, doc_id == 3) for doc_id in (None, 1, 2, 3)
    ]
    assert to_sorted_tuples(
        groups_df.filter("doc_id > 4"), *RESULT_COLUMNS, "rows"
    ) == [(5, 5, 2, True, 2), *[(6, 6, 1, True, 1)] * 2]
    groups_df.unpersist()

    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_sorted_tuples(deduplicated_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in (None, -(2**63), 3, 4, 5, 6, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_tuples(drop_exact_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, data_root):
    assert_matches_reference_sql(spark, exact_duplicate_groups, data_root / "sf0.01")
