"""Test byte-level BPE against the reference pre-tokenization regex and tiktoken."""

from __future__ import annotations

import base64
import hashlib
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhaul.llm import bpe
from tallyhaul.llm.pieces import (
    TOKENIZER_FILE,
    PieceEncoder,
    library_encoder,
    resolve_vocabulary_path,
)
from tallyhaul.llm.pretokenizer import split_pieces
from tallyhaul.llm.ragged import RaggedArray
from tests.llm.support import EDGE_CASE_ROWS, documents, library_ids, generate_text
from tests.support import to_sorted_tuples, nulls_first

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARACTERS = "'' \n\t\x1c\x85\xa0\u3000stmdrvelLSaé中1½.-\u0301\U0001f44d"
EDGE_CASE_TEXT = st.text(
    st.sampled_from(EDGE_CASE_CHARACTERS) | st.characters(codec="utf-8")
)


def load_tiktoken_encoding(file_name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(file_name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        file_name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected():
    return load_tiktoken_encoding(bpe.RANKS_FILE)


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return resolve_vocabulary_path(bpe.RANKS_FILE)


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("' \nsrela1.", repeat=length)
    ]
    pieces = (
        split_pieces(RaggedArray.of_bytes(pa.array(texts)))
        .to_bytes()
        .cast(pa.large_string())
    )
    assert pieces.to_pylist() == [
        piece
        for matches in map(regex.compile(PATTERN).findall, texts)
        for piece in matches
    ]


def test_code_point_classification_matches_tiktoken(expected, ranks_path):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x33000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert bpe.load_codec(ranks_path).encode(pa.array([text]))[
        0
    ].tolist() == expected.encode_ordinary(text)


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_encoding_matches_tiktoken_and_round_trips(expected, ranks_path, texts):
    codec = bpe.load_codec(ranks_path)
    ids = codec.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(map(expected.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_library_encoder_matches_full_text_encoding(texts):
    encoder = library_encoder(resolve_vocabulary_path(TOKENIZER_FILE))
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


def test_library_encoder_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        library_encoder(resolve_vocabulary_path("word_bpe_49k.json"))


@pytest.mark.parametrize("file_name", [bpe.RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_long_pieces_and_tied_merge_ranks_match_tiktoken(file_name):
    texts = [
        "a" * 20_001,
        "=" * 9_999,
        " " * 5_000 + "x",
        generate_text(1, 3_000).replace(" ", ""),
        "Привіт" * 500,
    ]
    ids = bpe.load_codec(resolve_vocabulary_path(file_name)).encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == list(
        map(load_tiktoken_encoding(file_name).encode_ordinary, texts)
    )


def test_full_cache_retains_oldest_entries():
    cache_misses = []

    def encode_as_length(pieces):
        cache_misses.extend(pieces)
        return [struct.pack("<I", len(piece)) for piece in pieces]

    encoder = PieceEncoder(encode_as_length, capacity=4)
    for _ in range(2):
        assert encoder.encode(pa.array(["a bb c d e c"]))[0].tolist() == [
            1,
            3,
            2,
            2,
            2,
            2,
        ]
    assert cache_misses == [b"a", b" bb", b" c", b" d", b" e", b" d", b" e"]


def test_long_pieces_are_encoded_whole_but_not_cached():
    cache_miss_lengths = []

    def encode_as_length(pieces):
        cache_miss_lengths.extend(map(len, pieces))
        return [struct.pack("<I", len(piece)) for piece in pieces]

    encoder = PieceEncoder(encode_as_length)
    for _ in range(2):
        assert encoder.encode(pa.array(["x" * 100_000 + " short"]))[0].tolist() == [
            100_000,
            6,
        ]
    assert cache_miss_lengths == [100_000, 6, 100_000]


def test_encodes_and_decodes_edge_case_rows(spark, expected, ranks_path):
    encoded = bpe.encode(documents(spark, EDGE_CASE_ROWS), ranks_path)
    texts = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    expected_ids = [(doc_id, expected.encode_ordinary(text)) for doc_id, text in texts]
    assert to_sorted_tuples(encoded, "doc_id", "token_ids") == sorted(
        expected_ids, key=nulls_first
    )
    assert to_sorted_tuples(bpe.decode(encoded, ranks_path)) == sorted(
        ((doc_id, text.encode()) for doc_id, text in texts), key=nulls_first
    )


def test_offsets_map_tokens_to_source_bytes(spark, expected, ranks_path):
    texts = {1: "We'll meet in Łódź", 2: "", 3: "at  noon\n"}
    for doc_id, ids, offsets in bpe.encode(
        documents(spark, list(texts.items())).coalesce(1), ranks_path
    ).collect():
        spans = [
            texts[doc_id].encode()[start:stop]
            for start, stop in zip(offsets, [*offsets[1:], None])
        ]
        assert spans == expected.decode_tokens_bytes(ids)


def test_handles_invalid_utf8_null_token_ids_and_empty_input(spark, ranks_path):
    # The text is corrupted on purpose: 0xFF is never valid UTF-8.
    malformed = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a\xffb").cast("string").alias("text")
    )
    assert to_sorted_tuples(bpe.round_trip(malformed, ranks_path), "decoded") == [
        ("a\ufffdb".encode(),)
    ]
    assert to_sorted_tuples(
        bpe.decode(
            malformed.withColumn("token_ids", F.lit(None).cast("array<int>")),
            ranks_path,
        )
    ) == [(0, b"")]
    assert to_sorted_tuples(bpe.encode(documents(spark, []), ranks_path)) == []


def test_round_trip_query_returns_token_id_and_text_digests(spark, data_root, expected):
    def make_expected_row(doc_id: int, text: str, **_) -> tuple:
        ids = expected.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    assert to_sorted_tuples(
        bpe.bpe_round_trip(spark, str(data_root / "sf0.001"))
    ) == sorted(make_expected_row(**row) for row in rows)
