"""Test distributed separator scans against a sequential scan of the token stream."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tallyhaul.llm import token_counts
from tallyhaul.llm.binary_files import read_files
from tallyhaul.llm.corpus import read_table
from tallyhaul.llm.pieces import TOKENIZER_FILE, resolve_vocabulary_path
from tallyhaul.llm.token_counts import (
    FlatFormat,
    count_tokens,
    scan_documents,
    scan_large_files,
    write_flat_files,
)
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, library_ids
from tests.support import to_sorted_tuples, nulls_first


def reference_document_spans(stream: list[int], separator: int) -> list[tuple]:
    spans, start = [], 0
    for offset, token in enumerate(stream):
        if token == separator:
            spans.append((len(spans), start, offset - start, True))
            start = offset + 1
    return spans + [(len(spans), start, len(stream) - start, False)] * (
        start < len(stream)
    )


@pytest.mark.parametrize(("dtype", "tail"), [("<u2", 0), ("<u4", 23)])
def test_scans_documents_across_block_and_file_boundaries(
    any_size, tmp_path, dtype, tail
):
    # The consecutive IDs 0x0100 and 0x0001 contain the separator's bytes, but not aligned to a token boundary.
    separator = 0x0101
    lengths = [0, 0, 6, 7, 8, 100, 1, 0, 13, 40]
    stream = [
        token
        for length in lengths
        for token in [*([0x0100, 0x0001] * 50)[:length], separator]
    ] + [9] * tail
    for file_index, part in enumerate(
        np.split(np.array(stream, dtype), [1, 9, 9, 50, 90, 140])
    ):
        (tmp_path / f"{file_index:02d}.bin").write_bytes(part.tobytes())
    spans_df = scan_documents(
        read_files(any_size, str(tmp_path)), FlatFormat(dtype, separator), block_ids=7
    )
    assert to_sorted_tuples(spans_df) == reference_document_spans(stream, separator)


def test_range_reads_match_reference_document_spans(spark, tmp_path):
    stream = np.random.default_rng(0).integers(0, 12, 300).tolist()
    for file_index, part in enumerate(
        np.split(np.array(stream, "<u4"), [1, 15, 15, 200])
    ):
        (tmp_path / f"part {file_index} 100%.bin").write_bytes(part.tobytes())
    assert to_sorted_tuples(
        scan_large_files(spark, str(tmp_path), FlatFormat("<u4", 3), block_ids=7)
    ) == reference_document_spans(stream, 3)
    with pytest.raises(ValueError, match="compressed"):
        scan_large_files(spark, str(tmp_path), FlatFormat(compressed=True))


def test_scans_file_exceeding_row_size_limit(spark, tmp_path):
    file_format = FlatFormat()
    large_offset = 2**30 + 5
    # The file is sparse: the holes between separators read as token ID 0 and use no disk space.
    with (tmp_path / "corpus.bin").open("wb") as file:
        for offset in (3, large_offset, large_offset + 2):
            file.seek(2 * offset)
            file.write(file_format.ending)
    expected = [
        (0, 0, 3, True),
        (1, 4, large_offset - 4, True),
        (2, large_offset + 1, 1, True),
    ]
    assert (
        to_sorted_tuples(scan_large_files(spark, str(tmp_path), file_format))
        == expected
    )


@pytest.mark.parametrize("packing", [None, "zstd"])
def test_flat_files_contain_only_token_ids_and_round_trip_edge_case_rows(
    spark, tmp_path, monkeypatch, packing
):
    monkeypatch.setattr(token_counts, "SLICES_PER_FILE", 2)
    output_dir = tmp_path / "flat"
    rows = [*EDGE_CASE_ROWS, (7, LONG_TEXT), (8, "between"), (9, LONG_TEXT)]
    file_format = FlatFormat(compressed=bool(packing))
    write_flat_files(
        documents(spark, rows).coalesce(1),
        str(output_dir),
        resolve_vocabulary_path(TOKENIZER_FILE),
        file_format,
    )
    files = sorted((output_dir / token_counts.TOKENS).glob("part-*"))
    stream = np.frombuffer(
        b"".join(pa.input_stream(file, packing).read() for file in files), "<u2"
    ).tolist()
    counts = count_tokens(
        spark, str(output_dir), file_format, block_ids=50_000
    ).collect()
    actual = [
        (doc_id, stream[start : start + n_tokens + 1])
        for doc_id, start, n_tokens in counts
    ]
    expected = [(doc_id, [*library_ids(text), 50256]) for doc_id, text in rows]
    assert sorted(actual, key=nulls_first) == sorted(expected, key=nulls_first)
    assert len(files) > 1 and len(stream) == sum(len(ids) for _, ids in expected)


def test_empty_input_returns_no_counts(spark, tmp_path):
    write_flat_files(
        documents(spark, []),
        str(tmp_path / "flat"),
        resolve_vocabulary_path(TOKENIZER_FILE),
    )
    assert to_sorted_tuples(count_tokens(spark, str(tmp_path / "flat"))) == []
    assert (
        to_sorted_tuples(
            scan_large_files(spark, str(tmp_path / "flat" / token_counts.TOKENS))
        )
        == []
    )


@pytest.mark.parametrize(
    ("form", "problem"),
    [(FlatFormat(separator=2), "ordinary"), (FlatFormat("u1", 255), "fit")],
)
def test_rejects_format_with_separator_collision_or_dtype_overflow(
    spark, tmp_path, form, problem
):
    docs = documents(spark, [(1, "#word")])
    with pytest.raises(PythonException, match=problem):
        write_flat_files(
            docs, str(tmp_path / "flat"), resolve_vocabulary_path(TOKENIZER_FILE), form
        )


def test_corpus_token_counts_match_reference_tokenizer(spark, data_root, tmp_path):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    expected = sorted((row["doc_id"], len(library_ids(row["text"]))) for row in rows)
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    output_dir = str(tmp_path / "flat")
    file_format = FlatFormat(compressed=True)
    write_flat_files(
        docs, output_dir, resolve_vocabulary_path(TOKENIZER_FILE), file_format
    )
    assert (
        to_sorted_tuples(
            count_tokens(spark, output_dir, file_format), "doc_id", "n_tokens"
        )
        == expected
    )
