"""Round-trip tests for token plane files."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tallyhaul.llm import token_planes
from tallyhaul.llm.pieces import TOKENIZER_FILE, resolve_vocabulary_path
from tallyhaul.llm.plane_format import (
    DOCUMENT_ENTRY,
    MAGIC,
    SEPARATOR,
    PlaneFile,
    PlaneLayout,
)
from tallyhaul.llm.token_planes import (
    read_token_files,
    round_trip_token_files,
    with_stream_start,
    write_token_files,
)
from tallyhaul.llm.workers import map_slices
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    library_ids,
    generate_text,
)
from tests.support import to_sorted_tuples, nulls_first


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def make_token_file(ids, layout: PlaneLayout) -> bytes:
    return (
        layout.pack(np.array(ids, "<u4"), np.zeros(0, DOCUMENT_ENTRY), place=0) + MAGIC
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**32 - 1)),
    st.sampled_from([1, 8]),
    st.integers(1, 20),
    st.data(),
)
def test_arbitrary_token_ranges_round_trip(ids, bits, ids_per_chunk, data):
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert (
        PlaneFile(make_token_file(ids, PlaneLayout(bits, ids_per_chunk)))
        .read(start, stop)
        .tolist()
        == ids[start:stop]
    )


@pytest.mark.parametrize("bits", [1, 8])
def test_plane_encoding_is_smaller_than_raw_uint16(bits):
    ids = library_ids(LONG_TEXT)
    assert len(make_token_file(ids, PlaneLayout(bits))) < 0.9 * 2 * len(ids)


def test_corruption_is_detected_and_other_chunks_remain_readable():
    ids = np.random.default_rng(1).integers(256, size=200).tolist()
    content = bytearray(make_token_file(ids, PlaneLayout(chunk_ids=100)))
    content[50] ^= 1
    assert PlaneFile(content).read(100, 200).tolist() == ids[100:]
    with pytest.raises(ValueError, match="damaged"):
        PlaneFile(content).read(0, 1)
    with pytest.raises(ValueError, match="complete"):
        PlaneFile(content[:-1])


def test_edge_case_rows_round_trip_in_id_order_and_index_covers_stream(
    any_size, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    layout = PlaneLayout(plane_bits=1, chunk_ids=100_000, file_ids=1000)
    write_token_files(
        documents(any_size, EDGE_CASE_ROWS),
        output_dir,
        resolve_vocabulary_path(TOKENIZER_FILE),
        layout=layout,
    )
    rows = sorted(
        with_stream_start(read_token_files(any_size, output_dir), output_dir).collect(),
        key=lambda row: row.start,
    )
    expected = sorted(
        (
            (doc_id, pack_token_ids([*library_ids(text), 2]))
            for doc_id, text in EDGE_CASE_ROWS
        ),
        key=nulls_first,
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]
    assert (
        sorted(((row.doc_id, row.packed_ids) for row in rows), key=nulls_first)
        == expected
    )
    *start_offsets, total_tokens = accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == start_offsets

    index = pq.read_table(f"{output_dir}/index").sort_by("start").to_pydict()
    assert [*index["start"], total_tokens] == list(
        accumulate(index["n_ids"], initial=0)
    )
    assert len(set(index["file"])) > 1


def test_rows_exchanged_with_python_workers_never_contain_entire_file(
    spark, tmp_path, monkeypatch
):
    max_payload_sizes = []

    def spy_map_slices(df, *args):
        result_df = map_slices(df, *args)
        binary_df = df if "content" in df.columns else result_df
        max_payload_sizes.append(binary_df.agg(F.max(F.length("content"))).first()[0])
        return result_df

    monkeypatch.setattr(token_planes, "map_slices", spy_map_slices)
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 100)) for doc_id in range(2000)]
    )
    output_dir = tmp_path / "tokens"
    write_token_files(
        docs,
        str(output_dir),
        resolve_vocabulary_path(TOKENIZER_FILE),
        layout=PlaneLayout(chunk_ids=1000),
    )
    assert read_token_files(spark, str(output_dir)).count() == 2000
    assert max(file.stat().st_size for file in output_dir.glob("files/part-*")) > 50_000
    assert len(max_payload_sizes) == 3
    assert max(max_payload_sizes) < 2500


def test_files_split_across_tasks_match_index_and_random_access_reads(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    rows = [
        (doc_id, generate_text(doc_id, 1000 if doc_id % 50 == 0 else doc_id % 90))
        for doc_id in range(300)
    ]
    expected = {
        doc_id: pack_token_ids([*library_ids(text), 2]) for doc_id, text in rows
    }
    output_dir = tmp_path / "tokens"
    layout = PlaneLayout(chunk_ids=500, file_ids=5000)
    write_token_files(
        documents(session, rows),
        str(output_dir),
        resolve_vocabulary_path(TOKENIZER_FILE),
        layout=layout,
    )
    files = {
        file.name: PlaneFile(file.read_bytes())
        for file in output_dir.glob("files/part-*")
    }

    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    tokens_df = read_token_files(session, str(output_dir))
    assert tokens_df.rdd.getNumPartitions() > 2 * len(files) > 4
    for row in tokens_df.collect():
        assert (
            files[row.file].read(row.start, row.start + row.n_tokens).tobytes()
            == expected[row.doc_id]
        )
    start_offsets = accumulate((len(ids) // 4 for ids in expected.values()), initial=0)
    with_offsets_df = with_stream_start(tokens_df, str(output_dir)).select(
        "doc_id", "start", "packed_ids"
    )
    assert to_sorted_tuples(with_offsets_df) == list(
        zip(expected, start_offsets, expected.values())
    )

    index = pq.read_table(
        output_dir / "index", columns=["file", "chunk", "offset", "size", "n_ids"]
    ).to_pydict()
    chunks = [
        (name, n, *entry[:3])
        for name, file in files.items()
        for n, entry in enumerate(file.chunks.tolist())
    ]
    assert sorted(zip(*index.values())) == sorted(chunks)


def test_token_ids_matching_separator_bytes_do_not_terminate_block():
    random_ids = np.random.default_rng(1).integers(256, size=400).tolist()
    ids = [*random_ids[:100], *SEPARATOR, *random_ids[100:]]
    (record,) = PlaneLayout().records(
        [(np.array(ids, "<u4"), np.zeros(0, DOCUMENT_ENTRY))], first_place=0
    )
    assert SEPARATOR not in record
    assert PlaneFile(record).read(0, len(ids)).tolist() == ids


def test_reads_single_block_file_without_terminator_but_rejects_truncated_file(
    spark, tmp_path
):
    doc_entries = np.array([(7, False, 2), (8, False, 1)], DOCUMENT_ENTRY)
    content = (
        PlaneLayout().pack(np.array([300, 2, 2], "<u4"), doc_entries, place=0) + MAGIC
    )
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a").write_bytes(content)
    expected = [
        (7, "a", 0, 2, pack_token_ids([300, 2])),
        (8, "a", 2, 1, pack_token_ids([2])),
    ]
    assert to_sorted_tuples(read_token_files(spark, str(tmp_path))) == expected
    # Simulate corruption by truncating the file.
    (tmp_path / "files" / "b").write_bytes(content[:-1])
    with pytest.raises(PythonException, match="not a complete"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, []), output_dir, resolve_vocabulary_path(TOKENIZER_FILE)
    )
    assert (
        to_sorted_tuples(
            with_stream_start(read_token_files(spark, output_dir), output_dir)
        )
        == []
    )


def test_query_offsets_and_checksums_match_reference_tokenizer(spark, data_root):
    expected, start = [], 0
    for row in (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = [*library_ids(row["text"]), 2]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(pack_token_ids(ids)))
        )
        start += len(ids)
    assert (
        to_sorted_tuples(round_trip_token_files(spark, str(data_root / "sf0.001")))
        == expected
    )
