"""Test the seeded permutation and the shard assignments derived from it."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhaul.llm.sharding import (
    Permutation,
    assign_shards,
    assign_document_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import to_sorted_tuples, nulls_first


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = Permutation(size, seed=-7)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_decorrelates_adjacent_indices_and_depends_on_seed():
    indices, size = np.arange(20_000), 3 * 10**12
    positions = Permutation(size, 1).forward(indices)
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.03
    assert np.histogram(positions, 10, (0, size))[0].min() > 1800
    assert not (positions == Permutation(size, 2).forward(indices)).any()
    with pytest.raises(ValueError):
        Permutation(5).forward(np.array([5]))


def test_shard_assignment_follows_id_rank_regardless_of_input_order(any_size):
    ids = [n * n for n in range(100)]
    positions = Permutation(100, seed=3).forward(np.arange(100))
    docs = documents(any_size, [(doc_id, "same") for doc_id in reversed(ids)])
    expected = [
        (doc_id, position % 7, position // 7)
        for doc_id, position in zip(ids, positions)
    ]
    assert (
        to_sorted_tuples(
            assign_shards(docs, shards=7, seed=3), "doc_id", "shard", "slot"
        )
        == expected
    )


def test_edge_case_rows_get_unique_slots_and_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    manifest = assign_shards(docs, shards=3).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = sorted(
        ((doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_rows),
        key=nulls_first,
    )
    assert (
        sorted(
            ((row.doc_id, row.size, row.text_crc32) for row in manifest),
            key=nulls_first,
        )
        == expected
    )
    assert sorted(3 * row.slot + row.shard for row in manifest) == list(
        range(len(EDGE_CASE_ROWS))
    )

    write_shards(docs, str(tmp_path / "shards"), shards=3)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        written_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        slot_assignments = [
            (row["slot"], row["document"]["doc_id"]) for row in written_rows
        ]
        assert slot_assignments == sorted(
            (row.slot, row.doc_id) for row in manifest if row.shard == shard
        )
        assert written_rows[0]["document"]["slot"] == "slot"


def test_empty_input_returns_no_assignments(spark):
    assert to_sorted_tuples(assign_shards(documents(spark, []))) == []


def test_query_distributes_rows_evenly_across_24_shards(spark, data_root):
    rows = assign_document_shards(spark, str(data_root / "sf0.001")).collect()
    assert sorted(24 * row.slot + row.shard for row in rows) == list(range(200))
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
