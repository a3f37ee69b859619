"""A deterministic shuffle of the corpus into shards whose row counts differ by at most one.

Rows are numbered in ``doc_id`` order, and a keyed permutation maps each row number to a position in the shuffled
corpus. Position p is slot ``p div shards`` of shard ``p mod shards``. The mapping can be computed in either direction
from the seed and row count alone, and is independent of the input partitioning.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    to_keyed_rows,
    read_table,
    result_key,
    row_hash,
)
from tallyhaul.llm.hashing import splitmix64
from tallyhaul.llm.workers import ship_library
from tallyhaul.operators.windows import with_row_number
from tallyhaul.sources.scratch import stash

NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random bijection on ``range(size)``.

    A Feistel network permutes the integers below the next power of four. Out-of-range results are permuted again
    (cycle walking), which takes fewer than four passes on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, lambda values: self._feistel(values, self._keys))

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(
            positions, lambda values: self._feistel(values, self._keys[::-1])
        )

    @property
    def _keys(self) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([self.seed % 2**64], np.uint64))
            + np.arange(FEISTEL_ROUNDS, dtype=np.uint64)
        )

    def _feistel(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (splitmix64(right ^ key) & mask)
        return right << half_bits | left

    def _walk(
        self, inputs: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = inputs.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Build a manifest with each row's ``doc_id``, ``row_hash``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots are contiguous from 0. Only the manifest columns are shuffled. Null ids are numbered first, ties on id are
    broken by text hash, and each duplicate row gets its own slot. Null text is treated as empty.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    text_bytes = F.col("text").cast("binary")
    metadata_cols = named(
        size=F.octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES,
        text_crc32=F.crc32(text_bytes),
    )
    manifest = stash(
        select_id_and_text(docs).select("doc_id", row_hash(), *metadata_cols)
    )
    permutation = Permutation(manifest.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    ship_library(docs.sparkSession)
    permuted_rows = with_row_number(manifest, [], ROW_KEY, "row_number").withColumn(
        "position", permute(F.col("row_number") - 1)
    )
    assignment_cols = named(
        shard=(F.col("position") % shards).cast("int"),
        slot=F.expr(f"position div {shards:d}"),
    )
    return permuted_rows.select(*manifest.columns, *assignment_cols)


def write_shards(
    docs: DataFrame, output_dir: str, shards: int = NUM_SHARDS, seed: int = 0
) -> None:
    """Write ``slot`` and the ``document`` struct to ``<output_dir>/shard=<n>``, with files and rows in slot order.

    ``output_dir`` must not already exist. Multiple tasks can write to each shard. Rows with the same id and text
    are assigned that document's slots in arbitrary order.
    """
    assignments = stash(
        assign_shards(docs, shards, seed).select(result_key(), "shard", "slot")
    )
    assignments = with_row_number(assignments, ["key"], ["shard", "slot"], "repeat")
    assigned_rows = with_row_number(
        to_keyed_rows(docs), ["key"], ["key"], "repeat"
    ).join(assignments, ["key", "repeat"])
    sorted_rows = stash(
        assigned_rows.select("shard", "slot", F.col("row").alias("document"))
    ).orderBy("shard", "slot")
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, balanced by row count."""
    manifest = assign_shards(read_table(spark, data_dir, "documents"))
    # Row-count balancing reassigns every row when a shard is added, so grown_shard does not apply and is null.
    strategy, grown_shard = named(
        law=F.lit("rows"), grown_shard=F.lit(None).cast("int")
    )
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )
