"""Byte-level BPE encoding and decoding from a token ranks file, producing the same ids as ``tiktoken``.

Texts are split by :mod:`tallyhaul.llm.pretokenizer`, and each new piece is merged once and cached. There is no shuffle.
Each input row yields one output row, even if its id is null or duplicated. Null or empty texts have no tokens. Task
memory scales with the longest single text, and merging a piece of n bytes takes O(n log n) time.
"""

from __future__ import annotations

import base64
import heapq
import struct
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.llm.corpus import select_id_and_text, read_table
from tallyhaul.llm.pieces import TOKEN_ID_DTYPE, PieceEncoder, resolve_vocabulary_path
from tallyhaul.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhaul.llm.workers import Batches, map_slices

RANKS_FILE = "byte_bpe_50k.tiktoken"


class BytePairCodec:
    """Encodes and decodes columns of text. A token's id is its rank, and every byte value must be in the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        self._token_lengths = RaggedArray.of_bytes(self._tokens).lengths
        self._encoder = PieceEncoder(lambda pieces: map(self._merge, pieces))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        return self._encoder.encode(texts)

    def byte_offsets(self, ids: RaggedArray) -> RaggedArray:
        """Return each token's start offset within the UTF-8 bytes of its text."""
        offsets = lengths_to_offsets(self._token_lengths.take(ids.values))
        return RaggedArray(
            (offsets[:-1] - np.repeat(offsets[ids.offsets[:-1]], ids.lengths)).astype(
                np.int32
            ),
            ids.offsets,
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token ids to bytes. An out-of-vocabulary id is an error."""
        tokens = RaggedArray.of_bytes(self._tokens.take(ids.values))
        return (
            RaggedArray(tokens.values, tokens.offsets[ids.offsets])
            .to_bytes()
            .cast(pa.binary())
        )

    def _merge(self, piece: bytes) -> bytes:
        """Repeatedly merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token."""
        get_rank, size = self._ranks.get, len(piece)
        if (piece_rank := get_rank(piece)) is not None:
            return struct.pack("<I", piece_rank)
        # Segments form a doubly linked list indexed by start offset; an end offset of 0 marks a removed segment.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, stop = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != stop:
                continue
            ends[start], ends[middle], prev_starts[stop] = stop, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : stop])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], stop))
            if (
                stop < size
                and (rank := get_rank(piece[start : ends[stop]])) is not None
            ):
                heapq.heappush(heap, (rank, start, ends[stop]))
        ids = [get_rank(piece[start:stop]) for start, stop in enumerate(ends) if stop]
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def load_codec(ranks_path: str) -> BytePairCodec:
    """Load a codec from a file with one base64 token and its rank per line. Cached per process, across tasks."""
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    return BytePairCodec(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    )


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode documents as ``doc_id``, ``token_ids`` and ``byte_offsets``, which map token spans back to the text."""

    def encode_slices(batches: Batches) -> Batches:
        codec = load_codec(ranks_path)
        for batch in batches:
            ids = codec.encode(batch["text"])
            token_ids = ids.to_lists().cast(pa.list_(pa.int32()))
            offsets = codec.byte_offsets(ids).to_lists()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "byte_offsets": offsets,
                }
            )

    schema = "doc_id long, token_ids array<int>, byte_offsets array<int>"
    return map_slices(select_id_and_text(docs), "text", encode_slices, schema)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``decoded`` (binary, since a token span can end mid-character)."""

    def decode_slices(batches: Batches) -> Batches:
        codec = load_codec(ranks_path)
        for batch in batches:
            decoded = codec.decode(RaggedArray.of_lists(batch["token_ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    tokens_df = encoded_df.select(F.col("doc_id").cast("long"), "token_ids")
    return map_slices(
        tokens_df, "token_ids", decode_slices, "doc_id long, decoded binary"
    )


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``packed_ids`` (32-bit little-endian) and ``decoded``."""

    def round_trip_slices(batches: Batches) -> Batches:
        codec = load_codec(ranks_path)
        for batch in batches:
            ids = codec.encode(batch["text"])
            packed = ids.to_bytes().cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "packed_ids": packed,
                    "decoded": codec.decode(ids),
                }
            )

    return map_slices(
        select_id_and_text(docs),
        "text",
        round_trip_slices,
        "doc_id long, packed_ids binary, decoded binary",
    )


def with_digests(round_trip_df: DataFrame) -> DataFrame:
    """Compute token counts and SHA-256 digests from the output of :func:`round_trip`.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``packed_ids``. ``decoded_sha256`` equals
    the digest of the text, so it can be used later to verify that the encoding is lossless.
    """
    digests = named(
        n_tokens=(F.octet_length("packed_ids") / TOKEN_ID_DTYPE.itemsize).cast("long"),
        ids_sha256=F.sha2("packed_ids", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )
    return round_trip_df.select("doc_id", *digests, "packed_ids")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    round_trip_df = round_trip(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(RANKS_FILE, tokenizer_dir),
    )
    return with_digests(round_trip_df).drop("packed_ids")
