"""Write a corpus as compressed token files in ``doc_id`` order, and read it back.

``<folder>/files`` holds files in :mod:`tallyhaul.llm.plane_format`; documents never span files. ``<folder>/index`` is a
Parquet table with each chunk's file, byte range and global token offset. Files are written and read block by block,
so task memory scales with the longest document rather than with file size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.llm.binary_files import read_records, write_records
from tallyhaul.llm.corpus import select_id_and_text, read_table
from tallyhaul.llm.pieces import (
    TOKEN_ID_DTYPE,
    TOKENIZER_FILE,
    PieceEncoder,
    library_encoder,
    resolve_vocabulary_path,
)
from tallyhaul.llm.plane_format import DOCUMENT_ENTRY, SEPARATOR, PlaneFile, PlaneLayout
from tallyhaul.llm.ragged import RaggedArray, lengths_to_offsets
from tallyhaul.llm.workers import Batches, map_slices, slice_bounds
from tallyhaul.operators.joins import skew_safe_join
from tallyhaul.operators.windows import running_totals
from tallyhaul.sources.scratch import new_scratch_folder, stash

EOS_TOKEN_ID = 2


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int = EOS_TOKEN_ID,
    layout: PlaneLayout = PlaneLayout(),
) -> None:
    """Tokenize ``docs``, append ``eos_id`` to each, and write the token files and index to a new ``folder``.

    The texts are shuffled once, to range-partition them by ``doc_id``. Every row is written: null ids sort first, and
    duplicate ids are ordered by text hash. A null or empty text is written as just ``eos_id``. The index is written
    last, so its presence marks the folder as complete.
    """

    def encode_blocks(batches: Batches) -> Batches:
        blocks = _pack_blocks(
            batches, library_encoder(tokenizer_path), eos_id, layout.block_ids
        )
        for record in layout.records(blocks, TaskContext.get().partitionId() << 32):
            yield pa.record_batch({"content": [record]})

    sorted_docs = select_id_and_text(docs).orderBy("doc_id", F.xxhash64("text"))
    records = map_slices(sorted_docs, "text", encode_blocks, "content binary")
    write_records(records, f"{folder}/files", SEPARATOR, layout.blocks_per_file)
    _build_chunk_index(_read_blocks(docs.sparkSession, folder)).write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``file``, file-relative ``start``, ``n_tokens`` and ``packed_ids``.

    Token ids are packed as 32-bit little-endian integers. Every chunk's checksum is verified.
    """

    def decode_blocks(batches: Batches) -> Batches:
        for file_name, block in _opened(batches):
            offsets = lengths_to_offsets(block.documents["n_tokens"])
            for start, stop in slice_bounds(block.documents["n_tokens"]):
                documents = block.documents[start:stop]
                bounds = offsets[start : stop + 1]
                ids = RaggedArray(block.read(bounds[0], bounds[-1]), bounds - bounds[0])
                columns = {
                    "doc_id": pa.array(
                        documents["doc_id"].copy(), mask=documents["lacks_id"].copy()
                    ),
                    "file": pa.repeat(file_name, len(ids)),
                    "start": block.first_id + bounds[:-1],
                    "n_tokens": ids.lengths,
                    "packed_ids": ids.to_bytes().cast(pa.binary()),
                }
                yield pa.record_batch(columns)

    schema = "doc_id long, file string, start long, n_tokens long, packed_ids binary"
    return map_slices(_read_blocks(spark, folder), "content", decode_blocks, schema)


def with_stream_start(documents: DataFrame, folder: str) -> DataFrame:
    """Convert ``start`` in the output of :func:`read_token_files` from a file-relative to a global token offset."""
    index = documents.sparkSession.read.parquet(f"{folder}/index")
    file_offsets = index.filter(F.col("chunk") == 0).select(
        "file", F.col("start").alias("_file_start")
    )
    joined = skew_safe_join(documents, file_offsets, ["file"], "left")
    return joined.withColumn("start", F.col("_file_start") + F.col("start")).drop(
        "_file_start"
    )


def round_trip_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset, length and checksum."""
    folder = new_scratch_folder(spark, "token-planes")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        folder,
        resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir),
    )
    docs = stash(
        read_token_files(spark, folder)
        .withColumn("ids_crc32", F.crc32("packed_ids"))
        .drop("packed_ids")
    )
    return with_stream_start(docs, folder).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _pack_blocks(
    batches: Batches, encoder: PieceEncoder, eos_id: int, block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's token ids and document table. A block holds as many documents as fit, and at least one."""
    tokens = np.empty(0, TOKEN_ID_DTYPE)
    doc_table = np.empty(0, DOCUMENT_ENTRY)
    for batch in batches:
        ids = encoder.encode(batch["text"])
        columns = (
            batch["doc_id"].fill_null(0),
            batch["doc_id"].is_null(),
            ids.lengths + 1,
        )
        tokens = np.concatenate(
            (tokens, np.insert(ids.values, ids.offsets[1:], eos_id))
        )
        doc_table = np.concatenate(
            (doc_table, np.rec.fromarrays(columns, DOCUMENT_ENTRY))
        )
        while len(tokens) >= block_ids:
            offsets = lengths_to_offsets(doc_table["n_tokens"][:block_ids])
            n_docs = max(np.searchsorted(offsets, block_ids, "right") - 1, 1)
            yield tokens[: offsets[n_docs]], doc_table[:n_docs]
            tokens = tokens[offsets[n_docs] :]
            doc_table = doc_table[n_docs:]
    if len(doc_table):
        yield tokens, doc_table


def _read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(spark, f"{folder}/files", SEPARATOR)


def _build_chunk_index(blocks: DataFrame) -> DataFrame:
    def extract_chunk_metadata(batches: Batches) -> Batches:
        for file_name, block in _opened(batches):
            n_chunks = len(block.chunks)
            columns = {
                "file": pa.repeat(file_name, n_chunks),
                "place": np.full(n_chunks, block.place),
                "chunk": block.first_chunk + np.arange(n_chunks),
                "offset": block.first_byte + block.chunks["offset"].astype(np.int64),
            }
            sizes = {
                field: block.chunks[field].astype(np.int64)
                for field in ("size", "n_ids")
            }
            yield pa.record_batch(columns | sizes)

    schema = "file string, place long, chunk long, offset long, size long, n_ids long"
    chunks = stash(map_slices(blocks, "content", extract_chunk_metadata, schema))
    chunks = running_totals(chunks, [], ["place", "chunk"], ids=F.col("n_ids"))
    start = (F.col("ids_so_far") - F.col("n_ids")).alias("start")
    return chunks.select("file", "chunk", start, "n_ids", "offset", "size")


def _opened(batches: Batches) -> Iterator[tuple[pa.Scalar, PlaneFile]]:
    for batch in batches:
        for file_name, content in zip(batch["file"], batch["content"]):
            yield file_name, PlaneFile(content.as_buffer())
