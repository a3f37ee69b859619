"""Per-document token counts for flat token files, which contain only token ids and have no index.

Sorted by name, the files form one stream in which a separator id terminates each document. Blocks of the stream are
scanned for separators independently. Prefix scans over the block summaries then give each block its token offset,
document offset and the start of the current document, so a document may span any number of blocks and files.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.functions import named
from tallyhaul.llm.binary_files import list_files, read_files, read_range, write_records
from tallyhaul.llm.corpus import select_id_and_text
from tallyhaul.llm.pieces import library_encoder
from tallyhaul.llm.workers import Batches, map_slices
from tallyhaul.operators.sizing import get_shuffle_partitions
from tallyhaul.operators.windows import with_previous_non_null, running_totals
from tallyhaul.sources.scratch import stash

IDS_PER_BLOCK = 1 << 20
# Each file holds the tokens for roughly this many megabytes of text.
SLICES_PER_FILE = 32
TOKENS, DOC_IDS = "kind=tokens", "kind=doc_ids"

_STREAM_ORDER = ("file", "block")
_SUMMARY_SCHEMA = "file string, block long, n_ids long, separators array<long>"


@dataclass(frozen=True)
class FlatFormat:
    """Flat file format: the NumPy dtype of the token ids, and the separator id reserved for terminating documents.

    A ``compressed`` file stores the same bytes as a zstandard stream, which is decompressed one block at a time.
    """

    dtype: str = "<u2"
    separator: int = 50256
    compressed: bool = False

    @property
    def ending(self) -> bytes:
        """The serialized separator."""
        return self.pack(np.array([self.separator]))

    def pack(self, ids: np.ndarray) -> bytes:
        """Serialize token ids to bytes. The results of multiple calls can be concatenated."""
        if ids.max(initial=0) > np.iinfo(self.dtype).max:
            raise ValueError(f"Token id {ids.max()} does not fit the type {self.dtype}")
        content = ids.astype(self.dtype).tobytes()
        return zstandard.compress(content) if self.compressed else content

    def blocks(self, content: pa.Buffer, block_ids: int) -> Iterator[np.ndarray]:
        """Yield a file's token ids in blocks of up to ``block_ids``."""
        stream = pa.input_stream(
            content, compression="zstd" if self.compressed else None
        )
        while block := stream.read(block_ids * np.dtype(self.dtype).itemsize):
            yield np.frombuffer(block, self.dtype)


def write_flat_files(
    docs: DataFrame, folder: str, tokenizer_path: str, form: FlatFormat = FlatFormat()
) -> None:
    """Tokenize ``docs`` into flat files under ``<folder>/kind=tokens``, without a shuffle.

    A file of the same name under ``kind=doc_ids`` lists the document ids in the same order, as JSON arrays, without
    offsets or lengths. Every row is written, including those with null or duplicate ids. A null or empty text is
    written as just the separator.
    """

    def tokenize(batches: Batches) -> Batches:
        encoder = library_encoder(tokenizer_path)
        for serial, batch in enumerate(batches):
            ids = encoder.encode(batch["text"])
            if (ids.values == form.separator).any():
                raise ValueError(
                    f"The separator {form.separator} is an ordinary token of {tokenizer_path}"
                )
            # Omit the last document's separator, since the writer appends one to each record.
            tokens = form.pack(np.insert(ids.values, ids.offsets[1:-1], form.separator))
            doc_ids = json.dumps(batch["doc_id"].to_pylist()).encode()
            yield pa.record_batch(
                {
                    "kind": ["tokens", "doc_ids"],
                    "serial": [serial] * 2,
                    "content": [tokens, doc_ids],
                }
            )

    records = map_slices(
        select_id_and_text(docs),
        "text",
        tokenize,
        "kind string, serial long, content binary",
    )
    write_records(
        records.sortWithinPartitions("kind", "serial"),
        folder,
        form.ending,
        SLICES_PER_FILE,
        ["kind"],
    )


def scan_documents(
    files: DataFrame, form: FlatFormat = FlatFormat(), block_ids: int = IDS_PER_BLOCK
) -> DataFrame:
    """Find the documents in flat ``files`` (``file``, ``content``) from any writer; each file must fit in task memory.

    ``document`` is a zero-based index, ``start`` is the token offset in the stream, and ``n_tokens`` excludes the
    separator. Any ids after the last separator form a final document, the only one with ``terminated`` set to false.
    """

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for file_name, content in zip(batch["file"].to_pylist(), batch["content"]):
                for block, ids in enumerate(
                    form.blocks(content.as_buffer(), block_ids)
                ):
                    yield _summarise_block(file_name, block, ids, form.separator)

    return _merge_block_summaries(
        map_slices(
            files.select("file", "content"), "content", scan_blocks, _SUMMARY_SCHEMA
        )
    )


def scan_large_files(
    spark: SparkSession,
    folder: str,
    form: FlatFormat = FlatFormat(),
    block_ids: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Scan uncompressed files of any size like :func:`scan_documents`, distributing their blocks across tasks.

    Each task reads its own blocks through Arrow, so ``folder`` must be mounted on the executors or be on a filesystem
    that Arrow supports. Empty files and a missing folder yield no documents; a file truncated mid-id raises an error.
    """
    if form.compressed:
        raise ValueError(
            "A compressed file cannot be entered midway; use scan_documents"
        )
    block_bytes = block_ids * np.dtype(form.dtype).itemsize

    def scan_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for file_name, uri, block in zip(*batch.to_pydict().values()):
                ids = np.frombuffer(
                    read_range(uri, block * block_bytes, block_bytes), form.dtype
                )
                yield _summarise_block(file_name, block, ids, form.separator)

    indices = F.sequence(F.lit(0), F.expr(f"(length - 1) div {block_bytes:d}"))
    blocks = (
        list_files(spark, folder)
        .filter("length > 0")
        .select("file", "uri", F.explode(indices).alias("block"))
    )
    partitioned_blocks = blocks.repartitionByRange(
        get_shuffle_partitions(blocks), *_STREAM_ORDER
    )
    return _merge_block_summaries(
        map_slices(partitioned_blocks, "uri", scan_blocks, _SUMMARY_SCHEMA)
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    form: FlatFormat = FlatFormat(),
    block_ids: int = IDS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``n_tokens`` for each document :func:`write_flat_files` wrote to ``folder``."""
    merged = F.replace(
        F.col("content").cast("string"),
        F.lit(b"]" + form.ending + b"[").cast("string"),
        F.lit(","),
    )
    parsed_ids = F.from_json(
        F.concat(F.substring_index(merged, "]", 1), F.lit("]")), "array<long>"
    )
    ids_by_file = stash(
        read_files(spark, f"{folder}/{DOC_IDS}").select(
            "file", parsed_ids.alias("doc_ids")
        )
    )
    ids_by_file = running_totals(ids_by_file, [], ["file"], documents=F.size("doc_ids"))
    ids_by_file = ids_by_file.select(
        (F.col("documents_so_far") - F.size("doc_ids")).alias("first"), "doc_ids"
    )
    id_lookup = ids_by_file.select(
        "first", F.posexplode("doc_ids").alias("index", "doc_id")
    )
    id_lookup = id_lookup.select(
        "doc_id", (F.col("first") + F.col("index")).alias("document")
    )
    documents = scan_documents(read_files(spark, f"{folder}/{TOKENS}"), form, block_ids)
    return documents.join(id_lookup, "document").select("doc_id", "start", "n_tokens")


def _summarise_block(
    file: str, block: int, ids: np.ndarray, separator: int
) -> pa.RecordBatch:
    """Return a one-row batch with the block's id count and separator positions."""
    positions = np.flatnonzero(ids == separator)
    return pa.record_batch(
        {
            "file": [file],
            "block": [block],
            "n_ids": [len(ids)],
            "separators": [positions],
        }
    )


def _merge_block_summaries(summaries: DataFrame) -> DataFrame:
    """Combine all block summaries of a stream into one row per document."""
    counts = {"ids": F.col("n_ids"), "documents": F.size("separators")}
    blocks = running_totals(stash(summaries), [], _STREAM_ORDER, **counts)
    global_positions = F.transform(
        "separators", lambda pos: pos + F.col("ids_so_far") - F.col("n_ids")
    )
    after_last_separator = F.try_element_at("separators", F.lit(-1)) + 1
    blocks = stash(blocks.withColumn("separators", global_positions))
    blocks = with_previous_non_null(
        blocks, [], _STREAM_ORDER, after_last_separator, "opened_at"
    )

    has_trailing_ids = F.coalesce(after_last_separator, "opened_at", F.lit(0)) < F.col(
        "ids_total"
    )
    is_unterminated = (F.col("ids_so_far") == F.col("ids_total")) & has_trailing_ids
    ends = F.when(
        is_unterminated, F.array_append("separators", F.col("ids_total"))
    ).otherwise(F.col("separators"))

    def build_document(end, index):
        start = F.coalesce(F.get("separators", index - 1) + 1, "opened_at", F.lit(0))
        doc_index = F.col("documents_so_far") - F.size("separators") + index
        terminated = index < F.size("separators")
        return F.struct(
            *named(
                document=doc_index,
                start=start,
                n_tokens=end - start,
                terminated=terminated,
            )
        )

    return blocks.select(F.inline(F.transform(ends, build_document)))
