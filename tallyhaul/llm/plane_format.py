"""A compact token file format that stores ids as compressed bit planes or byte planes.

A file is a sequence of independently readable blocks of whole documents, so it never has to be fully in memory.
A block's ids are split into fixed-size chunks; the last may be shorter. Each chunk is transposed into planes holding
one bit or one byte of every id, and each plane is compressed with zstandard. With a frequency-sorted vocabulary,
the high-order planes are nearly constant. Planes above the largest id are omitted. All numbers in a block are
little-endian::

    chunks            the frames of each chunk, least significant plane first
    chunk index       one CHUNK_ENTRY per chunk
    document table    one DOCUMENT_ENTRY per document
    trailer           TRAILER, then MAGIC
    terminator        POSITION, then SEPARATOR; optional in a single-block file
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Buffer, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

from tallyhaul.llm.pieces import TOKEN_ID_DTYPE
from tallyhaul.llm.ragged import lengths_to_offsets

MAGIC = b"PLANES01"
CHUNK_ENTRY = np.dtype(
    [("offset", "<u8"), ("size", "<u4"), ("n_ids", "<u4"), ("crc32", "<u4")]
)
DOCUMENT_ENTRY = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
# File sequence number, bits per plane, ids per chunk, chunk count, document count.
TRAILER = struct.Struct("<QBIII")
# The number of chunks, ids and bytes that precede the block in its file.
POSITION = struct.Struct("<QQQ")
# Never occurs within a block: numeric fields form no printable run this long, and _compress_plane keeps it out of frames.
SEPARATOR = b"<tallyhaul-token-plane-block-end>"


@dataclass(frozen=True)
class PlaneLayout:
    """Storage layout for token ids: planes of 1 or 8 bits, chunks of ``chunk_ids`` and files of about ``file_ids``."""

    plane_bits: int = 8
    chunk_ids: int = 1 << 18
    file_ids: int = 1 << 23
    level: int = 3

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8):
            raise ValueError("A plane holds 1 or 8 bits of each id")

    @property
    def block_ids(self) -> int:
        """The maximum ids per block. Only a single oversized document can exceed it, which also enlarges its file."""
        return max(min(self.chunk_ids, self.file_ids), 1)

    @property
    def blocks_per_file(self) -> int:
        """The number of blocks to write before rolling over to a new file."""
        return max(round(self.file_ids / self.block_ids), 1)

    def records(
        self, blocks: Iterable[tuple[np.ndarray, np.ndarray]], first_place: int
    ) -> Iterator[bytes]:
        """Serialize ``blocks`` of (ids, document table) as records for consecutive files, excluding ``SEPARATOR``."""
        for block_index, (ids, documents) in enumerate(blocks):
            file_index, index_in_file = divmod(block_index, self.blocks_per_file)
            if index_in_file == 0:
                chunk_offset = id_offset = byte_offset = 0
            record = (
                self.pack(ids, documents, first_place + file_index)
                + MAGIC
                + POSITION.pack(chunk_offset, id_offset, byte_offset)
            )
            chunk_offset += -(-len(ids) // self.chunk_ids)
            id_offset += len(ids)
            byte_offset += len(record) + len(SEPARATOR)
            yield record

    def pack(self, ids: np.ndarray, documents: np.ndarray, place: int) -> bytes:
        """Serialize one block, up to but excluding its ``MAGIC``."""
        compressor = zstandard.ZstdCompressor(self.level)
        payload = bytearray()
        chunk_entries = []
        for start in range(0, len(ids), self.chunk_ids):
            chunk = ids[start : start + self.chunk_ids]
            frames = b"".join(
                _compress_plane(plane, compressor)
                for plane in _to_planes(chunk, self.plane_bits)
            )
            chunk_entries.append(
                (len(payload), len(frames), len(chunk), zlib.crc32(chunk))
            )
            payload += frames
        trailer = TRAILER.pack(
            place, self.plane_bits, self.chunk_ids, len(chunk_entries), len(documents)
        )
        return b"".join(
            (
                payload,
                np.array(chunk_entries, CHUNK_ENTRY).tobytes(),
                documents.tobytes(),
                trailer,
            )
        )


class PlaneFile:
    """Random-access reader for ``content``: a single block or a whole file, which a training loader can memory-map.

    All positions are relative to the start of ``content``, whose offsets within its file are ``first_chunk``,
    ``first_id`` and ``first_byte``.
    """

    def __init__(self, content: Buffer) -> None:
        self._content = memoryview(content).cast("B")
        blocks = [self._block_before(len(self._content))]
        while block_start := blocks[-1][0]:
            blocks.append(self._block_before(block_start))
        _, chunks, documents = zip(*reversed(blocks))
        self.chunks = np.concatenate(chunks)
        self.documents = np.concatenate(documents)
        self._starts = lengths_to_offsets(self.chunks["n_ids"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the ids at positions ``[start, stop)``, decompressing only the chunks that contain them."""
        start_chunk = np.searchsorted(self._starts, start, "right") - 1
        offset_in_chunk = start - self._starts[start_chunk]
        chunks = map(
            self._chunk, range(start_chunk, np.searchsorted(self._starts[:-1], stop))
        )
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *chunks])[
            offset_in_chunk : offset_in_chunk + stop - start
        ]

    def _block_before(self, end: int) -> tuple[int, np.ndarray, np.ndarray]:
        """Parse the block ending at ``end`` backwards and return its start offset, chunk index and document table."""
        if self._has_before(end, SEPARATOR):
            end -= len(SEPARATOR)
        self.first_chunk = self.first_id = self.first_byte = 0
        if not self._has_before(end, MAGIC):
            end -= POSITION.size
            if not self._has_before(end, MAGIC):
                raise ValueError("This is not a complete token plane file")
            self.first_chunk, self.first_id, self.first_byte = POSITION.unpack_from(
                self._content, end
            )
        end -= len(MAGIC) + TRAILER.size
        self.place, self._plane_bits, _, n_chunks, n_documents = TRAILER.unpack_from(
            self._content, end
        )
        end -= n_documents * DOCUMENT_ENTRY.itemsize
        documents = np.frombuffer(self._content, DOCUMENT_ENTRY, n_documents, end)
        end -= n_chunks * CHUNK_ENTRY.itemsize
        chunks = np.frombuffer(self._content, CHUNK_ENTRY, n_chunks, end).copy()
        block_start = end - int(chunks["size"].sum())
        if block_start < 0:
            raise ValueError("This is not a complete token plane file")
        chunks["offset"] += block_start
        return block_start, chunks, documents

    def _has_before(self, end: int, marker: bytes) -> bool:
        return end >= len(marker) and self._content[end - len(marker) : end] == marker

    def _chunk(self, index: int) -> np.ndarray:
        offset, size, n_ids, crc32 = self.chunks[index].item()
        frames = self._content[offset : offset + size]
        planes = (
            zstandard.ZstdDecompressor()
            .stream_reader(frames, read_across_frames=True)
            .readall()
        )
        ids = _from_planes(np.frombuffer(planes, np.uint8), n_ids, self._plane_bits)
        if zlib.crc32(ids) != crc32:
            raise ValueError(f"Chunk {index} is damaged")
        return ids


def _compress_plane(plane: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress ``plane`` into one frame, splitting it recursively if the frame would contain ``SEPARATOR``.

    ``SEPARATOR`` cannot span two frames because it does not contain a frame's first byte.
    """
    frame = compressor.compress(plane)
    if SEPARATOR not in frame:
        return frame
    return b"".join(
        _compress_plane(half, compressor) for half in np.array_split(plane, 2)
    )


def _to_planes(ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    planes = [
        (ids >> shift).astype(np.uint8)
        for shift in range(0, max(int(ids.max()).bit_length(), 1), plane_bits)
    ]
    return planes if plane_bits == 8 else [np.packbits(plane & 1) for plane in planes]


def _from_planes(data: np.ndarray, n_ids: int, plane_bits: int) -> np.ndarray:
    planes = data.reshape(-1, -(-n_ids * plane_bits // 8))
    ids = np.zeros(n_ids, TOKEN_ID_DTYPE)
    for plane_index, plane in enumerate(
        planes if plane_bits == 8 else np.unpackbits(planes, axis=1, count=n_ids)
    ):
        ids |= plane.astype(TOKEN_ID_DTYPE) << plane_index * plane_bits
    return ids
