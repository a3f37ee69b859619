"""Text encoding that caches token ids per pre-tokenized piece, so a repeated piece costs only a lookup."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhaul.llm.pretokenizer import split_pieces
from tallyhaul.llm.ragged import RaggedArray

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
# About 70 MB per Python worker.
MAX_CACHED_PIECES = 500_000
# Longer pieces, such as whole clauses in languages written without spaces, rarely repeat and are unbounded in size.
MAX_CACHED_PIECE_BYTES = 64
_PIECES_PER_CALL = 2000


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return a vocabulary file's path in ``directory`` (default ``$TOKENIZER_DIR``). It must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


class PieceEncoder:
    """Caching text encoder that calls ``encode_pieces`` to get the packed token ids for each cache miss."""

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], Iterable[bytes]],
        capacity: int = MAX_CACHED_PIECES,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._capacity = capacity
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        text_bytes = RaggedArray.of_bytes(texts)
        pieces = split_pieces(text_bytes)
        dict_encoded = pieces.to_bytes().dictionary_encode()
        packed_ids = pa.array(
            self._look_up(
                dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            pa.large_binary(),
        )
        ids = RaggedArray.of_bytes(
            packed_ids.take(dict_encoded.indices), TOKEN_ID_DTYPE
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(pieces.offsets, text_bytes.offsets)]
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._cache.get, pieces))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            miss_indices,
            self._encode_pieces([pieces[index] for index in miss_indices]),
            strict=True,
        ):
            packed_ids[index] = ids
            if len(pieces[index]) <= MAX_CACHED_PIECE_BYTES:
                self._cache[pieces[index]] = ids
        if len(self._cache) > self._capacity:
            # Evict the newest entries first, since frequent pieces tend to be cached early.
            for _ in range(len(self._cache) - self._capacity * 3 // 4):
                self._cache.popitem()
        return packed_ids


@lru_cache(maxsize=1)
def library_encoder(tokenizer_path: str) -> PieceEncoder:
    """Return the per-process encoder for a byte-level BPE file, delegating piece encoding to ``tokenizers``.

    The ids match the library's ``encode`` on whole texts, with no special tokens added. Special token strings
    within a text are treated as ordinary text, so a document cannot inject a separator.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not getattr(pre_tokenizer, "use_regex", False)
        or pre_tokenizer.add_prefix_space
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")

    def encode_pieces(pieces: list[bytes]) -> Iterable[bytes]:
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            words = [
                piece.decode() for piece in pieces[start : start + _PIECES_PER_CALL]
            ]
            encoding = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            yield from RaggedArray(
                np.array(encoding.ids, TOKEN_ID_DTYPE), offsets
            ).to_bytes().to_numpy(zero_copy_only=False)

    return PieceEncoder(encode_pieces)
