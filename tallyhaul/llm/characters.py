"""Vectorized classification of Unicode code points using a lookup table."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhaul.llm.ragged import RaggedArray

SYMBOL, LETTER, NUMBER, WHITE_SPACE = range(4)

_NUM_CODE_POINTS = 0x110000
_SURROGATES = range(0xD800, 0xE000)
# Control characters that Arrow treats as whitespace but that lack Unicode's White_Space property.
_INFORMATION_SEPARATORS = range(0x1C, 0x20)


@cache
def categories() -> np.ndarray:
    """Build a code point lookup table: ``LETTER`` (category L), ``NUMBER`` (N), ``WHITE_SPACE`` or else ``SYMBOL``."""
    code_points = np.delete(np.arange(_NUM_CODE_POINTS, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    chars = (
        RaggedArray(data, np.append(character_offsets(data), len(data)))
        .to_bytes()
        .cast(pa.large_string())
    )
    table = np.full(_NUM_CODE_POINTS, SYMBOL, np.uint8)
    for category, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (WHITE_SPACE, pc.utf8_is_space),
    ):
        table[code_points[predicate(chars).to_numpy(zero_copy_only=False)]] = category
    table[_INFORMATION_SEPARATORS] = SYMBOL
    return table


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 data."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes into an array of code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
