"""Varint encoding of token ids for shuffles and scratch tables. Frequent tokens have small ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from snapweave.llm.words import sizes_to_offsets, utf8_bytes


def pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Varint-encode ``ids`` into one binary value per segment, with segment lengths in ``counts``.

    Each byte holds seven data bits. The high bit marks the last byte of an id.
    """
    sizes = 1 + sum((ids >= 1 << bits).view(np.int8) for bits in (7, 14, 21, 28))
    offsets = sizes_to_offsets(sizes)
    max_size = int(sizes.max(initial=0))
    encoded = np.empty(offsets[-1] + max_size, np.uint8)
    # Write high-order bytes first, so zeros written past a short id are overwritten by later ids.
    for byte_index in reversed(range(max_size)):
        encoded[byte_index:][offsets[:-1]] = (ids >> 7 * byte_index).astype(
            np.uint8
        ) & 127
    encoded[offsets[1:] - 1] |= 128
    segments = np.split(encoded[: offsets[-1]], offsets[np.cumsum(counts)[:-1]])
    return pa.array([segment.tobytes() for segment in segments], pa.binary())


def unpack_ids(packed: pa.Array) -> np.ndarray:
    """Decode all segments into a flat array of ids. The input must contain at least one id."""
    encoded = utf8_bytes(packed)[0]
    end_indices = np.flatnonzero(encoded > 127)
    ids = (encoded[end_indices] & 127).astype(np.int32)
    sizes = np.diff(end_indices, prepend=-1)
    for bytes_read in range(1, sizes.max()):
        incomplete = np.flatnonzero(sizes > bytes_read)
        ids[incomplete] = (
            ids[incomplete] << 7 | encoded[end_indices[incomplete] - bytes_read]
        )
    return ids
