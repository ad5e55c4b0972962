"""Lossless compression for columns of mostly small 64-bit integers."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_HEADER_BYTES = 8
# Sentinel for values that do not fit in three bytes. These are stored separately at full width.
_WIDE = 2**24 - 1


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Compress the columns as separate byte planes, so the high-order bytes compress well."""
    values = np.concatenate(columns, dtype=np.int64)
    clamped = np.minimum(values.view(np.uint64), _WIDE).astype(np.uint32)
    planes = [(clamped >> shift).astype(np.uint8) for shift in (0, 8, 16)]
    wide_values = values[clamped == _WIDE]
    frames = (
        pa.compress(part, _CODEC, asbytes=True) for part in (wide_values, *planes)
    )
    return b"".join([len(wide_values).to_bytes(_HEADER_BYTES), *frames])


def unpack(packed: bytes | pa.Buffer, n_columns: int, n_rows: int) -> list[np.ndarray]:
    """Decompress the output of ``pack`` into ``n_columns`` arrays of ``n_rows`` values each."""
    n_wide = int.from_bytes(packed[:_HEADER_BYTES])
    n_values = n_columns * n_rows
    payload = pa.decompress(
        packed[_HEADER_BYTES:], 8 * n_wide + 3 * n_values, _CODEC, asbytes=True
    )
    low, middle, high = np.frombuffer(payload, np.uint8)[8 * n_wide :].reshape(
        3, n_values
    )
    clamped = high.astype(np.uint32)
    for plane in (middle, low):
        clamped <<= 8
        clamped |= plane
    values = clamped.astype(np.int64)
    values[np.flatnonzero(clamped == _WIDE)] = np.frombuffer(payload, np.int64, n_wide)
    return list(values.reshape(n_columns, n_rows))
