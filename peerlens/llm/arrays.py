"""Long arrays of whole numbers in little room."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(values: np.ndarray) -> bytes:
    """Whole numbers from 0 to 2^64 - 1: as many bytes each as the largest needs, all lowest bytes first, compressed."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    """The numbers in ``data``, as unsigned 64-bit integers."""
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(data[0], -1)
    rows = np.zeros((planes.shape[1], 8), np.uint8)
    rows[:, :data[0]] = planes.T
    return rows.view("<u8").ravel()


def packed_ascending(values: np.ndarray) -> bytes:
    """The same for numbers that never fall, of which only the steps are kept."""
    return packed(np.diff(values, prepend=values.dtype.type(0)))


def unpacked_ascending(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data), dtype=np.uint64)
