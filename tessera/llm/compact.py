"""Arrays of integers as small byte strings, for tables that hold very many of them."""

from __future__ import annotations

import numpy as np
import zstandard


def packed(numbers: np.ndarray) -> bytes:
    """Non-negative integers, compressed byte plane by byte plane."""
    planes = np.ascontiguousarray(numbers.astype("<u8")).view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel().astype(np.int64)
