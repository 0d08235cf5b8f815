"""Hashes over the bytes of many texts at once, in NumPy.

Sums of 64-bit products wrap, which is arithmetic modulo 2**64; multiplying
with the inverse of an odd base moves a hash to position 0, so equal strings
have equal hashes wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offsets of each; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return (data[offsets[0]:offsets[-1]], offsets - offsets[0]) if len(texts) else (data[:0], np.zeros(1, np.int64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every span."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(BASE, len(codes))[:-1], out=total[1:])
    return mix((total[end] - total[start]) * powers(INVERSE, len(codes))[start] + (end - start).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of data[i:i+size] for every i that has so many bytes."""
    out, done, codes, width = None, 0, BYTE_CODES[data], 1
    while True:  # widths double; those in the binary form of size are put together
        if size & width:
            if out is None:
                out = codes
            else:
                n = len(data) - done - width + 1
                out = out[:n] * np.uint64(pow(BASE, width, 2**64)) + codes[done:done + n]
            done += width
        width *= 2
        if width > size:
            return mix(out)
        half = width // 2
        codes = codes[:-half] * np.uint64(pow(BASE, half, 2**64)) + codes[half:]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of values[i:i+size] for every i that has so many values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def batches(offsets: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut texts into runs of at most ``most`` bytes, or one text where that is longer."""
    cuts, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        cuts.append((first, last))
        first = last
    return cuts
