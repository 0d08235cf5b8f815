"""Words and word shingles of many texts at once, as hashes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ecotable.llm.rolling import BYTE_CODES, batches, mix, span_hashes, text_bytes

BATCH_BYTES = 2_000_000
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])  # white space and ASCII punctuation
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
LONG_WORD = 512  # bytes; sums modulo 2**64 can be equal for different words from some 1,000 bytes on
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, A-Z in lower case, and the number of words before each text; ``between`` marks the bytes that part words."""
    ink = np.zeros(len(data) + 2, bool)
    ink[1:-1] = ~between[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(ink[1:-1] & (~ink[:-2] | edge[:-1]))
    end = np.flatnonzero(ink[1:-1] & (~ink[2:] | edge[1:])) + 1
    hashes = span_hashes(LOWER_CODES[data], start, end)
    for i in np.flatnonzero(end - start > LONG_WORD):
        hashes[i] = int.from_bytes(hashlib.blake2b(LOWER[data[start[i]:end[i]]].tobytes(), digest_size=8).digest(), "little")
    return hashes, np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct hashes of the shingles of ``words`` words of each text.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    data, offsets = text_bytes(texts)
    step = np.uint64(0xD6E8FEB86659FD93)
    for a, b in batches(offsets, BATCH_BYTES):
        h, at = word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        n = max(len(h) - words + 1, 0)
        joined = np.zeros(n, np.uint64)
        for k in range(words):
            joined = joined * step + h[k:k + n]
        joined = mix(joined)
        for row in range(b - a):
            first, last = at[row], at[row + 1]
            if last - first >= words:
                yield a + row, np.unique(joined[first:last - words + 1])
            elif last > first:
                short = np.uint64(last - first)
                for x in h[first:last]:
                    short = np.array(short * step + x, np.uint64)
                yield a + row, mix(np.atleast_1d(short))
            else:
                yield a + row, np.zeros(0, np.uint64)
