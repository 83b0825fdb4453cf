"""Vectorised hashing of words and word shingles over batches of texts.

A batch of texts is handled as one byte array: words become 64-bit hashes with
a few numpy passes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at a time; bounds the temporary arrays.
SLICE_BYTES = 4 << 20

_RNG = np.random.default_rng(20240607)
_BYTE_VALUES = _RNG.integers(1, 2**63, size=256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about `limit` bytes.

    Null texts count as empty. A single longer text forms a run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words of each text; return the hashes and each text's first word index.

    `is_separator` tells for each of the 256 byte values whether it separates
    words. ASCII capitals hash as their small letters.
    """
    lowered = np.where((data >= 65) & (data <= 90), data | 32, data)
    inside = ~is_separator[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first_bytes = offsets[:-1][offsets[:-1] < len(data)]
    starts[first_bytes] = inside[first_bytes]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(at, len(data)))
    position = np.arange(len(data) - at[0]) - np.repeat(at - at[0], lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    values = _BYTE_VALUES[lowered[at[0] :]] * powers[position]
    values[~inside[at[0] :]] = 0
    return mix(np.add.reduceat(values, at - at[0])), np.searchsorted(at, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` words inside a text; return hashes and text indices.

    A text with fewer words, but not none, gives its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    texts = np.repeat(np.arange(len(counts)), counts)
    total = np.zeros(len(words), np.uint64)
    left = np.repeat(bounds[1:], counts) - np.arange(len(words))  # words from here to the text's end
    for k in range(size):
        total = total * _SHINGLE_BASE
        reach = max(0, len(words) - k)
        total[:reach] += np.where(left[:reach] > k, words[k:] + np.uint64(1), np.uint64(0))
    whole = (left >= size) | ((left == counts[texts]) & (counts[texts] < size))
    return mix(total[whole]), texts[whole]
