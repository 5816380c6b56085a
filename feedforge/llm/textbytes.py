"""Whole-batch work on the UTF-8 bytes of an Arrow text column.

Hashing and word splitting run over the bytes of many documents at once, in slices of
bounded size, so a task's memory follows the slice (or the longest single document) and
not the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

BASE = 0x9E3779B97F4A7C15 | 3  # odd, so that it has an inverse modulo 2^64


def byte_codes(seed: int = 0, fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit code per byte value; with ``fold_case``, A-Z share a-z's."""
    codes = np.random.default_rng(7919 + seed).integers(1, 2**63, 256, dtype=np.uint64)
    codes = (codes << np.uint64(1)) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def powers(n: int, base: int = BASE) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below n."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    out[1:] = np.uint64(base % 2**64)
    return np.cumprod(out, dtype=np.uint64)


def inverse_base(base: int = BASE) -> int:
    return pow(base, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its ``len + 1`` offsets into them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets from 0)`` of consecutive rows of about ``most`` bytes."""
    if not len(column):
        return
    data, offsets = utf8(column)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1)
        end = min(end, len(column))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(data: np.ndarray, offsets: np.ndarray, outside: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never cross rows.

    ``outside`` tells for each byte value whether it separates words.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, none
    inside = ~outside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    if not len(start):
        return np.zeros(0, dtype=np.uint64)
    total = prefix_sums(data, codes)
    value = (total[end] - total[start]) * powers(len(data) + 1, inverse_base())[start]
    return mix(value + (end - start).astype(np.uint64))


def prefix_sums(data: np.ndarray, codes: np.ndarray, base: int = BASE) -> np.ndarray:
    """Polynomial hashes of all prefixes: ``sum(codes[b[j]] * base**j)``, from the empty one."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(len(data), base), out=out[1:])
    return out


def shingle_hashes(word: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all windows of ``width`` words that lie within one row."""
    n = len(word) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    factor = powers(width + 1, 0xD6E8FEB86659FD93)
    value = word[:n] * factor[1]
    for i in range(1, width):
        value += word[i : n + i] * factor[i + 1]
    whole = row[:n] == row[width - 1 :]
    return mix(value[whole]), row[:n][whole]
