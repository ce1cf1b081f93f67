"""Vectorised hashing of text inside Spark tasks.

Texts arrive as Arrow string arrays.  Everything here works on their UTF-8
bytes with numpy, a few megabytes at a time, so that the temporary arrays of
a task stay small whatever the number of rows in a batch.  A single text is
never cut: one very long text makes one large block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for factor in (_BASE, _INVERSE):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        if n > 32 * BLOCK_BYTES:  # one huge text: don't keep its tables
            return tuple(tables)
        _powers = tuple(tables)
    return _powers


def mix(a: np.ndarray, b: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    """A well-spread 64-bit hash of the pair (a, b), element by element."""
    h = a * _FIRST
    h ^= h >> np.uint64(31)
    h += b
    h *= _SECOND
    h ^= h >> np.uint64(29)
    h *= _BASE
    h ^= h >> np.uint64(32)
    return h


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of consecutive rows; nulls count as empty."""
    texts = texts.cast(pa.large_binary()) if not pa.types.is_large_binary(texts.type) else texts
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def byte_table(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each row's range in those arrays.

    A word is a longest run of bytes for which ``in_word`` holds, inside one row.
    """
    inside = in_word[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[edges] = inside[edges]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(start, offsets)


def hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of every word; equal words have equal hashes everywhere."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start], (end - start).astype(np.uint64))


def hash_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive keys, by doubling; row borders are up to the caller."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    size, out = 1, keys
    while 2 * size <= width:
        out = mix(out[:-size], out[size:])
        size *= 2
    if size < width:  # two overlapping windows of the size reached cover the whole
        out = mix(out[:n], out[width - size:width - size + n] + np.uint64(width))
    return out[:n]


def window_rows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the windows that lie inside one row, and the row of each."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    shift = bounds[:-1] - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + shift[rows], rows


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Mask of the positions that lie in a window of ``width`` at one of ``starts``."""
    steps = np.zeros(length + width + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:length] > 0
