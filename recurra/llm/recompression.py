"""Removal of repeated passages of words, found by recompression.

A text is a string of word symbols.  Runs of one word are replaced by new
symbols first, then pairs of neighbours in several rounds.  Names are global: a new symbol's name is the hash of what it replaces, so equal
pairs get equal names in every document without any exchange.  Which pairs are
joined depends on the two names alone (the left one must be of the first half
of all names in this round, the right one of the second), so equal passages are
compressed alike except near their ends.

Along with each symbol goes its context, the words on which its existence
depends.  A window of 50 words that occurs elsewhere must show there every
symbol whose context it contains.  Spark counts which high-level symbols occur
in several documents; a window with a symbol of one document only cannot be
repeated.  The windows that remain are verified, each as a whole: those that
also stand in a document with a smaller id are removed.

Words are runs without ASCII white space.  Null and empty texts have no words.
A null id is kept as it is.  Rows with equal ids don't remove each other's
words.  Two different windows count as equal if their 64-bit hashes are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import byte_table, covered, find_words, hash_windows, hash_words, mix, text_blocks, window_rows
from recurra.llm.repeats import held, key_rows, with_keys, without_repeats
from recurra.llm.shared_keys import cut, shared_keys
from recurra.llm.tables import read_table

WINDOW = 50
ROUNDS = 6
LONGEST = 16
SYMBOL_BYTES = 6

_WORDS = byte_table(b" \t\n\v\f\r")
_FAR = np.int64(1) << 40


def _join(names: np.ndarray, low: np.ndarray, high: np.ndarray, start: np.ndarray, first: np.ndarray) -> tuple:
    """Merge symbols into groups that begin where ``first`` is true; names fold from left to right."""
    heads = np.flatnonzero(first)
    size = np.diff(np.append(heads, len(names)))
    merged = names[heads]
    pairs = size == 2
    merged[pairs] = mix(merged[pairs], names[heads[pairs] + 1])
    runs = size > 2  # only runs of one symbol are longer than two
    merged[runs] = mix(merged[runs], size[runs].astype(np.uint64))
    return merged, np.minimum.reduceat(low, heads), np.maximum.reduceat(high, heads), start[heads]


def _beside_left(low: np.ndarray, border: np.ndarray) -> np.ndarray:
    """Context starts that take in the left neighbour; a text's first symbol has none to compare."""
    return np.minimum(low, np.where(np.append(True, border), -_FAR, np.append(low[:1], low[:-1])))


def _beside_right(high: np.ndarray, border: np.ndarray) -> np.ndarray:
    return np.maximum(high, np.where(np.append(border, True), _FAR, np.append(high[1:], high[-1:])))


def compress(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the last round's symbols and the words [low, high) each depends on.

    ``bounds`` separates the texts; a symbol that depends on a text's end has a
    context that reaches beyond every window.
    """
    names, start = words.copy(), np.arange(len(words), dtype=np.int64)
    low, high = start.copy(), start + 1
    ends = np.zeros(len(words) + 1, bool)
    ends[bounds] = True
    if len(names) > 1:  # runs; whether a word stands in one depends on both its neighbours
        border = ends[start[1:]]
        low, high = _beside_left(low, border), _beside_right(high, border)
        names, low, high, start = _join(names, low, high, start, np.append(True, (names[1:] != names[:-1]) | border))
    for turn in range(rounds):
        if len(names) < 2:
            break
        border = ends[start[1:]]  # between symbol i and i + 1
        length = np.diff(np.append(start, len(words)))
        left_half = (mix(names, np.uint64(turn)) >> np.uint64(63)).astype(bool)
        fits = length[:-1] + length[1:] <= LONGEST
        joined = left_half[:-1] & ~left_half[1:] & fits & ~border
        # a symbol that stays alone depends on the one neighbour that could have joined it
        alone = ~(np.append(joined, False) | np.append(False, joined))
        low, high = (np.where(alone & ~left_half, _beside_left(low, border), low),
                     np.where(alone & left_half, _beside_right(high, border), high))
        names, low, high, start = _join(names, low, high, start, np.append(True, ~joined))
    return names, low, high


def _blocks(texts: pa.Array):
    for first, _, data, offsets in text_blocks(texts):
        start, end, bounds = find_words(data, offsets, _WORDS)
        yield first, hash_words(data, start, end), bounds


def _symbols(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Names, rows and contexts of the symbols that a window can contain with their context."""
    names, low, high = compress(words, bounds)
    good = high - low <= WINDOW
    names, low, high = cut(names[good], SYMBOL_BYTES), low[good], high[good]
    return names, np.searchsorted(bounds, low, "right") - 1, low, high


def _symbol_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, words, bounds in _blocks(batch.column(1)):
        names, row, _, _ = _symbols(words, bounds)
        keys.append(names)
        rows.append(row + first)
    return np.concatenate(keys), np.concatenate(rows)


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and start word of every window."""
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first, words, bounds in _blocks(texts):
        at, row = window_rows(bounds, WINDOW)
        out.append((hash_windows(words, WINDOW)[at], row + first, at - bounds[row]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _possible_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Windows without a symbol that only their own document has."""
    known, known_rows = key_rows(batch.column(2), SYMBOL_BYTES)
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, words, bounds in _blocks(batch.column(1)):
        names, row, low, high = _symbols(words, bounds)
        here = (known_rows >= first) & (known_rows < first + len(bounds) - 1)
        own = ~held(names, row, known[here], known_rows[here] - first)
        steps = np.zeros(len(words) + 2, np.int64)
        np.add.at(steps, np.maximum(high[own] - WINDOW, 0), 1)  # windows that contain the context
        np.add.at(steps, low[own] + 1, -1)
        at, row = window_rows(bounds, WINDOW)
        good = np.cumsum(steps)[at] == 0
        keys.append(hash_windows(words, WINDOW)[at[good]])
        rows.append(row[good] + first)
    return np.concatenate(keys), np.concatenate(rows)


def _strip(text: bytes, starts: np.ndarray) -> tuple[int, int, str]:
    words = text.split()
    n, removed = len(words), 0
    if len(starts):
        gone = covered(starts, WINDOW, n)
        removed = int(gone.sum())
        words = [w for w, g in zip(words, gone.tolist()) if not g]
    return n, removed, hashlib.sha256(b" ".join(words)).hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` of every document.

    Removed are the words of every 50-word window that also stands in a document
    with a smaller id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where("doc_id is not null")
    symbols = shared_keys(named, _symbol_keys, SYMBOL_BYTES)
    return without_repeats(docs, _windows, 8, with_keys(docs, symbols).where("doc_id is not null"), _possible_windows,
                           _strip, "n_words long, n_removed long, kept_sha256 string")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one."""
    return remove_repeats(read_table(spark, sf_dir, "documents"))
