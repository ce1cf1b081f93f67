"""Removal of repeated passages of bytes, found with suffix arrays.

A repeated passage is a string of 50 bytes that also starts in a document with
a smaller id.  Suffix arrays are built per shard, a slice of documents, with
Larsson and Sadakane's refinement: suffixes are sorted by their first eight
bytes, then groups of equal suffixes alone are sorted again by the rank of
the suffix that follows, which doubles the sorted depth each time, until
suffixes that still share a group agree in 50 bytes.  The longest common
prefixes of neighbours (Kasai) are needed only as "50 or less", which the last
groups tell.  So each shard has its distinct strings of 50 bytes; shards are
merged by cutting their sorted keys at bucket borders and searching each
bucket's sorted whole.

Strings that cannot repeat are left out before.  Of every 50 bytes, the
24-byte piece with the smallest hash is an anchor.  A string whose anchor
occurs in one document only has no copy, and that is true of most of a corpus.
Whole copies of a text are settled without any suffix.

Bytes are those of UTF-8.  Null and empty texts have none.  A null id is kept
as it is.  Rows with equal ids don't remove each other's bytes.  Across shards,
two strings count as equal if their 56-bit hashes within a bucket are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import covered, mix, text_blocks, window_rows
from recurra.llm.repeats import held, key_rows, with_keys, without_repeats
from recurra.llm.shared_keys import cut, shared_keys
from recurra.llm.tables import read_table

WINDOW = 50
ANCHOR = 24
ANCHOR_BYTES = 6
WINDOW_BYTES = 7
HASH_BLOCK = 512 << 10


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number, in the order of the bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1)).copy().view(">u8").ravel().astype(np.uint64)


def suffix_groups(data: np.ndarray, starts: np.ndarray, depth: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order and, for each, the number of its group.

    Suffixes in one group agree in their first ``depth`` bytes.  ``starts`` are
    the positions to report; every suffix takes part in the refinement.
    """
    n = len(data)
    head = eight_bytes(data)
    order = np.argsort(head, kind="stable")
    rank = np.empty(n + depth, np.int64)
    rank[n:] = -1
    new = np.append(True, head[order[1:]] != head[order[:-1]]) if n else np.zeros(0, bool)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    sorted_to = 8
    while sorted_to < depth:
        step = min(sorted_to, depth - sorted_to)
        same = np.append(~new[1:], False) | ~new  # members of groups of two or more
        slots = np.flatnonzero(same)
        if not len(slots):
            break
        members = order[slots]
        group, following = rank[members], rank[members + step]
        again = np.lexsort((following, group))
        members, group, following = members[again], group[again], following[again]
        order[slots] = members
        new[slots] = np.append(True, (group[1:] != group[:-1]) | (following[1:] != following[:-1]))
        rank[members] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[slots]
        sorted_to += step
    wanted = np.zeros(n, bool)
    wanted[starts] = True
    order = order[wanted[order]]
    return order, rank[order]


def _string_keys(data: np.ndarray) -> np.ndarray:
    """Hash of the 50 bytes from every position that has as many."""
    n = max(len(data) - WINDOW + 1, 0)
    if not n:
        return np.zeros(0, np.uint64)
    eight = eight_bytes(data)
    sixteen = mix(eight[:-8], eight[8:])
    half = mix(sixteen[:n + WINDOW - 32], sixteen[16:n + WINDOW - 16])
    return mix(half[:n], half[WINDOW - 32:WINDOW - 32 + n])


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and row of every window, its anchor's hash, and whether the anchor is new."""
    at, row = window_rows(offsets, WINDOW)
    if not len(at):
        return at, row, np.zeros(0, np.uint64), np.zeros(0, bool)
    eight = eight_bytes(data)
    pieces = mix(mix(eight[:-16], eight[8:-8]), eight[16:])
    width, size, least = WINDOW - ANCHOR + 1, 1, pieces
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(data) - WINDOW + 1
    least = np.minimum(least[:n], least[width - size:width - size + n])[at]
    new = np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]))
    return at, row, cut(least, ANCHOR_BYTES), new


def _anchor_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, data, offsets in text_blocks(batch.column(1), HASH_BLOCK):
        _, row, anchor, new = _anchors(data, offsets)
        keys.append(anchor[new])
        rows.append(row[new] + first)
    return np.concatenate(keys), np.concatenate(rows)


def _possible_strings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct strings of the shard with an anchor that several documents have."""
    known, known_rows = key_rows(batch.column(2), ANCHOR_BYTES)
    pieces, keys, rows = [np.zeros(0, np.uint8)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    starts, length = [np.zeros(0, np.int64)], 0
    for first, end, data, offsets in text_blocks(batch.column(1), HASH_BLOCK):
        here = (known_rows >= first) & (known_rows < end)
        if not here.any():
            continue
        at, row, anchor, _ = _anchors(data, offsets)
        good = held(anchor, row, known[here], known_rows[here] - first)
        at, row = at[good], row[good]
        keep = covered(at, WINDOW, len(data))  # the shard's text: what the possible strings cover
        keys.append(_string_keys(data)[at])
        rows.append(row + first)
        starts.append(np.cumsum(keep)[at] - 1 + length)
        pieces.append(data[keep])
        length += int(keep.sum())
    keys, rows, starts = np.concatenate(keys), np.concatenate(rows), np.concatenate(starts)
    if not len(keys):
        return keys, rows
    order, group = suffix_groups(np.concatenate(pieces), starts)
    number = np.empty(length, np.int64)
    number[starts] = np.arange(len(starts))
    order = number[order]
    keys, rows = keys[order], rows[order]
    new = np.append(True, (group[1:] != group[:-1]) | (rows[1:] != rows[:-1]))  # one entry per string and document
    return keys[new], rows[new]


def _strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and start byte of every string of 50 bytes."""
    out = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for first, _, data, offsets in text_blocks(texts, HASH_BLOCK):
        at, row = window_rows(offsets, WINDOW)
        out.append((cut(_string_keys(data)[at], WINDOW_BYTES), row + first, at - offsets[row]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _strip(text: bytes, starts: np.ndarray) -> tuple[int, int, int, str]:
    n, removed, spans = len(text), 0, 0
    if len(starts):
        gone = covered(starts, WINDOW, n)
        removed, spans = int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        text = np.frombuffer(text, np.uint8)[~gone].tobytes()
    return n, removed, spans, hashlib.sha256(text).hexdigest()


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of every document.

    Removed are the bytes of every 50-byte string that also starts in a document
    with a smaller id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    same = [F.xxhash64("text").alias("hash"), F.crc32("text").alias("crc"), F.octet_length("text").alias("n_bytes")]
    long = docs.where("doc_id is not null").select("doc_id", *same).where(F.col("n_bytes") >= WINDOW)
    first = long.groupBy("hash", "crc", "n_bytes").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows"))
    copies = (long.join(first.where("rows > 1"), ["hash", "crc", "n_bytes"]).where("doc_id > first")
              .select("doc_id", "n_bytes").distinct())
    # a copy is removed whole, so its strings need no search; its first document stands for it
    marked = docs.join(copies.select("doc_id", F.lit(True).alias("copy")), "doc_id", "left")
    others = marked.where("doc_id is not null and copy is null").select("doc_id", "text")
    anchors = shared_keys(others, _anchor_keys, ANCHOR_BYTES)
    schema = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    found = without_repeats(docs, _strings, WINDOW_BYTES, with_keys(docs, anchors).where("keys is not null"),
                            _possible_strings, _strip, schema)
    nothing = hashlib.sha256(b"").hexdigest()
    whole = F.col("copy").isNotNull()
    return (found.join(copies.select("doc_id", F.lit(True).alias("copy")), "doc_id", "left")
            .select("doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
                    F.when(whole, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
                    F.when(whole, F.lit(nothing)).otherwise(F.col("kept_sha256")).alias("kept_sha256")))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes of every document that repeat a passage of an earlier one."""
    return remove_repeats(read_table(spark, sf_dir, "documents"))
