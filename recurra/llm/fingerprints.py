"""Fingerprints that compare and add up texts of any size.

A text is the set of its eight-byte passages.  Its sketch keeps the hash of every
passage below a fixed share (``SHARE``) of all hash values, so that a sketch
grows with its text, two sketches hold the same sample of what the texts share,
and the sketch of several texts is the union of theirs.  From a page and the
book it stands in, this tells how much of the page is in the book, which
sketches of equal size can't.

A short text would keep next to nothing.  A sketch therefore has its ``LEAST``
smallest hashes in any case, and two sketches are compared below the largest
value up to which both are complete.

Null and empty texts have an empty sketch; they are like each other and unlike
anything else.  A text below eight bytes is a passage of its own.  Equal texts
have equal sketches, whatever their row, order or table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from recurra.llm.arrays import mix, text_blocks, window_rows

WIDTH = 8
SHARE = 1 / 32
LEAST = 32
LIMIT = int(SHARE * 2**63)
#: Of a hash's 63 bits, these many low ones are left out of the printed form.
UNPRINTED_BITS = 23


def _passages(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.concatenate([data, np.zeros(WIDTH, np.uint8)])
    out = np.zeros(len(data), np.uint64)
    for shift in range(WIDTH):
        part = out[shift::WIDTH]
        part[:] = padded[shift:shift + WIDTH * len(part)].view("<u8")
    return out


def _kept(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that the sketches of a block's rows keep, in order, and the row of each."""
    values, lengths = _passages(data), np.diff(offsets)
    hashes = (mix(values, np.uint64(WIDTH)) >> np.uint64(1)).astype(np.int64)
    short = np.flatnonzero((lengths > 0) & (lengths < WIDTH))
    low = (np.uint64(1) << (8 * lengths[short]).astype(np.uint64)) - np.uint64(1)
    hashes[offsets[short]] = (mix(values[offsets[short]] & low, lengths[short].astype(np.uint64)) >> np.uint64(1)).astype(np.int64)
    at, row = window_rows(offsets, WIDTH)
    at, row = np.concatenate([at, offsets[short]]), np.concatenate([row, short])
    below = hashes[at] < LIMIT
    found, owner = hashes[at[below]], row[below]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[new], owner[new]
    few = np.flatnonzero((np.bincount(owner, minlength=len(lengths)) < LEAST) & (lengths > 0))
    if not len(few):
        return found, owner
    ends = offsets[few] + np.maximum(lengths[few] - WIDTH + 1, 1)
    smallest = [np.unique(hashes[a:b])[:LEAST] for a, b in zip(offsets[few], ends)]
    rest = ~np.isin(owner, few)
    found = np.concatenate([found[rest], *smallest])
    owner = np.concatenate([owner[rest], np.repeat(few, [len(x) for x in smallest])])
    order = np.argsort(owner, kind="stable")
    return found[order], owner[order]


def _sketch(texts: pa.Array) -> pa.Array:
    parts, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for first, end, data, offsets in text_blocks(texts):
        found, owner = _kept(data, offsets)
        parts.append(found)
        sizes.append(np.bincount(owner, minlength=end - first))
    edges = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(parts)))


def sketch(text: Column) -> Column:
    """The sketch of a text: its kept hashes in ascending order."""
    def convert(texts: pa.Array) -> pa.Array:
        return _sketch(texts)

    return F.arrow_udf(convert, "array<bigint>")(text)


def printed(kept: Column) -> Column:
    """A sketch as a string of ten hexadecimal digits for each hash."""
    digits = lambda h: F.lpad(F.hex(F.shiftright(h, UNPRINTED_BITS)), 10, "0")
    return F.array_join(F.transform(kept, digits), "")


def merged(a: Column, b: Column) -> Column:
    """The sketch of two texts' passages taken together."""
    return F.filter(F.array_sort(F.array_union(a, b)), lambda h, i: (h < LIMIT) | (i < LEAST))


def _complete_below(kept: Column) -> Column:
    return (F.when(F.size(kept) < LEAST, F.lit(2**63 - 1))
            .when(F.size(kept) == LEAST, F.greatest(F.lit(LIMIT), F.element_at(kept, -1) + 1)).otherwise(F.lit(LIMIT)))


def _counts(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """Comparable hashes of a, of b and of both."""
    limit = F.least(_complete_below(a), _complete_below(b))
    below = lambda kept: F.size(F.filter(kept, lambda h: h < limit))
    return below(a), below(b), F.size(F.filter(F.array_intersect(a, b), lambda h: h < limit))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the passages of both texts that they have in common, 0 to 1."""
    in_a, in_b, both = _counts(a, b)
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(F.coalesce(F.try_divide(both, in_a + in_b - both), F.lit(0.0)))


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first text's passages that the second has too, 0 to 1."""
    in_part, _, both = _counts(part, whole)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.coalesce(F.try_divide(both, in_part), F.lit(0.0)))
