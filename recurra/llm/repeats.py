"""Removal of long passages that an earlier document already has.

Shared by the removal on words and the removal on bytes.  Both ask, for every
window of a fixed width, whether a document with a smaller id holds the same
window, and take out what such windows cover.  Only windows that may be
repeated are asked for; how they are found is each operator's own method.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.shared_keys import shared_keys, unpack

ROWS = 500


def gathered(keys: DataFrame) -> DataFrame:
    """One row per document with all of its packed key arrays."""
    return keys.groupBy("doc_id").agg(F.collect_list("keys").alias("keys"))


def with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the key arrays of each row; null where there are none."""
    return docs.select("doc_id", "text").join(gathered(keys), "doc_id", "left").select("doc_id", "text", "keys")


def key_rows(lists: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a column of packed arrays, and the row of each."""
    packed = lists.to_pylist()
    found = [unpack(b"".join(x), width) if x else np.zeros(0, np.uint64) for x in packed]
    rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), rows


def held(keys: np.ndarray, rows: np.ndarray, known: np.ndarray, known_rows: np.ndarray) -> np.ndarray:
    """Whether each (row, key) is among the known ones."""
    if not len(known):
        return np.zeros(len(keys), bool)
    order = np.lexsort((known, known_rows))
    known, known_rows = known[order], known_rows[order]
    out = np.zeros(len(keys), bool)
    edges = np.searchsorted(known_rows, np.arange(int(max(rows.max(initial=0), known_rows[-1])) + 2))
    cuts = np.searchsorted(rows, np.arange(len(edges)))  # rows come in ascending order
    for row in np.unique(known_rows):
        a, b = cuts[row], cuts[row + 1]
        own = known[edges[row]:edges[row + 1]]
        at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
        out[a:b] = own[at] == keys[a:b]
    return out


def without_repeats(docs: DataFrame, window_keys: Callable, key_bytes: int, candidates: DataFrame,
                    candidate_keys: Callable, strip: Callable, schema: str) -> DataFrame:
    """Ask for the windows of ``candidates`` and strip the repeated ones from ``docs``.

    ``candidate_keys(batch)`` gives the windows to ask for, ``window_keys(texts)``
    all windows of texts as keys, rows and starts, and ``strip(text, starts)``
    the values of ``schema`` after ``doc_id``.
    """
    repeated = shared_keys(candidates, candidate_keys, key_bytes, later=True)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                known, known_rows = key_rows(part.column(2), key_bytes)
                starts = [np.zeros(0, np.int64)] * part.num_rows
                touched = np.unique(known_rows)
                if len(touched):
                    number = np.searchsorted(touched, known_rows)
                    keys, rows, at = window_keys(part.column(1).take(pa.array(touched)))
                    good = held(keys, rows, known, number)
                    at, cuts = at[good], np.searchsorted(rows[good], np.arange(len(touched) + 1))
                    for i, row in enumerate(touched):
                        starts[row] = at[cuts[i]:cuts[i + 1]]
                out = [strip((text or "").encode(), s) for text, s in zip(part.column(1).to_pylist(), starts)]
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*out))], names)

    names = ["doc_id", *(field.split()[0] for field in schema.split(", "))]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_keys(docs, repeated).mapInArrow(finish, f"doc_id {kind}, {schema}")
