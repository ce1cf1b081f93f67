"""Which keys of a document also occur in other documents.

Documents give 64-bit keys (hashes of shingles, symbols or windows), often
hundreds each.  Single rows per key would cost far more than the keys
themselves, so tasks send them in packed arrays, one row per bucket of keys and
slice of documents.  All entries of one key meet in one bucket.

A frequent key makes no large bucket.  Within a slice of documents it is
already known to be shared, those documents are answered at once, and the
slice sends a single entry to tell the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_ROWS = 2000
BUCKETS_PER_PARTITION = 4
#: Stands for several documents in an entry that needs no answer; below every id.
_MANY = np.int64(-(2**63))

#: From a batch whose first column is doc_id: keys, and the row each belongs to.
KeysOf = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def _pack(keys: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def unpack(data: bytes, width: int) -> np.ndarray:
    """The keys of a packed array; only their ``width`` low bytes are set."""
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.view("<u8").ravel()


def cut(keys: np.ndarray, width: int) -> np.ndarray:
    """Keys as they come back from a packed array."""
    return keys & np.uint64(2 ** (8 * width) - 1)


def _groups(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and id, smallest id of each entry's key, and whether a key has several ids."""
    order = np.lexsort((ids, keys))
    k, i = keys[order], ids[order]
    new = np.ones(len(k), bool)
    new[1:] = k[1:] != k[:-1]
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(k)))
    return order, np.repeat(i[first], size), np.repeat(i[first + size - 1] != i[first], size)


def _by_document(ids: np.ndarray, keys: np.ndarray, width: int) -> pa.RecordBatch:
    order = np.argsort(ids, kind="stable")
    ids, keys = ids[order], keys[order]
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, np.int64)
    edges = (np.append(first, len(ids)) * width).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(_pack(keys, width))])
    return pa.record_batch([pa.array(ids[first]), packed], ["doc_id", "keys"])


def shared_keys(docs: DataFrame, keys_of: KeysOf, width: int = 8, later: bool = False) -> DataFrame:
    """``doc_id`` and packed arrays of its keys that other documents have too.

    ``docs`` starts with a non-null ``doc_id``.  With ``later``, a document gets
    only the keys that a document with a smaller id has.  A document may come
    back in several rows.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                keys, rows = keys_of(part)
                if not len(keys):
                    continue
                ids = part.column(0).to_numpy(zero_copy_only=False)[rows]
                order, smallest, several = _groups(keys, ids)
                known = np.zeros(len(keys), bool)
                known[order] = ids[order] > smallest if later else several
                # a document asks once for a key; a key known to be shared sends one entry
                once = np.ones(len(keys), bool)
                k, i = keys[order], ids[order]
                same = k[1:] == k[:-1]
                once[order[1:]] = ~(same & (i[1:] == i[:-1]))
                asks = once & ~known
                sent, senders = keys[asks], ids[asks]
                if not later:
                    many = np.unique(keys[known])
                    sent, senders = np.concatenate([sent, many]), np.concatenate([senders, np.full(len(many), _MANY)])
                bucket = ((sent >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                bucket, sent, senders = bucket[order], sent[order], senders[order]
                edges = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
                out = [(int(bucket[a]), _pack(sent[a:b], width), senders[a:b].tobytes())
                       for a, b in zip(edges, np.append(edges[1:], len(bucket)))]
                answered = known & once
                if answered.any():
                    spread = int(keys[0] % np.uint64(buckets))
                    out.append((-1 - spread, _pack(keys[answered], width), ids[answered].tobytes()))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))],
                                      ["bucket", "keys", "ids"])

    def answer(table: pa.Table) -> pa.Table:
        keys = unpack(b"".join(table["keys"].to_pylist()), width)
        ids = np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64)
        if table["bucket"][0].as_py() >= 0:
            order, smallest, several = _groups(keys, ids)
            keys, ids = keys[order], ids[order]
            good = ids > smallest if later else several & (ids != _MANY)
            keys, ids = keys[good], ids[good]
        return pa.Table.from_batches([_by_document(ids, keys, width)])

    return (docs.mapInArrow(ask, "bucket int, keys binary, ids binary")
            .groupBy("bucket").applyInArrow(answer, "doc_id long, keys binary"))
