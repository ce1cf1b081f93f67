"""Benchmark decontamination with a distributed positional inverted index.

The index splits the corpus into segments of some megabytes.  A segment lists,
for every term in it, the positions where the term stands (its postings), so
segments are built, stored, searched and rebuilt after a failure one by one,
without any exchange of rows.

A search sends the test items to the segments.  For every window of an item
the segment takes the postings of the rarest term first, shifts them to the
window's start and keeps the starts that the next rarest terms share, until all
terms are matched: exact phrases.  Proximity matches want the ``NEAR_TERMS``
rarest different terms of an item within ``NEAR_REACH`` words of one place, in
any order; they are reported beside the exact ones and hit no words.

Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
case.  Null and empty texts have no words, and null, empty or wordless items
match nothing.  Items with equal ids count as one item.  Rows with equal or
null document ids are judged each by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import byte_table, covered, find_words, hash_words, text_blocks
from recurra.llm.tables import read_table
from recurra.session import work_dir

WINDOW = 10
NEAR_TERMS = 4
NEAR_REACH = 30
SEGMENT_WORDS = 1_000_000
#: The items travel to every task; beyond this many words they must be searched in parts.
MOST_ITEM_WORDS = 20_000_000

_LETTERS = byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_SEGMENT = "doc_ids array<long>, bounds binary, terms binary, first binary, positions binary"
_FOUND = ("doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
          "items array<string>, near_items array<string>")


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, end, data, offsets in text_blocks(texts):
        data = _LOWER[data]
        start, stop, bounds = find_words(data, offsets, _LETTERS)
        yield first, end, hash_words(data, start, stop), bounds


def build_index(docs: DataFrame, path: str) -> None:
    """Write the positional index of ``doc_id`` and ``text`` below ``path``."""
    def segment(ids: list[pa.Array], words: list[np.ndarray], bounds: list[np.ndarray]) -> pa.RecordBatch:
        words, doc_ids = np.concatenate(words), pa.concat_arrays(ids)
        edges = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(b) for b in bounds]))])
        order = np.argsort(words, kind="stable")
        words = words[order]
        new = np.ones(len(words), bool)
        new[1:] = words[1:] != words[:-1]
        first = np.append(np.flatnonzero(new), len(words))
        columns = [edges.astype(np.int64), words[new], first.astype(np.int32), order.astype(np.int32)]
        return pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                                *(pa.array([c.tobytes()], pa.binary()) for c in columns)],
                               ["doc_ids", "bounds", "terms", "first", "positions"])

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, bounds = [], [], []
        for batch in batches:
            for first, end, terms, edges in _terms(batch.column(1)):
                ids.append(batch.column(0).slice(first, end - first))
                words.append(terms)
                bounds.append(edges)
                if sum(map(len, words)) >= SEGMENT_WORDS:
                    yield segment(ids, words, bounds)
                    ids, words, bounds = [], [], []
        if ids:
            yield segment(ids, words, bounds)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(segments, _SEGMENT).write.parquet(path)


class _Queries:
    """Windows of all items as rows of term numbers, -1 beyond a short item's end."""

    def __init__(self, items: list[tuple[str, str]]) -> None:
        self.names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        windows, owners, near = [], [], []
        for first, end, words, bounds in _terms(pa.array([text for _, text in items], pa.string())):
            for row in range(first, end):
                own = words[bounds[row - first]:bounds[row - first + 1]]
                if not len(own):
                    continue
                item = number[items[row][0]]
                near.append((item, np.unique(own)))
                for at in range(max(len(own) - WINDOW, 0) + 1):
                    windows.append(own[at:at + WINDOW])
                    owners.append(item)
        self.owners = np.array(owners, np.int64)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.terms = np.unique(np.concatenate(windows)) if windows else np.zeros(0, np.uint64)
        self.windows = np.full((len(windows), WINDOW), -1, np.int64)
        for i, w in enumerate(windows):
            self.windows[i, :len(w)] = np.searchsorted(self.terms, w)
        self.near = [(item, np.searchsorted(self.terms, own)) for item, own in near]


class _Segment:
    """Postings of one segment, limited to the terms of the queries."""

    def __init__(self, row: dict, terms: np.ndarray) -> None:
        own = np.frombuffer(row["terms"], np.uint64)
        first = np.frombuffer(row["first"], np.int32).astype(np.int64)
        positions = np.frombuffer(row["positions"], np.int32)
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        at = np.searchsorted(own, terms)
        held = at < len(own)
        held[held] = own[at[held]] == terms[held]
        at = np.where(held, at, 0)
        self.counts = np.where(held, np.diff(first)[at] if len(own) else 0, 0)
        self.starts = np.cumsum(self.counts) - self.counts
        source = np.repeat(first[at] - self.starts, self.counts) + np.arange(self.counts.sum())
        self.positions = positions[source].astype(np.int64)
        self.keys = (np.repeat(np.arange(len(terms)), self.counts) << 32) | self.positions

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.starts[term]:self.starts[term] + self.counts[term]]

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def phrases(self, q: _Queries) -> tuple[np.ndarray, np.ndarray]:
        """Window number and start of every exact occurrence."""
        used = q.windows >= 0
        counts = np.where(used, self.counts[q.windows], np.iinfo(np.int64).max)
        alive = np.flatnonzero(counts.min(axis=1, initial=1) > 0) if len(counts) else np.zeros(0, np.int64)
        order = np.argsort(counts[alive], axis=1, kind="stable")
        rarest = q.windows[alive, order[:, 0]]
        n = self.counts[rarest]
        row = np.repeat(np.arange(len(alive)), n)
        source = np.repeat(self.starts[rarest] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        start = self.positions[source] - order[row, 0]
        for k in range(1, WINDOW):  # keep the starts that the next rarest term's list confirms
            offset = order[row, k]
            term = q.windows[alive[row], offset]
            key = (term << 32) | np.maximum(start + offset, 0)
            at = np.minimum(np.searchsorted(self.keys, key), max(len(self.keys) - 1, 0))
            good = (start >= 0) & ((term < 0) | (self.keys[at] == key))
            row, start = row[good], start[good]
        window = alive[row]
        inside = (start >= 0) & (self.doc_of(start) == self.doc_of(start + q.lengths[window] - 1))
        return window[inside], start[inside]

    def near(self, terms: np.ndarray) -> np.ndarray:
        """Documents that hold the rarest of the terms close together."""
        terms = terms[np.argsort(self.counts[terms], kind="stable")][:NEAR_TERMS]
        if len(terms) < NEAR_TERMS or not self.counts[terms[0]]:
            return np.zeros(0, np.int64)
        place = self.postings(terms[0])
        doc = self.doc_of(place)
        for term in terms[1:]:
            low = np.maximum(place - NEAR_REACH, self.bounds[doc])
            high = np.minimum(place + NEAR_REACH + 1, self.bounds[doc + 1])
            own = self.postings(term)
            close = np.searchsorted(own, low) < np.searchsorted(own, high)
            place, doc = place[close], doc[close]
        return np.unique(doc)


def search(index: DataFrame, items: DataFrame) -> DataFrame:
    """Search all ``items`` (item_id, text) in every segment of the index.

    One row per document: words, words hit by a window, items found (names and
    the hash of their comma-joined sorted names) and items found by proximity.
    """
    named = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > 2 * MOST_ITEM_WORDS:  # a word and its separator take two bytes at least
        raise ValueError(f"the items hold {size} bytes; search them in parts of {2 * MOST_ITEM_WORDS}")
    queries = index.sparkSession.sparkContext.broadcast([tuple(r) for r in named.collect()])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = _Queries(queries.value)
        for batch in batches:
            for row in batch.to_pylist():
                segment = _Segment(row, q.terms)
                docs, n = row["doc_ids"], len(row["doc_ids"])
                window, start = segment.phrases(q)
                hit = np.zeros(segment.bounds[-1], bool)
                for length in np.unique(q.lengths[window]):
                    hit |= covered(start[q.lengths[window] == length], int(length), len(hit))
                hits = np.diff(np.concatenate([[0], np.cumsum(hit)])[segment.bounds])
                items, near = [[] for _ in range(n)], [[] for _ in range(n)]
                for doc, item in np.unique(np.stack([segment.doc_of(start), q.owners[window]]), axis=1).T:
                    items[doc].append(q.names[item])
                for item, terms in q.near:
                    for doc in segment.near(terms):
                        near[doc].append(q.names[item])
                yield pa.record_batch([
                    pa.array(docs, pa.int64()), pa.array(np.diff(segment.bounds)), pa.array(hits.astype(np.int64)),
                    pa.array([len(x) for x in items], pa.int64()),
                    pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]),
                    pa.array(items, pa.list_(pa.string())), pa.array([sorted(set(x)) for x in near], pa.list_(pa.string())),
                ], ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "items", "near_items"])

    return index.mapInArrow(find, _FOUND)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Index ``docs`` in a new shared folder and search ``items`` in them."""
    spark = docs.sparkSession
    path = f"{work_dir(spark, 'phrases')}/index"
    build_index(docs, path)
    return search(spark.read.parquet(path), items).withColumn("contaminated", F.col("n_hit") > 0)


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item; a null ``doc_id`` stays."""
    found = find_items(docs, items).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "near_items")
