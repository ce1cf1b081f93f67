"""Near copies of documents: an exact Jaccard join over word shingles.

Documents are sets of five-word shingles and link when their sets' Jaccard
similarity is at least 0.75.  Equal sets are searched once.

The first pass sends only the beginning of each set.  A partner of a document
with n shingles shares at least T = ceil(0.75 n) of them, so in hash order the
first n - T + l shingles of both hold at least l common ones (``_least`` is l, a
share of n).  A document whose beginning has fewer shingles in common with all
other documents together has no partner and ends there.

The rest is a T-occurrence search in the manner of DivideSkip.  Among the
inverted lists of a beginning the l - 1 longest can be set aside: every partner
stands in one of the other, short lists.  Those are merged to find candidates,
and a candidate's shingles are then looked up in the document's whole set, long
lists included.

Only connected groups are wanted, not all pairs.  In every short list the most
typical document is compared with the others first, which joins a large group
of near copies with as many comparisons as it has members.  Only lists that
still hold several groups need more: each document outside a list's largest
group is searched among the sets of the other groups, in blocks that hold their
own inverted lists.  No possible link between different groups stays unchecked.

Words are runs without ASCII white space, A-Z in lower case; a text of one to
four words is a single shingle.  Null texts and texts without words have no
shingles and no links.  Ids are unique; a row that comes twice gives the same
result twice.  A null id is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import byte_table, find_words, hash_windows, hash_words, mix, text_blocks, window_rows
from recurra.llm.links import components
from recurra.llm.shared_keys import shared_keys, unpack
from recurra.llm.tables import read_table
from recurra.session import cut_lineage

SHINGLE_WORDS = 5
PERCENT = 75
KEY_BYTES = 6
BLOCK_SETS = 2000
#: Look-ups of candidates made at once.
PROBES = 1 << 20
#: Percent of a set's shingles that the beginnings of two linked sets have in common, at least.
COMMON_PERCENT = 15
#: Parts that a large group of equal texts is dealt over.
COPY_PARTS = 64

_WORDS = byte_table(b" \t\n\v\f\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and the row of each."""
    keys, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, data, offsets in text_blocks(texts):
        data = _LOWER[data]
        start, end, bounds = find_words(data, offsets, _WORDS)
        words = hash_words(data, start, end)
        at, row = window_rows(bounds, SHINGLE_WORDS)
        found = [hash_windows(words, SHINGLE_WORDS)[at]]
        owner = [row]
        counts = np.diff(bounds)
        for n in range(1, SHINGLE_WORDS):
            short = np.flatnonzero(counts == n)
            if len(short):
                found.append(mix(hash_windows(words, n)[bounds[short]], np.uint64(n)))
                owner.append(short)
        found, owner = np.concatenate(found), np.concatenate(owner)
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        keys.append(found[new])
        rows.append(owner[new] + first)
    return np.concatenate(keys), np.concatenate(rows)


def _needed(n: Column) -> Column:
    """Shingles that a set of ``n`` shares with every partner, at least."""
    return F.ceil(n * PERCENT / 100)


def _least(n: np.ndarray | Column) -> np.ndarray | Column:
    """Common shingles at the beginning of two linked sets of ``n`` or more, at least."""
    return (n * COMMON_PERCENT - n * COMMON_PERCENT % 100) / 100 + 1


def set_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` of every row; equal sets have equal ids, empty ones none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = shingles(batch.column(1))
            sizes = np.bincount(rows, minlength=batch.num_rows)
            sums = np.zeros(batch.num_rows, np.uint64)
            np.add.at(sums, rows, mix(keys, np.uint64(1)))
            names = pa.array(mix(sums, sizes.astype(np.uint64)).view(np.int64), mask=sizes == 0)
            yield pa.record_batch([batch.column(0), pa.array(sizes.astype(np.int64)), names],
                                  ["doc_id", "n_shingles", "set_id"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(count, "doc_id long, n_shingles long, set_id long"))


def _sets(docs: DataFrame, beginnings: bool) -> DataFrame:
    """``doc_id``, size ``n`` and the ``keys`` of every set that isn't empty, in hash order, as packed 64-bit values.

    With ``beginnings``, only the first keys, among which partners have common ones.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = shingles(batch.column(1))
            n = np.bincount(rows, minlength=batch.num_rows)
            first = np.cumsum(n) - n
            size = n
            if beginnings:
                size = np.minimum(n, n + (-PERCENT * n // 100) + _least(n).astype(np.int64))
                keys = keys[np.arange(len(keys)) - first[rows] < size[rows]]
            edges = np.append(0, np.cumsum(size * (n > 0))) * 8
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows,
                                           [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(keys.tobytes())])
            out = pa.record_batch([batch.column(0), pa.array(n.astype(np.int64)), packed.cast(pa.binary())],
                                  ["doc_id", "n", "keys"])
            yield out.filter(pa.array(n > 0))

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(pack, "doc_id long, n long, keys binary"))


def _packed_keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys, and the row of each, of a batch of (doc_id, packed keys)."""
    packed = batch.column(1).to_pylist()
    return np.frombuffer(b"".join(packed), np.uint64), np.repeat(np.arange(len(packed)), [len(x) // 8 for x in packed])


def _entries(docs: DataFrame, firsts: DataFrame) -> DataFrame:
    """(doc_id, n, key): shared keys at the beginning of each set that has enough of them for a partner."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sets = [unpack(b"".join(x), KEY_BYTES).view(np.int64) for x in part.column(2).to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
                yield pa.record_batch([part.column(0).take(rows), part.column(1).take(rows),
                                       pa.array(np.concatenate(sets))], ["doc_id", "n", "key"])

    sizes = firsts.select(F.col("first").alias("doc_id"), "n")
    starts = _sets(docs, beginnings=True).select("doc_id", "keys").join(sizes.hint("merge"), "doc_id", "left_semi")
    found = (shared_keys(starts, _packed_keys, KEY_BYTES).groupBy("doc_id")
             .agg(F.collect_list("keys").alias("keys"), F.sum(F.octet_length("keys")).alias("size")))
    possible = found.join(sizes, "doc_id").where(F.col("size") >= KEY_BYTES * _least(_needed(F.col("n"))))
    return possible.select("doc_id", "n", "keys").mapInArrow(unfold, "doc_id long, n long, key long")


def _whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id``, ``n`` and all ``keys`` of the wanted documents."""
    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                keys, _ = _packed_keys(part.select(["doc_id", "keys"]))
                edges = np.append(0, np.cumsum(part.column(1).to_numpy())).astype(np.int32)
                yield pa.record_batch([part.column(0), part.column(1), pa.ListArray.from_arrays(
                    pa.array(edges), pa.array(keys.view(np.int64)))], ["doc_id", "n", "keys"])

    found = _sets(docs, beginnings=False).join(wanted.hint("merge"), "doc_id", "left_semi")
    return found.mapInArrow(unfold, "doc_id long, n long, keys array<long>")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("keys").alias(f"keys_{x}"))
    common = F.size(F.array_intersect("keys_a", "keys_b"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(100 * common >= PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _short_lists(entries: DataFrame) -> DataFrame:
    """(key, doc_id, n, typical): each document in the lists that aren't set aside."""
    counts = entries.groupBy("key").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    ranked = (entries.join(counts, "key").groupBy("doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("held", "key"))).alias("lists"), F.sum("held").alias("held")))
    short = F.size("lists") - _least(_needed(F.col("n"))) + 1
    return (ranked.where(short > 0)
            .select("doc_id", "n", (F.col("held") / F.col("n")).alias("typical"),
                    F.explode(F.slice("lists", F.lit(1), short.cast("int"))["key"]).alias("key")))


def _search_outsiders(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between groups that share a short list (key, doc_id, group).

    Outside a list's largest group, documents are queries.  Sets lie in blocks,
    those of a group together but never many in one block, and a query goes to
    the blocks that its short lists name.
    """
    members = lists.groupBy("group").agg(F.count_distinct("doc_id").alias("members"))
    blocks = max(1, -(-sets.count() // BLOCK_SETS))
    part = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("members") / BLOCK_SETS))
    placed = (lists.select("doc_id", "group").distinct().join(members, "group")
              .withColumn("block", F.pmod(F.xxhash64("group", part), F.lit(blocks))).select("doc_id", "group", "block"))
    placed = cut_lineage(placed)
    held = (lists.select("key", "doc_id").join(placed, "doc_id").groupBy("key", "group", "block")
            .agg(F.count(F.lit(1)).alias("members")))
    largest = (held.groupBy("key", "group").agg(F.sum("members").alias("members"))
               .groupBy("key").agg(F.count(F.lit(1)).alias("groups"), F.max(F.struct("members", "group"))["group"].alias("main"))
               .where("groups > 1").select("key", "main"))
    queries = lists.join(largest, "key").where("group <> main").select("key", "doc_id", F.col("group").alias("own"))
    routes = queries.join(held.select("key", "block").distinct(), "key").select("doc_id", "own", "block").distinct()
    queries = routes.join(sets, "doc_id").select("block", "doc_id", F.col("own").alias("group"), "n", "keys")
    stored = placed.join(sets, "doc_id").select("block", "doc_id", "group", "n", "keys")
    queries = queries.toDF(*queries.columns)  # both sides come from the same sets: new column identities
    return (queries.groupBy("block").cogroup(stored.groupBy("block"))
            .applyInArrow(_divide_skip, "a long, b long"))


def _divide_skip(queries: pa.Table, stored: pa.Table) -> pa.Table:
    """One link between each query and each other group of the block that it links with."""
    ids, sizes, groups = (stored[c].to_numpy() for c in ("doc_id", "n", "group"))
    sets = stored["keys"].combine_chunks()
    keys, owner = sets.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sets.value_lengths().to_numpy())
    order = np.argsort(keys, kind="stable")
    keys, entries = keys[order], owner[order]  # inverted lists, each sorted by set
    names, starts = np.unique(keys, return_index=True)
    ends = np.append(starts[1:], len(keys))
    places = np.repeat(np.arange(len(names)), ends - starts) * len(ids) + entries  # (list, set) as one sorted number
    a, b = [], []
    for query in range(queries.num_rows):
        own = queries["keys"][query].values.to_numpy()
        n, group, name = (queries[c][query].as_py() for c in ("n", "group", "doc_id"))
        lists = np.searchsorted(names, own)
        lists = lists[names[np.minimum(lists, len(names) - 1)] == own] if len(names) else lists[:0]
        lists = lists[np.argsort(ends[lists] - starts[lists], kind="stable")]
        needed = -(-PERCENT * n // 100)
        short = lists[:max(len(lists) - needed + 1, 0)]
        if not len(short):
            continue
        found = np.unique(np.concatenate([entries[starts[k]:ends[k]] for k in short]))
        found = found[(groups[found] != group) & (100 * sizes[found] >= PERCENT * n) & (100 * n >= PERCENT * sizes[found])]
        common = np.zeros(len(found), np.int64)
        step = max(1, PROBES // len(lists))
        for first in range(0, len(found), step):  # look the candidates up in every list, long ones included
            probes = lists[:, None] * len(ids) + found[None, first:first + step]
            at = np.minimum(np.searchsorted(places, probes), len(places) - 1)
            common[first:first + step] = (places[at] == probes).sum(axis=0)
        found = found[100 * common >= PERCENT * (n + sizes[found] - common)]
        for other in found[np.unique(groups[found], return_index=True)[1]]:
            a.append(name)
            b.append(int(ids[other]))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest id that a document reaches through links,
    itself included.
    """
    known = F.col("doc_id").isNotNull() & F.col("set_id").isNotNull()
    part = F.when(known, F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)))
    sizes = cut_lineage(set_sizes(docs).withColumn("part", part))
    firsts = cut_lineage(sizes.where(known).groupBy("set_id", "part")
                         .agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"))
                         .groupBy("set_id").agg(F.min("first").alias("first"), F.max("n").alias("n"),
                                                F.collect_list("part").alias("parts")))

    lists = cut_lineage(_short_lists(cut_lineage(_entries(docs, firsts))))
    sets = cut_lineage(_whole_sets(docs, lists.select("doc_id").distinct()))
    leaders = lists.groupBy("key").agg(F.max(F.struct("typical", "doc_id"))["doc_id"].alias("leader"))
    pairs = (lists.join(leaders, "key").where("doc_id <> leader")
             .select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct())
    links = cut_lineage(_linked(pairs, sets))

    groups = components(links)
    grouped = (lists.join(groups, lists["doc_id"] == groups["node"], "left")
               .select("key", "doc_id", "n", F.coalesce("component", "doc_id").alias("group")))
    grouped = cut_lineage(grouped)
    groups = components(links.unionByName(_search_outsiders(grouped, sets)))

    named = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        "set_id", F.explode("parts").alias("part"), F.coalesce("component", "first").alias("component_id"))
    return (sizes.join(named, ["set_id", "part"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without the near copies of one with a smaller id."""
    copies = near_copy_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle count and near-copy group of every document."""
    return near_copy_groups(read_table(spark, sf_dir, "documents"))
