"""Shared beginnings of conversations, as a tree of turns.

Conversations that start alike (the same system prompt, first question and
so on) share a path from the root.  A node stands for a distinct sequence of
first turns and is named by its depth and the smallest id of the conversations
that start with it, its members.  The tree shows where conversations branch and
how much text a model need not read again when equal beginnings are read once.

The tree is built by van Emde Boas recursion.  A piece of height 2g - 1 is cut
at depth g: conversations with equal first halves get one name, the shorter
upper piece and the lower pieces below each name are trees of half the height,
and all pieces of one height are cut in the same Spark job.  A tree of depth n
so takes about log2(n) rounds.  Totals over subtrees go the other way: rounds
of doubling height graft what each lower piece has gathered on the nodes above.

Turns are equal if role and text are.  A turn is known by 128 bits of its
SHA-256, and long conversations lie in segments of ``SEGMENT`` turns, whose
borders are named first, in the same way; so no row holds a whole conversation of
any length.  Turns count in the order of ``turn``, nulls first, then by role and
text; null roles and texts are empty and repeated rows are turns of their own.
Rows with a null ``conv_id`` belong to no conversation and are left out.  Without
conversations there are no nodes.  Further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recurra.session import cut_lineage

SEGMENT = 4096
NO_MEMBERS = hashlib.sha256().hexdigest()


def in_order(turns: DataFrame, **keep: Column) -> DataFrame:
    """``conv_id``, ``depth`` from 1 and the kept expressions of every turn.

    Turns are sorted over the whole table and numbered by their place in it, so
    a single conversation may be larger than a task.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    rows = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", F.monotonically_increasing_id().alias("place"), *[c.alias(name) for name, c in keep.items()]))
    rows = cut_lineage(rows).withColumn("range", F.shiftright("place", 33))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "range").agg(F.min("place").alias("start"), F.count(F.lit(1)).alias("n"))
    runs = runs.select("conv_id", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("start") + 1).alias("shift"))
    return rows.join(runs, ["conv_id", "range"]).select("conv_id", (F.col("place") + F.col("shift")).alias("depth"), *keep)


def _digest(text: Column) -> Column:
    return F.substring(F.sha2(text, 256), 1, 32)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def name_prefixes(steps: DataFrame, root: int, segment: int = SEGMENT) -> DataFrame:
    """``conv_id``, ``depth``, ``first`` and ``bytes`` of each step (conv_id, depth, digest, bytes).

    ``first`` is the smallest conversation with the same steps up to this depth.
    """
    start = F.col("depth") - 1 - (F.col("depth") - 1) % segment
    pieces = cut_lineage(steps.groupBy("conv_id", start.alias("start"))
                         .agg(F.sort_array(F.collect_list(F.struct("depth", "digest", "bytes"))).alias("steps"))
                         .withColumn("root", F.lit(root).cast("long")))
    longest = pieces.agg(F.max(F.size("steps"))).first()[0] or 0
    names = []
    if longest == segment:
        whole = pieces.where(F.size("steps") == segment).select(
            "conv_id", (F.col("start") / segment + 1).cast("long").alias("depth"),
            _digest(F.array_join("steps.digest", "")).alias("digest"), F.element_at("steps", -1)["bytes"].alias("bytes"))
        borders = cut_lineage(name_prefixes(whole, root, segment).withColumn("depth", F.col("depth") * segment))
        names.append(borders)
        above = borders.select("conv_id", F.col("depth").alias("start"), F.col("first").alias("above"))
        pieces = pieces.join(above, ["conv_id", "start"], "left").select(
            "conv_id", "start", F.coalesce("above", "root").alias("root"), F.slice("steps", 1, segment - 1).alias("steps"))
        longest -= 1
    waiting, half = [pieces.select("conv_id", "start", "root", "steps")], 1 << longest.bit_length() >> 1
    while half:
        ready = _union([w.where(F.size("steps").between(half, 2 * half - 1)) for w in waiting])
        ready = ready.withColumn("upper", _digest(F.array_join(F.slice("steps.digest", 1, half), "")))
        same = ["root", "start", "upper"]
        named = cut_lineage(ready.join(ready.groupBy(*same).agg(F.min("conv_id").alias("first")), same).drop("upper"))
        at = (F.col("start") + half)
        names.append(named.select("conv_id", at.alias("depth"), "first", F.get("steps", F.lit(half - 1))["bytes"].alias("bytes")))
        halves = F.array(F.struct("start", "root", F.slice("steps", 1, half - 1).alias("steps")),
                         F.struct(at.alias("start"), F.col("first").alias("root"), F.slice("steps", half + 1, half).alias("steps")))
        waiting.append(named.select("conv_id", F.explode(halves).alias("piece")).select("conv_id", "piece.*"))
        half //= 2
    return _union(names) if names else steps.select("conv_id", "depth", F.col("conv_id").alias("first"), "bytes")


def graft_totals(nodes: DataFrame, members: DataFrame, columns: list[str]) -> DataFrame:
    """``conv_id``, ``depth`` and the sums of ``columns`` over each node's subtree.

    ``members`` names the node (first, depth) of each conversation at each depth.
    After the round of height g, a node has the sums of its subtree down to the
    next multiple of g; there the lower pieces hang that the next round grafts on.
    """
    sums = [F.sum(c).alias(c) for c in columns]
    totals, deepest, height = nodes.select("conv_id", "depth", *columns), nodes.agg(F.max("depth")).first()[0] or 0, 1
    paths = members.select("conv_id", "depth", "first")
    while height <= deepest:
        block = F.floor(F.col("depth") / height)
        lower = totals.where(F.col("depth") % (2 * height) == height).withColumnRenamed("depth", "cut")
        above = paths.where(block % 2 == 0).withColumn("cut", (block + 1) * height)
        grafts = above.join(lower, ["conv_id", "cut"]).select(F.col("first").alias("conv_id"), "depth", *columns)
        totals = cut_lineage(totals.unionByName(grafts).groupBy("conv_id", "depth").agg(*sums))
        height *= 2
    return totals


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node (conv_id, depth): SHA-256 of its ``member`` ids in order, comma-joined.

    The ids stream through the hash in sorted order, so a node may have any number of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            first, depth, member = (batch.column(i).to_numpy() for i in range(3))
            edges = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (depth[1:] != depth[:-1]))) if len(first) else []
            out = []
            for a, b in zip(edges, [*edges[1:], len(first)]):
                ids = ",".join(map(str, member[a:b])).encode()
                if (int(first[a]), int(depth[a])) == node:
                    running.update(b"," + ids)
                    continue
                if node:
                    out.append((*node, running.hexdigest()))
                node, running = (int(first[a]), int(depth[a])), hashlib.sha256(ids)
            yield pa.RecordBatch.from_pylist([dict(zip(("conv_id", "depth", "ends_sha256"), x)) for x in out], schema)
        if node:
            yield pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": running.hexdigest()}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    ordered = ends.select("conv_id", "depth", "member").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "member")
    return ordered.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, segment: int = SEGMENT) -> DataFrame:
    """One row per node of the tree of ``turns`` (conv_id, turn, role, text).

    ``conversations`` lists all ids (``conv_id``) if some conversations have no
    turn; they end at the root.  ``parent_conv_id`` and the depth above name a
    node's parent.  ``n_convs`` counts members, ``n_children`` and ``n_leaves``
    nodes, ``saved_tokens`` the bytes of text in the subtree that all but one of
    a node's members repeat, and ``ends_sha256`` digests the ids of the members
    that end here.
    """
    turn = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    steps = cut_lineage(in_order(turns, digest=_digest(turn), bytes=F.octet_length("text").cast("long")))
    ids = (turns if conversations is None else conversations).where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    root = ids.agg(F.min("conv_id")).first()[0]
    top = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(root).cast("long").alias("first"), F.lit(0).cast("long").alias("bytes"))
    members = cut_lineage(top.unionByName(name_prefixes(steps, root, segment)))

    nodes = members.groupBy("first", "depth").agg(F.count(F.lit(1)).alias("n_convs"), F.max("bytes").alias("bytes"))
    parents = members.select(F.col("conv_id").alias("first"), (F.col("depth") + 1).alias("depth"), F.col("first").alias("parent_conv_id"))
    nodes = cut_lineage(nodes.join(parents, ["first", "depth"], "left").withColumnRenamed("first", "conv_id"))
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = cut_lineage(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"])
                        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
                        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes")))
    totals = graft_totals(nodes, members, ["n_leaves", "saved_tokens"])

    last = members.groupBy("conv_id").agg(F.max(F.struct("depth", "first")).alias("node"))
    digests = end_digests(last.select(F.col("node.first").alias("conv_id"), "node.depth", F.col("conv_id").alias("member")))
    return (nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")
            .join(totals, ["conv_id", "depth"]).join(digests, ["conv_id", "depth"], "left")
            .fillna(NO_MEMBERS, ["ends_sha256"]))
