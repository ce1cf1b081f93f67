"""Sharding of documents by a hierarchical weighted hash tree.

Regions hold racks and racks hold shards.  A document descends the tree: at
every level each child draws a number from the hash of the document id and
the child's name, scaled by the child's weight, and the smallest draw wins.
A child of weight w gets a share of w among its siblings, and when weights
change, only documents of the subtrees with changed weights move.  A shard
that arrives in a region of its own therefore takes documents from every
other shard and moves none between them.

Null ids and texts are allowed (a null text has no bytes); repeated rows each
get a place of their own; other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from recurra.llm.tables import read_table

#: Regions of racks of (shard, weight).
Tree = list[list[list[tuple[int, float]]]]

SLOT_RANGES = 256
ROW_BYTES = 8


def even_tree(shards: int, racks: int = 2, per_rack: int = 4) -> Tree:
    """Shards 0 to ``shards`` - 1 of equal weight in racks and regions of a fixed size."""
    rows = [[(s, 1.0) for s in range(first, min(first + per_rack, shards))]
            for first in range(0, shards, per_rack)]
    return [rows[first:first + racks] for first in range(0, len(rows), racks)]


def with_new_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a new region of its own."""
    return [*tree, [[(shard, weight)]]]


def _draw(key: Column, names: list[str], weights: list[float]) -> Column:
    """Index of the child with the smallest exponential draw, its weight being the rate."""
    if len(names) == 1:
        return F.lit(0)
    draws = []
    for i, (name, weight) in enumerate(zip(names, weights)):
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 1) / F.lit(float(2**53))
        draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(i).alias("child")))
    return F.least(*draws)["child"]


def _pick(index: Column, options: list[Column]) -> Column:
    out = options[-1]
    for i in range(len(options) - 2, -1, -1):
        out = F.when(index == i, options[i]).otherwise(out)
    return out


def place(docs: DataFrame, tree: Tree, key: str = "doc_id", into: str = "shard") -> DataFrame:
    """Add the shard that each row's key reaches in the tree."""
    rack_weight = [[sum(w for _, w in rack) for rack in region] for region in tree]
    regions = _draw(F.col(key), [f"region {r}" for r in range(len(tree))], [sum(w) for w in rack_weight])
    racks = [_draw(F.col(key), [f"rack {r}/{k}" for k in range(len(region))], rack_weight[r])
             for r, region in enumerate(tree)]
    shards = []
    for r, region in enumerate(tree):
        ids = [_pick(_draw(F.col(key), [f"shard {s}" for s, _ in rack], [w for _, w in rack]),
                     [F.lit(s) for s, _ in rack]) for rack in region]
        shards.append(_pick(F.col("_rack"), ids))
    return (docs.withColumn("_region", regions)
            .withColumn("_rack", _pick(F.col("_region"), racks))
            .withColumn(into, _pick(F.col("_region"), shards).cast("int"))
            .drop("_region", "_rack"))


def with_slots(placed: DataFrame, key: str = "doc_id", ranges: int = SLOT_RANGES) -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard's rows are numbered within hash ranges of the key, in parallel;
    the ranges' offsets are one short table of shards x ranges rows, which is
    broadcast.
    """
    placed = placed.withColumn("_range", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(ranges)).cast("int"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "_range").agg(F.count(F.lit(1)).alias("_rows"))
               .select("shard", "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_range").orderBy(key, "size", "text_crc32")
    return (placed.withColumn("_slot", F.row_number().over(within))
            .join(F.broadcast(offsets), ["shard", "_range"])
            .withColumn("slot", F.col("_before") + F.col("_slot") - 1)
            .drop("_range", "_slot", "_before"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place documents in ``shards`` shards and say where they go when one more opens.

    Returns one row per document: id, size (UTF-8 bytes of its text and the
    id's eight), checksum of the text, shard, slot in the shard and
    ``grown_shard``, its shard after growth by a region with one shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    tree = even_tree(shards)
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = place(place(rows, tree), with_new_region(tree, shards), into="grown_shard")
    return with_slots(rows)


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 24) -> DataFrame:
    """Shard, slot and shard after growth of every document."""
    rows = shard_documents(read_table(spark, sf_dir, "documents"), shards)
    return rows.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
