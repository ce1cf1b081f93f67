"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, from links (a, b).

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest one, then points itself and its smaller
    neighbours there.  The number of steps grows with the logarithm of the
    number of nodes, not with the length of chains.  Only single smallest
    values are gathered per node, so a node may have any number of links.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        far = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
               .where("u <> v").distinct())
        least = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(least, "u")
        edges = cut_lineage(near.select("u", F.col("m").alias("v"))
                            .unionByName(near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
