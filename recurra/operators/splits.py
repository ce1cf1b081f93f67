"""Stratified, seeded train/test splits and cross-validation folds.

Each labelled row gets a position within its class from a seeded hash of its
key, so the assignment depends only on the seed and the data, never on
partitioning or row order.  Positions are computed without a per-class
global sort: the hash space is cut into equal ranges, each range is ordered
in its own task, and range totals (a few thousand rows) become offsets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.operators.ranking import running_sums

HASH_BITS = 40
RANGE_BITS = 10


def _hash_range(order: Column) -> Column:
    """Equal-width range of a non-negative hash (the top RANGE_BITS bits)."""
    return F.shiftright(order, HASH_BITS - RANGE_BITS)


def class_positions(df: DataFrame, key: str, label: str = "label", seed: int = 42
                    ) -> DataFrame:
    """Add ``position`` (1..c within the row's class, in seeded hash order) and
    ``class_size`` c.  Rows with a null label are dropped."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << HASH_BITS))
    # Break hash ties by the key so positions are exact.
    keyed = (df.where(F.col(label).isNotNull())
             .withColumn("_h", h)
             .withColumn("_one", F.lit(1)))
    ordered = keyed.withColumn("_ord", F.struct("_h", key))
    cum = running_sums(ordered, "_ord", ["_one"], (label,),
                       range_of=lambda o: _hash_range(o.getField("_h")))
    return cum.select(*df.columns, F.col("cum__one").cast("long").alias("position"),
                      F.col("total__one").cast("long").alias("class_size"))


def holdout_quotas(class_sizes: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floor or ceil of share * size per class, adding
    up to ceil(share * N); the rounding goes to the largest remainders."""
    n = sum(class_sizes.values())
    target = math.ceil(round(test_share * n, 9))
    base = {k: math.floor(round(test_share * c, 9)) for k, c in class_sizes.items()}
    extra = target - sum(base.values())
    order = sorted(class_sizes, key=lambda k: (-(test_share * class_sizes[k] - base[k]), k))
    for k in order[:max(extra, 0)]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str = "label", seed: int = 42,
                     test_share: float = 0.2) -> DataFrame:
    """Add ``split`` ('train' or 'test') to the labelled rows of ``df``."""
    pos = class_positions(df, key, label, seed)
    sizes = {r[label]: r["n"] for r in
             df.where(F.col(label).isNotNull()).groupBy(label)
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = holdout_quotas(sizes, test_share)
    quota = F.element_at(F.create_map(*[x for k, q in quotas.items()
                                        for x in (F.lit(k), F.lit(q))]), F.col(label))
    return pos.withColumn(
        "split", F.when(F.col("position") <= quota, F.lit("test")).otherwise(F.lit("train"))
    ).drop("position", "class_size")


def stratified_folds(df: DataFrame, key: str, label: str = "label", folds: int = 20,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` (0..folds-1) to the labelled rows of ``df``; within a class
    fold sizes differ by at most one."""
    pos = class_positions(df, key, label, seed)
    return pos.withColumn("fold", F.pmod(F.col("position") - 1, F.lit(folds)).cast("int")
                          ).drop("position", "class_size")


def minmax_scale(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None
                 ) -> DataFrame:
    """(x - min) / (max - min) per column with min and max over ``fit_on``
    (default ``df``); a constant column scales to 0.  Only the 2 x columns
    fitted numbers reach the driver."""
    source = df if fit_on is None else fit_on
    stats = source.agg(*[F.min(c).alias(f"_min_{c}") for c in columns],
                       *[F.max(c).alias(f"_max_{c}") for c in columns]).first()
    scaled = {}
    for c in columns:
        lo, hi = stats[f"_min_{c}"], stats[f"_max_{c}"]
        if lo is None or hi is None or hi <= lo:
            scaled[c] = F.lit(0.0)
        else:
            scaled[c] = (F.col(c).cast("double") - float(lo)) / float(hi - lo)
    return df.withColumns(scaled)
