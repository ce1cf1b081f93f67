"""Bootstrap intervals of group means in one aggregate.

A resample of n rows with replacement holds each row about Poisson(1) times.
So every row draws its own count for every replicate, from a hash of its key,
and all replicates of all groups are summed in one pass.  What leaves a task is
one row per group and replicate, however many rows a group has.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chances of at most 0, 1, 2, ... draws of a row.
_AT_MOST = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(16)))


def bootstrap_intervals(rows: DataFrame, group: str, key: str, columns: tuple[str, ...],
                        replicates: int = 1000, seed: int = 0) -> DataFrame:
    """(group, attribute, mean, low, high): mean and 95% interval of each column in each group.

    ``key`` tells rows apart; equal keys are drawn together.  Null values are
    left out.  The order of the rows doesn't matter.
    """
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_replicate", key), 11) / F.lit(float(2 ** 53))
    draws = sum(((F.col("_chance") >= limit).cast("int") for limit in _AT_MOST), F.lit(0))
    drawn = (rows.select(group, key, *columns, F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("_replicate"))
             .withColumn("_chance", chance).where(F.col("_chance") >= _AT_MOST[0]).withColumn("_draws", draws))
    weight = lambda c: F.sum(F.when(F.col(c).isNotNull(), F.col("_draws")))
    means = drawn.groupBy(group, "_replicate").agg(
        *[(F.sum(F.col("_draws") * F.col(c)) / weight(c)).alias(c) for c in columns])
    ends = (means.unpivot([group], list(columns), "attribute", "_mean").groupBy(group, "attribute")
            .agg(F.percentile("_mean", F.array(F.lit(0.025), F.lit(0.975))).alias("_ends")))
    plain = rows.groupBy(group).agg(*[F.avg(c).alias(c) for c in columns]).unpivot([group], list(columns), "attribute", "mean")
    return (plain.join(ends, [group, "attribute"], "left")
            .select(group, "attribute", "mean", F.col("_ends")[0].alias("low"), F.col("_ends")[1].alias("high")))
