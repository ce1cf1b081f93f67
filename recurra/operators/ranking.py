"""Tie-averaged percentile ranks and equal-width rank bins, without a global sort.

A plain ``Window.orderBy(value)`` has no partition key and would move every
row to one task.  Instead the values are first reduced to a histogram (one
row per distinct value, a partial aggregate).  Each distinct value falls in a
value range given by a fixed, order-preserving function of the value (a
signed log scale), so no statistics pass is needed to choose ranges.  Running
counts are taken inside each range in parallel, and the ranges' totals,
accumulated over the few hundred ranges in use, are added back as offsets.
The ranges only affect balance, never the result.

For a value held by ``c`` rows with inclusive running count ``cum``, twice
the average rank is ``r2 = 2*cum - c + 1`` and the percentile rank is
``r2 / (2*N)``.  Integer ``r2`` keeps the bins exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.numeric import ceil_div

# Ranges per doubling of |value|; at most about 64 * 16 * 2 ranges exist.
RANGE_RESOLUTION = 16


def value_range(value: Column, resolution: int = RANGE_RESOLUTION) -> Column:
    """Order-preserving range index of a number: sign(v) * floor(log2(|v| + 1) * res)."""
    v = value.cast("double")
    return (F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * resolution)).cast("long")


def running_sums(table: DataFrame, value: str, measures: list[str],
                 by: tuple[str, ...] = (), descending: bool = False,
                 range_of=None, ends: tuple[str, ...] = ()) -> DataFrame:
    """Inclusive running sums ``cum_<m>`` of ``measures`` in ``value`` order
    within each ``by`` group, plus group totals ``total_<m>``; for each
    measure of ``ends``, ``first_<m>`` and ``last_<m>`` hold its value on the
    group's first and last row in that order.

    ``table`` holds one row per (by, value).  Rows are split into ranges of
    an order-preserving key (``range_of``, a signed log scale by default);
    each range is summed in its own task and the few range totals are turned
    into offsets with a window over the range table.
    """
    keys = list(by)
    order = -F.col(value) if descending else F.col(value)
    key = (range_of or value_range)(order)
    ranged = table.withColumn("_range", key)
    totals = ranged.groupBy(*keys, "_range").agg(
        *[F.sum(m).alias(f"_rt_{m}") for m in measures],
        *[F.min_by(m, order).alias(f"_rf_{m}") for m in ends],
        *[F.max_by(m, order).alias(f"_rl_{m}") for m in ends])
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_rt_{m}").over(before), F.lit(0)).alias(f"_off_{m}")
          for m in measures],
        *[F.sum(f"_rt_{m}").over(group).alias(f"total_{m}") for m in measures],
        *[F.min_by(f"_rf_{m}", "_range").over(group).alias(f"first_{m}") for m in ends],
        *[F.max_by(f"_rl_{m}", "_range").over(group).alias(f"last_{m}") for m in ends])
    if not keys:
        offsets = F.broadcast(offsets)  # one row per range in use: bounded
    within = Window.partitionBy(*keys, "_range").orderBy(order)
    return (ranged.withColumns({f"_in_{m}": F.sum(m).over(within) for m in measures})
            .join(offsets, [*keys, "_range"])
            .withColumns({f"cum_{m}": F.col(f"_off_{m}") + F.col(f"_in_{m}")
                          for m in measures})
            .drop("_range", *[f"_in_{m}" for m in measures],
                  *[f"_off_{m}" for m in measures]))


def value_histogram(df: DataFrame, value: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (by, distinct non-null value): count ``c``, running count ``cum``,
    group total ``n``, and ``lo``/``hi``, the smallest and largest ``r2``."""
    keys = list(by)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c")))
    cum = running_sums(hist, value, ["c"], by, ends=("c",))
    return cum.select(*keys, value, "c", F.col("cum_c").alias("cum"),
                      F.col("total_c").alias("n"),
                      (F.col("first_c") + 1).alias("lo"),
                      (2 * F.col("total_c") - F.col("last_c") + 1).alias("hi"))


def rank_bin(r2: Column, lo: Column, hi: Column, bins: int = 4) -> Column:
    """Equal-width bin 1..bins of ``r2`` between ``lo`` and ``hi``, right-closed,
    computed exactly in integers; bin 2 when every value ties."""
    span = hi - lo
    scaled = ceil_div(F.lit(bins) * (r2 - lo), span)
    return (F.when(r2.isNull(), F.lit(None))
            .when(span == 0, F.lit(2))
            .otherwise(F.greatest(F.lit(1), scaled))).cast("int")


def attach_ranks(df: DataFrame, values: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """For each column ``v`` of ``values`` add ``_{v}_r2``, ``_{v}_n``,
    ``_{v}_lo`` and ``_{v}_hi`` to every row of ``df`` (null where ``v`` is null).

    Every histogram is built from the same ``df`` and joined back to it, so
    the plan holds ``df`` once per measure and its shuffles are reused.  The
    join back is on (by, value); a histogram is usually small enough to be
    broadcast, and adaptive execution splits a hot value on the row side
    otherwise.
    """
    keys = list(by)
    out = df
    for value in values:
        p = f"_{value}"
        hist = value_histogram(df, value, by).select(
            *[F.col(k).alias(f"{p}_key_{k}") for k in keys], F.col(value).alias(f"{p}_v"),
            (2 * F.col("cum") - F.col("c") + 1).alias(f"{p}_r2"),
            F.col("n").alias(f"{p}_n"), F.col("lo").alias(f"{p}_lo"),
            F.col("hi").alias(f"{p}_hi"))
        cond = [out[k] == hist[f"{p}_key_{k}"] for k in keys] + [out[value] == hist[f"{p}_v"]]
        out = out.join(hist, cond, "left").drop(
            *[f"{p}_key_{k}" for k in keys], f"{p}_v")
    return out


def _drop_rank_cols(df: DataFrame, values: list[str]) -> DataFrame:
    return df.drop(*[f"_{v}_{s}" for v in values for s in ("r2", "n", "lo", "hi")])


def percentile_ranks(df: DataFrame, outputs: dict[str, str],
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Add the tie-averaged percentile rank of each ``value`` as ``outputs[value]``."""
    values = list(outputs)
    ranked = attach_ranks(df, values, by)
    ranked = ranked.withColumns({
        out: F.col(f"_{v}_r2") / (2 * F.col(f"_{v}_n")) for v, out in outputs.items()})
    return _drop_rank_cols(ranked, values)


def percentile_rank(df: DataFrame, value: str, out: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Add the tie-averaged percentile rank of ``value`` as ``out``."""
    return percentile_ranks(df, {value: out}, by)


def rank_bins_many(df: DataFrame, outputs: dict[str, tuple[str, bool]], bins: int = 4,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Add equal-width percentile-rank bins: ``outputs[value] = (out, descending)``;
    a descending bin b becomes bins + 1 - b (high values score low)."""
    values = list(outputs)
    ranked = attach_ranks(df, values, by)
    cols = {}
    for v, (out, descending) in outputs.items():
        b = rank_bin(F.col(f"_{v}_r2"), F.col(f"_{v}_lo"), F.col(f"_{v}_hi"), bins)
        cols[out] = (F.lit(bins + 1) - b).cast("int") if descending else b
    return _drop_rank_cols(ranked.withColumns(cols), values)


def rank_bins(df: DataFrame, value: str, out: str, bins: int = 4,
              by: tuple[str, ...] = (), descending: bool = False) -> DataFrame:
    """Add the equal-width percentile-rank bin of ``value`` as ``out``."""
    return rank_bins_many(df, {value: (out, descending)}, bins, by)


def approx_rank_bins(df: DataFrame, value: str, out: str, bins: int = 4,
                     ranges: int = 200, accuracy: int = 10000) -> DataFrame:
    """Bins from approximate average ranks, for tables too large to rank exactly.

    One aggregate finds ``ranges`` approximate quantiles plus the minimum and
    maximum.  A value equal to one of those boundaries is counted exactly; a
    value between two boundaries gets the middle rank of its gap, which holds
    about N / ranges rows, so the rank error stays near N / (2 * ranges).
    Equal values share a key, so they share a bin, and bins never fall as the
    value rises.  A second aggregate counts rows per key; only those few
    counts, never the rows, reach the driver.
    """
    fractions = [i / ranges for i in range(1, ranges)]
    stats = (df.where(F.col(value).isNotNull())
             .agg(F.percentile_approx(value, fractions, accuracy).alias("q"),
                  F.min(value).alias("mn"), F.max(value).alias("mx"))
             .first())
    if stats is None or stats["mn"] is None:
        return df.withColumn(out, F.lit(None).cast("int"))
    bounds = sorted(set([stats["mn"], stats["mx"], *stats["q"]]))
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds])
    v = F.col(value).cast("double")
    below = F.size(F.filter(bound_arr, lambda b: b < v))
    is_bound = F.array_contains(bound_arr, v)
    key = F.when(v.isNull(), F.lit(None)).otherwise(2 * below + F.when(is_bound, 1).otherwise(0))
    counts = {r["k"]: r["c"] for r in
              df.select(key.alias("k")).where(F.col("k").isNotNull())
              .groupBy("k").agg(F.count(F.lit(1)).alias("c")).collect()}
    keys = sorted(counts)
    offset, table = 0, {}
    for k in keys:
        c = counts[k]
        table[k] = 2 * offset + c + 1
        offset += c
    lo = table[keys[0]]
    hi = table[keys[-1]]
    r2_map = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(table[k]))])
    r2 = F.element_at(r2_map, key.cast("int"))
    return df.withColumn(out, rank_bin(r2, F.lit(lo), F.lit(hi), bins))
