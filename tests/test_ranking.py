"""Rank bins: fixtures, ties, nulls, monotonicity and the approximate variant."""

from pyspark.sql import functions as F

from recurra.operators.ranking import approx_rank_bins, percentile_rank, rank_bins


def _bins(spark, values, by=()):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)],
                               "id long, v double")
    return [r["b"] for r in rank_bins(df, "v", "b").orderBy("id").collect()]


def test_bin_fixtures(spark):
    assert _bins(spark, [1, 2, 3, 4, 5]) == [1, 1, 2, 3, 4]
    assert _bins(spark, [0, 0, 0, 0, 0, 0, 5, 9]) == [1] * 6 + [4, 4]
    assert _bins(spark, [7, 7, 7]) == [2, 2, 2]


def test_nulls_and_negatives(spark):
    assert _bins(spark, [None, -3, 0, None, 8]) == [None, 1, 2, None, 4]


def test_percentile_rank_is_tie_averaged(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 10.0), (3, 20.0), (4, None)], "id long, v double")
    got = {r["id"]: r["p"] for r in percentile_rank(df, "v", "p").collect()}
    assert got == {1: 0.5, 2: 0.5, 3: 1.0, 4: None}  # ranks 1.5, 1.5, 3 of N = 3


def test_grouped_ranks_stay_within_groups(spark):
    rows = [(g, i, float(i % 7)) for g in (1, 2) for i in range(50)] + [(3, 0, 1.0)]
    df = spark.createDataFrame(rows, "g long, id long, v double")
    both = rank_bins(df, "v", "b", by=("g",))
    alone = rank_bins(df.where("g = 1"), "v", "b", by=("g",))
    a = sorted((r["id"], r["b"]) for r in both.where("g = 1").collect())
    b = sorted((r["id"], r["b"]) for r in alone.collect())
    assert a == b
    assert both.where("g = 3").first()["b"] == 2


def test_many_distinct_values_monotone(spark):
    df = spark.range(0, 5000).select("id", ((F.col("id") * 7919) % 5003 - 2000).cast("double").alias("v"))
    rows = rank_bins(df, "v", "b").select("v", "b").collect()
    pairs = sorted((r["v"], r["b"]) for r in rows)
    assert all(pairs[i][1] <= pairs[i + 1][1] for i in range(len(pairs) - 1))
    assert {b for _, b in pairs} == {1, 2, 3, 4}


def test_approx_bins_close_to_exact(spark):
    # Heavy ties (a third of rows on one price) plus a long tail of distinct values.
    rows = [(i, 49.0 if i % 3 == 0 else float(i % 997) + 0.5) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, v double")
    exact = {r["id"]: r["b"] for r in rank_bins(df, "v", "b").collect()}
    approx = {r["id"]: r["m"] for r in approx_rank_bins(df, "v", "m").collect()}
    by_value = {}
    for i, v in rows:
        by_value.setdefault(v, set()).add(approx[i])
    assert all(len(s) == 1 for s in by_value.values())
    mismatched = sum(1 for i in exact if exact[i] != approx[i])
    assert mismatched <= 0.05 * len(rows)
