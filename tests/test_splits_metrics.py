"""Splits, folds and ranking metrics on small inputs built here."""

import math

from pyspark.sql import functions as F
from recurra.operators.splits import stratified_folds, stratified_split, holdout_quotas


def test_holdout_quotas_add_up():
    assert holdout_quotas({0: 1022, 1: 563}, 0.2) == {0: 204, 1: 113}
    q = holdout_quotas({0: 3, 1: 3}, 0.2)
    assert sum(q.values()) == 2 and all(v in (0, 1) for v in q.values())


def _accounts(spark, n=503):
    rows = [(i, None if i % 17 == 0 else int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "customer long, label int")


def test_split_is_stratified_and_stable(spark):
    df = _accounts(spark)
    a = stratified_split(df, "customer")
    b = stratified_split(df.repartition(7), "customer")
    assert sorted(a.collect()) == sorted(b.collect())
    counts = {(r["label"], r["split"]): r["count"] for r in a.groupBy("label", "split").count().collect()}
    sizes = {k: counts[(k, "test")] + counts[(k, "train")] for k in (0, 1)}
    n = sum(sizes.values())
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.2 * n)
    for k in (0, 1):
        assert counts[(k, "test")] in (math.floor(0.2 * sizes[k]), math.ceil(0.2 * sizes[k]))


def test_folds_are_balanced(spark):
    folds = stratified_folds(_accounts(spark), "customer", folds=5)
    sizes = folds.groupBy("label", "fold").count().groupBy("label").agg(
        F.min("count").alias("lo"), F.max("count").alias("hi"), F.count("fold").alias("k"))
    for r in sizes.collect():
        assert r["hi"] - r["lo"] <= 1 and r["k"] == 5
