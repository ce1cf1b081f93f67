"""Laws of the queries whose exact output is open, checked on the real tables."""

import math

from pyspark.sql import functions as F
from recurra.plans import rule_metrics as RM
from recurra.plans import segmentation as S
from recurra.plans import usage_jobs as J
from recurra.operators.usage import keyed_lines
from recurra.sources.tables import read_subscriptions, read_usage


def test_approx_mrr_scores_within_one_percent(spark, sf01):
    subs = read_subscriptions(spark, sf01)
    approx = {r["customer"]: r["m"] for r in S.approx_mrr_scores(spark, sf01).collect()}
    rows = subs.select("customer", "mrr").collect()
    vals = sorted(r["mrr"] for r in rows if r["mrr"] is not None)
    n = len(vals)
    from bisect import bisect_left, bisect_right
    r2s = [2 * bisect_right(vals, v) - (bisect_right(vals, v) - bisect_left(vals, v)) + 1
           for v in vals]
    lo, hi = min(r2s), max(r2s)

    def bin_of(r2):
        return 2 if hi == lo else max(1, math.ceil(4 * (r2 - lo) / (hi - lo)))

    for r in rows:
        if r["mrr"] is None:
            assert approx[r["customer"]] is None
            continue
        c = bisect_right(vals, r["mrr"]) - bisect_left(vals, r["mrr"])
        exact_r2 = 2 * bisect_right(vals, r["mrr"]) - c + 1
        slack = 2 * 0.01 * n
        allowed = {bin_of(x) for x in range(max(lo, math.floor(exact_r2 - slack)),
                                            min(hi, math.ceil(exact_r2 + slack)) + 1)}
        assert approx[r["customer"]] in allowed


def test_approx_active_accounts_within_five_percent(spark, sf01):
    got = {r["month"]: r for r in J.approx_active_accounts(spark, sf01).collect()}
    exact = {r["month"]: r for r in keyed_lines(read_usage(spark, sf01)).groupBy("month").agg(
        F.countDistinct("customer").alias("a"), F.count(F.lit(1)).alias("l")).collect()}
    assert set(got) == set(exact)
    for m, r in exact.items():
        assert abs(got[m]["accounts"] - r["a"]) <= 0.05 * r["a"]
        assert got[m]["lines"] == r["l"]


def test_split_proportions(spark, sf01):
    split = RM.stratified_split(spark, sf01)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n = sum(counts.values())
    assert counts[(0, "test")] + counts[(1, "test")] == math.ceil(0.2 * n)


def test_hire_ratio_block_matches_its_own_query(spark, sf001):
    full = J.churn_features(spark, sf001, hire_ratio=True)
    lags = J.hire_ratio_lags(spark, sf001)
    block = full.select("customer", *[f"hire_ratio_{i}" for i in range(1, 5)])
    assert block.exceptAll(lags).count() == 0 and lags.exceptAll(block).count() == 0
    assert full.columns[-1] == "label"
