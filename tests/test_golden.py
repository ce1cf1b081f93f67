"""RFM table and churn features of the hand-checked golden case."""

import math

from recurra.operators.churn import churn_features
from recurra.operators.rfm import customer_metrics, rfm_table
from tests import golden


def test_rfm_table(spark):
    accounts, usage = golden.frames(spark)
    got = {r["customer"]: r for r in rfm_table(accounts, usage, golden.AS_OF).collect()}
    assert set(got) == set(golden.EXPECTED_RFM)  # the non-renewing account is removed
    for cust, exp in golden.EXPECTED_RFM.items():
        r = got[cust]
        assert (r["recency"], r["frequency"], r["r"], r["f"], r["m"], r["rfm_segment"],
                r["rfm_score"], r["rfm_level"]) == exp, cust


def test_keep_last_total_assessments(spark):
    accounts, usage = golden.frames(spark)
    m = {r["customer"]: r for r in customer_metrics(accounts, usage, golden.AS_OF).collect()}
    assert m[1]["total_assessments"] == 19
    assert m[7]["frequency"] is None and m[7]["total_assessments"] is None
    assert m[6]["recency"] == -45


def test_rfm_does_not_depend_on_partitioning(spark):
    accounts, usage = golden.frames(spark)
    a = rfm_table(accounts, usage, golden.AS_OF)
    b = rfm_table(accounts.repartition(5), usage.repartition(3), golden.AS_OF)
    assert sorted(a.collect()) == sorted(b.collect())


def test_churn_features(spark):
    accounts, usage = golden.frames(spark)
    got = {r["customer"]: r for r in churn_features(accounts, usage, golden.AS_OF, n=2).collect()}
    assert set(got) == set(golden.EXPECTED_FEATURES)
    for cust, exp in golden.EXPECTED_FEATURES.items():
        r = got[cust]
        vals = (r["since_start"], r["since_end"], r["utilisation_1"], r["utilisation_2"],
                r["invitations_1"], r["invitations_2"], r["gap_1"], r["gap_2"], r["label"])
        for g, e in zip(vals, exp):
            if isinstance(e, float):
                assert math.isclose(g, e, abs_tol=1e-12), (cust, vals, exp)
            else:
                assert g == e, (cust, vals, exp)
