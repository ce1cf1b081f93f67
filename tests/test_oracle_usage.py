"""Usage, feature and validation jobs agree with their reference SQL."""

import pytest

from recurra.plans import usage_jobs as J
from tests.compare import assert_same_rows

CASES = [
    (J.monthly_rollup, J.MONTHLY_ROLLUP_SQL),
    (J.month_gaps, J.MONTH_GAPS_SQL),
    (J.usage_ratios, J.USAGE_RATIOS_SQL),
    (J.last_n_months, J.LAST_N_MONTHS_SQL),
    (J.latest_month_spans, J.LATEST_MONTH_SPANS_SQL),
    (J.churn_features, J.CHURN_FEATURES_SQL),
    (J.churn_features_asof, J.CHURN_FEATURES_ASOF_SQL),
    (J.churn_labels, J.CHURN_LABELS_SQL),
    (J.hire_ratio_lags, J.HIRE_RATIO_LAGS_SQL),
    (J.cohort_retention, J.COHORT_RETENTION_SQL),
    (J.late_usage_lines, J.LATE_USAGE_LINES_SQL),
    (J.usage_validation, J.USAGE_VALIDATION_SQL),
    (J.subscription_validation, J.SUBSCRIPTION_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
