"""Rule metrics and scaling agree with their reference SQL."""

import pytest

from recurra.plans import rule_metrics as RM
from tests.compare import assert_same_rows

CASES = [
    (RM.balanced_accuracy, RM.BALANCED_ACCURACY_SQL),
    (RM.ranking_metrics, RM.RANKING_METRICS_SQL),
    (RM.class_report, RM.CLASS_REPORT_SQL),
    (RM.confusion_matrix, RM.CONFUSION_MATRIX_SQL),
    (RM.minmax_scale, RM.MINMAX_SCALE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
