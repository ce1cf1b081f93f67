"""RFM jobs agree with their reference SQL."""

import pytest

from recurra.plans import segmentation as S
from tests.compare import assert_same_rows

CASES = [
    (S.dedup_keep_last, S.DEDUP_KEEP_LAST_SQL),
    (S.customer_metrics, S.CUSTOMER_METRICS_SQL),
    (S.percentile_ranks, S.PERCENTILE_RANK_SQL),
    (S.rfm_scores, S.RFM_SCORES_SQL),
    (S.rfm_report, S.RFM_REPORT_SQL),
    (S.rfm_level_summary, S.RFM_LEVEL_SUMMARY_SQL),
    (S.rfm_hierarchy, S.RFM_HIERARCHY_SQL),
    (S.rfm_segment_codes, S.RFM_SEGMENT_CODES_SQL),
    (S.rfm_clamped_recency, S.RFM_CLAMPED_RECENCY_SQL),
    (S.rfm_level_migration, S.RFM_LEVEL_MIGRATION_SQL),
    (S.churn_rate_by_rfm_level, S.CHURN_RATE_BY_RFM_LEVEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    root = f"{data_root}/{scale}"
    assert_same_rows(job(spark, root), root, sql)


def test_rfm_csv_roundtrip_keeps_every_row(spark, data_root):
    root = f"{data_root}/sf0.01"
    back = S.rfm_csv_roundtrip(spark, root)
    direct = S.rfm_report(spark, root)
    assert back.schema == S.RFM_SCHEMA
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0
