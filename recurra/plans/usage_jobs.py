"""Usage roll-up and churn-feature jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recurra.operators import churn as C
from recurra.operators import retention as R
from recurra.operators import usage as U
from recurra.operators import validation as V
from recurra.sources.tables import read_subscriptions, read_usage

AS_OF = "2025-01-01"


def monthly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """One usage row per account and month, all lines combined."""
    return U.monthly_rollup(read_usage(spark, root))


def month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days from each known account's previous active month to this one."""
    return U.month_gaps(U.monthly_rollup(read_usage(spark, root)), read_subscriptions(spark, root))


def usage_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Plan utilisation and hire ratio per account and month."""
    return U.usage_ratios(read_usage(spark, root))


def last_n_months(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Each known account's latest n active months with the churn measures."""
    return U.last_n_months(U.monthly_rollup(read_usage(spark, root)),
                           read_subscriptions(spark, root), n).drop("hire_ratio")


def latest_month_spans(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Days from start to the latest active month and from it to the end."""
    return U.latest_month_spans(U.monthly_rollup(read_usage(spark, root)),
                                read_subscriptions(spark, root), as_of)


def churn_features(spark: SparkSession, root: str, as_of: str = AS_OF, n: int = 4,
                   hire_ratio: bool = False) -> DataFrame:
    """The churn feature table, one row per account; ``hire_ratio`` adds the
    hire ratio of the same n months as a fourth block of lags."""
    measures = (*C.LAG_MEASURES, "hire_ratio") if hire_ratio else C.LAG_MEASURES
    return C.churn_features(read_subscriptions(spark, root), read_usage(spark, root), as_of, n,
                            measures=measures)


def run_churn_features(spark: SparkSession, root: str, out_dir: str, as_of: str = AS_OF,
                       n: int = 4, hire_ratio: bool = False) -> str:
    """Build the churn feature table for ``as_of`` and ``n`` and write it as Parquet."""
    path = f"{out_dir.rstrip('/')}/churn_features"
    churn_features(spark, root, as_of, n, hire_ratio).write.mode("overwrite").parquet(path)
    return path


def churn_labels(spark: SparkSession, root: str) -> DataFrame:
    """Churn label per account from its status."""
    return C.churn_labels(read_subscriptions(spark, root))


def hire_ratio_lags(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Hire ratio in each account's latest n active months."""
    return C.hire_ratio_lags(read_subscriptions(spark, root), read_usage(spark, root), n)


def churn_features_asof(spark: SparkSession, root: str, cutoff: str = "2024-07-01",
                        n: int = 4) -> DataFrame:
    """Churn features as they stood at a past cutoff, for back-testing."""
    return C.churn_features_asof(read_subscriptions(spark, root), read_usage(spark, root),
                                 cutoff, n)


def cohort_retention(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Share of each cohort's accounts still active after each number of months."""
    return R.cohort_retention(read_usage(spark, root), read_subscriptions(spark, root), as_of)


def late_usage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Usage lines loaded more than 30 days after their month ended."""
    return U.late_usage_lines(read_usage(spark, root))


def approx_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts and exact lines per month."""
    return U.approx_active_accounts(read_usage(spark, root))


def usage_validation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Rules broken by each usage line."""
    return V.usage_violations(read_usage(spark, root), read_subscriptions(spark, root), as_of)


def run_usage_validation(spark: SparkSession, root: str, out_dir: str,
                         as_of: str = AS_OF) -> dict[str, str]:
    """Write usable lines to a clean table and the rest to a quarantine with
    their reasons; return the written paths."""
    usage, accounts = read_usage(spark, root), read_subscriptions(spark, root)
    clean, quarantined = V.split_usage(usage, accounts)
    reasons = V.usage_violations(usage, accounts, as_of)
    base = out_dir.rstrip("/")
    paths = {"clean": f"{base}/usage_clean", "quarantine": f"{base}/usage_quarantine",
             "reasons": f"{base}/usage_reasons"}
    clean.write.mode("overwrite").parquet(paths["clean"])
    quarantined.join(reasons, "row_seq").write.mode("overwrite").parquet(paths["quarantine"])
    reasons.write.mode("overwrite").parquet(paths["reasons"])
    return paths


def subscription_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rules broken by each account row."""
    return V.subscription_violations(read_subscriptions(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the deterministic usage and feature queries.
# ---------------------------------------------------------------------------

_ROLLUP_CTE = """rollup AS (
  SELECT customer, month,
         CAST(coalesce(sum(hires), 0) AS BIGINT) AS hires,
         max(plan_quota) AS plan_quota, max(assessments) AS assessments,
         CAST(coalesce(sum(invitations), 0) AS BIGINT) AS invitations
  FROM usage_months WHERE customer IS NOT NULL AND month IS NOT NULL
  GROUP BY customer, month
)"""

_SLOTS_CTE = _ROLLUP_CTE + """,
known AS (SELECT * FROM rollup WHERE customer IN (SELECT customer FROM subscriptions)),
slots AS (
  SELECT customer, month, invitations,
         CASE WHEN plan_quota = 0 THEN NULL ELSE assessments / CAST(plan_quota AS DOUBLE) END
           AS utilisation,
         CASE WHEN assessments = 0 THEN NULL ELSE hires / CAST(assessments AS DOUBLE) END
           AS hire_ratio,
         CAST(row_number() OVER (PARTITION BY customer ORDER BY month DESC) AS INTEGER) AS slot,
         CAST(coalesce(CASE WHEN month - lag(month) OVER (PARTITION BY customer ORDER BY month) > 1
                            THEN month - lag(month) OVER (PARTITION BY customer ORDER BY month)
                            ELSE 0 END, 0) AS INTEGER) AS gap
  FROM known
)"""


def _features_sql(as_of: str, usage_filter: str = "") -> str:
    where = f"AND {usage_filter}" if usage_filter else ""
    lags = ",\n".join(
        [f"  coalesce(max(utilisation) FILTER (WHERE slot = {i}), 0) AS utilisation_{i}"
         for i in range(1, 5)]
        + [f"  CAST(coalesce(max(invitations) FILTER (WHERE slot = {i}), 0) AS BIGINT)"
           f" AS invitations_{i}" for i in range(1, 5)]
        + [f"  CAST(coalesce(max(gap) FILTER (WHERE slot = {i}), 0) AS INTEGER) AS gap_{i}"
           for i in range(1, 5)])
    cols = ", ".join([f"coalesce(l.utilisation_{i}, 0) AS utilisation_{i}" for i in range(1, 5)]
                     + [f"CAST(coalesce(l.invitations_{i}, 0) AS BIGINT) AS invitations_{i}"
                        for i in range(1, 5)]
                     + [f"CAST(coalesce(l.gap_{i}, 0) AS INTEGER) AS gap_{i}"
                        for i in range(1, 5)])
    rollup = _SLOTS_CTE.replace("WHERE customer IS NOT NULL AND month IS NOT NULL",
                                f"WHERE customer IS NOT NULL AND month IS NOT NULL {where}")
    return f"""WITH {rollup},
lags AS (SELECT customer,
{lags}
  FROM slots GROUP BY customer),
latest AS (SELECT customer, max(month) AS latest_month FROM known GROUP BY customer)
SELECT s.customer,
  CASE WHEN lower(trim(s.status)) IN ('active', 'paused', 'cancelled', 'non_renewing')
       THEN lower(trim(s.status)) END AS status,
  CAST(abs(t.latest_month - s.start_date) AS INTEGER) AS since_start,
  CAST(abs(coalesce(s.end_date, DATE '{as_of}') - t.latest_month) AS INTEGER) AS since_end,
  {cols},
  CAST(CASE WHEN lower(trim(s.status)) IN ('active', 'paused') THEN 0
            WHEN lower(trim(s.status)) IN ('cancelled', 'non_renewing') THEN 1 END AS INTEGER)
    AS label
FROM subscriptions s LEFT JOIN latest t ON s.customer = t.customer
LEFT JOIN lags l ON s.customer = l.customer"""


MONTHLY_ROLLUP_SQL = f"WITH {_ROLLUP_CTE} SELECT * FROM rollup"

MONTH_GAPS_SQL = f"WITH {_SLOTS_CTE} SELECT customer, month, gap FROM slots"

USAGE_RATIOS_SQL = f"""WITH {_ROLLUP_CTE}
SELECT customer, month,
       CASE WHEN plan_quota = 0 THEN NULL ELSE assessments / CAST(plan_quota AS DOUBLE) END
         AS utilisation,
       CASE WHEN assessments = 0 THEN NULL ELSE hires / CAST(assessments AS DOUBLE) END
         AS hire_ratio
FROM rollup"""

LAST_N_MONTHS_SQL = f"""WITH {_SLOTS_CTE}
SELECT customer, slot, month, utilisation, invitations, gap FROM slots WHERE slot <= 4"""

LATEST_MONTH_SPANS_SQL = f"""WITH {_SLOTS_CTE},
latest AS (SELECT customer, max(month) AS latest_month FROM known GROUP BY customer)
SELECT s.customer, t.latest_month,
  CAST(abs(t.latest_month - s.start_date) AS INTEGER) AS since_start,
  CAST(abs(coalesce(s.end_date, DATE '{AS_OF}') - t.latest_month) AS INTEGER) AS since_end
FROM subscriptions s JOIN latest t ON s.customer = t.customer"""

CHURN_FEATURES_SQL = _features_sql(AS_OF)

CHURN_FEATURES_ASOF_SQL = _features_sql("2024-07-01", "month < DATE '2024-07-01'")

CHURN_LABELS_SQL = """
SELECT customer,
  CAST(CASE WHEN lower(trim(status)) IN ('active', 'paused') THEN 0
            WHEN lower(trim(status)) IN ('cancelled', 'non_renewing') THEN 1 END AS INTEGER)
    AS label
FROM subscriptions"""

HIRE_RATIO_LAGS_SQL = f"""WITH {_SLOTS_CTE},
lags AS (SELECT customer, {", ".join(
    f"max(hire_ratio) FILTER (WHERE slot = {i}) AS h{i}" for i in range(1, 5))}
  FROM slots GROUP BY customer)
SELECT s.customer, {", ".join(f"coalesce(l.h{i}, 0) AS hire_ratio_{i}" for i in range(1, 5))}
FROM subscriptions s LEFT JOIN lags l ON s.customer = l.customer"""

COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT u.customer, date_trunc('month', u.month)::DATE AS month
  FROM usage_months u JOIN subscriptions s ON s.customer = u.customer
  WHERE u.month < DATE '{AS_OF}'),
firsts AS (SELECT customer, min(month) AS cohort FROM active GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS cohort_accounts FROM firsts GROUP BY cohort),
steps AS (
  SELECT cohort, cohort_accounts,
         unnest(range(0, date_diff('month', cohort, DATE '{AS_OF}' - 1) + 1)) AS months_since
  FROM sizes),
counts AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_since, count(*) AS n
  FROM active JOIN firsts USING (customer) GROUP BY ALL)
SELECT cohort, months_since::INT AS months_since, cohort_accounts, coalesce(n, 0) AS active_accounts,
       coalesce(n, 0) / cohort_accounts AS retention
FROM steps LEFT JOIN counts USING (cohort, months_since)"""

LATE_USAGE_LINES_SQL = """
SELECT row_seq, customer, month, loaded_at,
  CAST(CAST(floor(epoch(loaded_at) / 86400) AS INTEGER)
       - (CAST(month + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') AS INTEGER) AS days_late
FROM usage_months
WHERE month IS NOT NULL
  AND CAST(floor(epoch(loaded_at) / 86400) AS INTEGER)
      - (CAST(month + INTERVAL 1 MONTH AS DATE) - DATE '1970-01-01') > 30"""

USAGE_VALIDATION_SQL = f"""
WITH latest AS (
  SELECT customer, month, max(row_seq) AS last_seq FROM usage_months
  WHERE customer IS NOT NULL AND month IS NOT NULL GROUP BY customer, month
),
flags AS (
  SELECT u.row_seq,
    [CASE WHEN u.customer IS NULL THEN 'null_customer' END,
     CASE WHEN u.month IS NULL THEN 'null_month' END,
     CASE WHEN u.customer IS NOT NULL
           AND u.customer NOT IN (SELECT customer FROM subscriptions) THEN 'unknown_customer' END,
     CASE WHEN u.month >= DATE '{AS_OF}' THEN 'future_month' END,
     CASE WHEN u.hires IS NULL OR u.plan_quota IS NULL OR u.assessments IS NULL
            OR u.invitations IS NULL THEN 'null_measure' END,
     CASE WHEN u.plan_quota = 0 THEN 'zero_quota' END,
     CASE WHEN l.last_seq > u.row_seq THEN 'superseded' END] AS reasons
  FROM usage_months u LEFT JOIN latest l ON u.customer = l.customer AND u.month = l.month
)
SELECT row_seq, reason FROM (SELECT row_seq, unnest(reasons) AS reason FROM flags)
WHERE reason IS NOT NULL"""

SUBSCRIPTION_VALIDATION_SQL = """
WITH flags AS (
  SELECT customer, lower(trim(status)) AS s, start_date, end_date, mrr FROM subscriptions
),
reasons AS (
  SELECT customer,
    [CASE WHEN s IS NULL OR s NOT IN ('active', 'paused', 'cancelled', 'non_renewing')
          THEN 'unknown_status' END,
     CASE WHEN start_date IS NULL THEN 'null_start' END,
     CASE WHEN end_date < start_date THEN 'end_before_start' END,
     CASE WHEN s IN ('active', 'paused') AND end_date IS NOT NULL THEN 'end_on_open' END,
     CASE WHEN s IN ('cancelled', 'non_renewing') AND end_date IS NULL THEN 'missing_end' END,
     CASE WHEN mrr IS NULL THEN 'null_mrr' END,
     CASE WHEN mrr <= 0 THEN 'nonpositive_mrr' END] AS r
  FROM flags
)
SELECT customer, reason FROM (SELECT customer, unnest(r) AS reason FROM reasons)
WHERE reason IS NOT NULL"""
