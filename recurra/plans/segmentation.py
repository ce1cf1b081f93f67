"""RFM segmentation jobs over a folder of tables.

Each public function reads the account and usage tables from ``root`` (a
folder holding ``subscriptions.parquet`` and ``usage_months.parquet``) and
returns a lazy DataFrame; ``run_rfm_report`` also writes the table as CSV.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recurra.operators import rfm as R
from recurra.operators import usage as U
from recurra.operators.ranking import approx_rank_bins
from recurra.session import work_dir
from recurra.sources.csv_io import read_csv, write_csv
from recurra.sources.tables import read_subscriptions, read_usage

# Schema of the RFM table as written and read back.
RFM_SCHEMA = T.StructType([
    T.StructField("customer", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("recency", T.IntegerType()), T.StructField("frequency", T.LongType()),
    T.StructField("mrr", T.DoubleType()), T.StructField("r", T.IntegerType()),
    T.StructField("f", T.IntegerType()), T.StructField("m", T.IntegerType()),
    T.StructField("rfm_segment", T.StringType()), T.StructField("rfm_score", T.IntegerType()),
    T.StructField("rfm_level", T.StringType())])

AS_OF = "2025-01-01"


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """Usage lines reduced to the last-loaded line per account and month."""
    return U.dedup_keep_last(read_usage(spark, root))


def _metrics(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    return R.customer_metrics(read_subscriptions(spark, root), read_usage(spark, root), as_of)


def customer_metrics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency, total assessments and MRR per account."""
    return _metrics(spark, root, as_of).select(
        "customer", "recency", "frequency", "total_assessments", "mrr")


def percentile_ranks(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Tie-averaged percentile ranks of recency, frequency and MRR."""
    return R.percentile_ranks(customer_metrics(spark, root, as_of)).select(
        "customer", "recency_pct", "frequency_pct", "mrr_pct")


def rfm_scores(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """R, F and M scores of every account, before any account is removed."""
    return R.rfm_scores(customer_metrics(spark, root, as_of)).select("customer", "r", "f", "m")


def rfm_report(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The RFM table without non-renewing accounts."""
    return R.rfm_table(read_subscriptions(spark, root), read_usage(spark, root), as_of)


def run_rfm_report(spark: SparkSession, root: str, out_dir: str, as_of: str = AS_OF) -> str:
    """Build the RFM table for ``as_of`` and write it as UTF-8 CSV with a header."""
    path = f"{out_dir.rstrip('/')}/rfm_report"
    write_csv(rfm_report(spark, root, as_of), path)
    return path


def rfm_csv_roundtrip(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Write the RFM table as CSV into a fresh work folder and read it back
    with its declared schema."""
    path = run_rfm_report(spark, root, work_dir(spark, "rfm-csv"), as_of)
    return read_csv(spark, path, RFM_SCHEMA)


def rfm_level_summary(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Per RFM level: mean recency, frequency and MRR, and accounts with an MRR."""
    return R.rfm_level_summary(rfm_report(spark, root, as_of))


def rfm_hierarchy(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Status > level > account tree with total and score-weighted scores."""
    return R.rfm_hierarchy(rfm_report(spark, root, as_of))


def rfm_segment_codes(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Segment codes in use and how many accounts hold each."""
    return R.rfm_segment_codes(rfm_report(spark, root, as_of))


def rfm_clamped_recency(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The RFM table with future end dates counted as the as-of date."""
    return R.rfm_table(read_subscriptions(spark, root), read_usage(spark, root), as_of,
                       clamp_end_date=True)


def rfm_level_migration(spark: SparkSession, root: str, from_date: str = "2024-07-01",
                        to_date: str = AS_OF) -> DataFrame:
    """Accounts moving between RFM levels from one as-of date to another."""
    accounts, usage = read_subscriptions(spark, root), read_usage(spark, root)
    return R.rfm_level_migration(R.rfm_table(accounts, usage, from_date),
                                 R.rfm_table(accounts, usage, to_date))


def churn_rate_by_rfm_level(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Share of labelled accounts that left, per RFM level (all accounts)."""
    rfm_all = R.rfm_table(read_subscriptions(spark, root), read_usage(spark, root), as_of,
                          keep_non_renewing=True)
    return R.churn_rate_by_level(rfm_all)


def approx_mrr_scores(spark: SparkSession, root: str) -> DataFrame:
    """M scores from approximate percentile ranks of MRR."""
    return approx_rank_bins(read_subscriptions(spark, root).select("customer", "mrr"),
                            "mrr", "m").select("customer", "m")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the deterministic RFM queries return,
# over views named after the tables.  Tests compare the Spark jobs with it.
# ---------------------------------------------------------------------------

def _metrics_sql(as_of: str, clamp: bool = False) -> str:
    end = f"coalesce(s.end_date, DATE '{as_of}')"
    if clamp:
        end = f"least({end}, DATE '{as_of}')"
    return f"""
dedup AS (
  SELECT * FROM usage_months WHERE customer IS NOT NULL AND month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer, month ORDER BY row_seq DESC) = 1
),
per_account AS (
  SELECT customer, count(month) AS frequency,
         coalesce(sum(assessments), 0) AS total_assessments
  FROM dedup GROUP BY customer
),
metrics AS (
  SELECT s.customer, s.status,
         CAST(DATE '{as_of}' - {end} AS INTEGER) AS recency,
         CAST(p.frequency AS BIGINT) AS frequency,
         CAST(p.total_assessments AS BIGINT) AS total_assessments, s.mrr
  FROM subscriptions s LEFT JOIN per_account p ON s.customer = p.customer
)"""


def _r2(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE "
            f"2 * count({col}) OVER (ORDER BY {col} RANGE BETWEEN UNBOUNDED PRECEDING "
            f"AND CURRENT ROW) - count(*) OVER (PARTITION BY {col}) + 1 END")


def _bin(r2: str) -> str:
    lo, hi = f"min({r2}) OVER ()", f"max({r2}) OVER ()"
    return (f"CASE WHEN {r2} IS NULL THEN NULL WHEN {hi} = {lo} THEN 2 ELSE "
            f"greatest(1, (4 * ({r2} - {lo}) + ({hi} - {lo}) - 1) // ({hi} - {lo})) END")


def _rfm_sql(as_of: str, clamp: bool = False, keep_non_renewing: bool = False) -> str:
    keep = "" if keep_non_renewing else "WHERE status IS DISTINCT FROM 'non_renewing'"
    return f"""WITH {_metrics_sql(as_of, clamp)},
ranked AS (
  SELECT *, {_r2('recency')} AS rr, {_r2('frequency')} AS fr, {_r2('mrr')} AS mr FROM metrics
),
scored AS (
  SELECT customer,
         CASE WHEN lower(trim(status)) IN ('active', 'paused', 'cancelled', 'non_renewing')
              THEN lower(trim(status)) END AS status,
         recency, frequency, mrr,
         CAST(5 - ({_bin('rr')}) AS INTEGER) AS r,
         CAST({_bin('fr')} AS INTEGER) AS f,
         CAST({_bin('mr')} AS INTEGER) AS m
  FROM ranked
),
labelled AS (
  SELECT *, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_segment,
         CAST(coalesce(r, 0) + coalesce(f, 0) + coalesce(m, 0) AS INTEGER) AS rfm_score
  FROM scored
),
rfm AS (
  SELECT customer, status, recency, frequency, mrr, r, f, m, rfm_segment, rfm_score,
         CASE WHEN rfm_score >= 9 THEN 'Can''t Loose Them' WHEN rfm_score = 8 THEN 'Champions'
              WHEN rfm_score = 7 THEN 'Loyal' WHEN rfm_score = 6 THEN 'Potential'
              WHEN rfm_score = 5 THEN 'Promising' WHEN rfm_score = 4 THEN 'Needs Attention'
              ELSE 'Require Activation' END AS rfm_level
  FROM labelled {keep}
)"""


DEDUP_KEEP_LAST_SQL = """
SELECT row_seq, customer, month, hires, plan_quota, assessments, invitations,
       source_file, loaded_at, comment
FROM usage_months WHERE customer IS NOT NULL AND month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer, month ORDER BY row_seq DESC) = 1
"""

CUSTOMER_METRICS_SQL = f"""WITH {_metrics_sql(AS_OF)}
SELECT customer, recency, frequency, total_assessments, mrr FROM metrics"""

PERCENTILE_RANK_SQL = f"""WITH {_metrics_sql(AS_OF)}
SELECT customer,
  ({_r2('recency')}) / (2.0 * count(recency) OVER ()) AS recency_pct,
  ({_r2('frequency')}) / (2.0 * count(frequency) OVER ()) AS frequency_pct,
  ({_r2('mrr')}) / (2.0 * count(mrr) OVER ()) AS mrr_pct
FROM metrics"""

RFM_SCORES_SQL = (_rfm_sql(AS_OF, keep_non_renewing=True)
                  + "\nSELECT customer, r, f, m FROM rfm")

RFM_REPORT_SQL = _rfm_sql(AS_OF) + """
SELECT customer, status, recency, frequency, mrr, r, f, m, rfm_segment, rfm_score, rfm_level
FROM rfm"""

RFM_LEVEL_SUMMARY_SQL = _rfm_sql(AS_OF) + """
SELECT rfm_level, round_even(avg(recency), 1) AS recency_mean,
       round_even(avg(frequency), 1) AS frequency_mean,
       round_even(avg(mrr), 1) AS monetary_mean, count(mrr) AS accounts
FROM rfm GROUP BY rfm_level"""

RFM_HIERARCHY_SQL = _rfm_sql(AS_OF) + """
SELECT CAST(3 - grouping(rfm_level) - grouping(customer) AS INTEGER) AS depth,
       status, rfm_level, customer, CAST(sum(rfm_score) AS BIGINT) AS size,
       CASE WHEN sum(rfm_score) = 0 THEN NULL
            ELSE sum(rfm_score * rfm_score) / CAST(sum(rfm_score) AS DOUBLE) END AS colour
FROM rfm GROUP BY ROLLUP (status, rfm_level, customer)
HAVING grouping(status) = 0"""

RFM_SEGMENT_CODES_SQL = _rfm_sql(AS_OF) + """
SELECT rfm_segment, count(*) AS accounts FROM rfm
WHERE rfm_segment IS NOT NULL GROUP BY rfm_segment"""

RFM_CLAMPED_RECENCY_SQL = _rfm_sql(AS_OF, clamp=True) + """
SELECT customer, status, recency, frequency, mrr, r, f, m, rfm_segment, rfm_score, rfm_level
FROM rfm"""

RFM_LEVEL_MIGRATION_SQL = f"""
WITH before AS ({_rfm_sql('2024-07-01')} SELECT customer, rfm_level FROM rfm),
after AS ({_rfm_sql(AS_OF)} SELECT customer, rfm_level FROM rfm)
SELECT b.rfm_level AS from_level, a.rfm_level AS to_level, count(*) AS accounts
FROM before b JOIN after a ON a.customer = b.customer
GROUP BY 1, 2"""

CHURN_RATE_BY_RFM_LEVEL_SQL = _rfm_sql(AS_OF, keep_non_renewing=True) + """,
lab AS (
  SELECT rfm_level, CASE WHEN status IN ('active', 'paused') THEN 0
                         WHEN status IN ('cancelled', 'non_renewing') THEN 1 END AS label
  FROM rfm
)
SELECT rfm_level, count(*) AS accounts, count(label) AS labelled,
       count(*) FILTER (WHERE label = 1) AS churned,
       CASE WHEN count(label) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE label = 1) / CAST(count(label) AS DOUBLE) END AS churn_rate
FROM lab GROUP BY rfm_level"""
