"""Data-quality rules for the account and usage tables.

Each rule yields a reason string or null per row; the reasons are gathered
into an array and exploded, so a row breaking several rules yields several
(key, reason) rows and a clean row yields none.  All checks are narrow
column expressions except the two that look at other rows: 'unknown_customer'
(a left join to the account keys) and 'superseded' (the largest row_seq per
account and month, a partial aggregate joined back).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.functions.status import KNOWN_STATUSES, STAYED, LEFT
from recurra.operators.usage import MEASURES


def _explode_reasons(df: DataFrame, key: str, rules: list[Column]) -> DataFrame:
    reasons = F.filter(F.array(*rules), lambda r: r.isNotNull())
    return df.select(key, F.explode(reasons).alias("reason"))


def usage_rule_flags(usage: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """Usage lines with one boolean-or-null column per rule."""
    known = accounts.select("customer").distinct().withColumn("_known", F.lit(True))
    latest = (usage.where(F.col("customer").isNotNull() & F.col("month").isNotNull())
              .groupBy("customer", "month").agg(F.max("row_seq").alias("_last_seq")))
    return (usage.join(known, "customer", "left")
            .join(latest, ["customer", "month"], "left"))


def usage_violations(usage: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """One row per (row_seq, reason) for each rule a usage line breaks."""
    flagged = usage_rule_flags(usage, accounts, as_of)
    customer, month = F.col("customer"), F.col("month")
    any_null_measure = F.lit(False)
    for m in MEASURES:
        any_null_measure = any_null_measure | F.col(m).isNull()
    rules = [
        F.when(customer.isNull(), F.lit("null_customer")),
        F.when(month.isNull(), F.lit("null_month")),
        F.when(customer.isNotNull() & F.col("_known").isNull(), F.lit("unknown_customer")),
        F.when(month >= F.to_date(F.lit(as_of)), F.lit("future_month")),
        F.when(any_null_measure, F.lit("null_measure")),
        F.when(F.col("plan_quota") == 0, F.lit("zero_quota")),
        F.when(F.col("_last_seq") > F.col("row_seq"), F.lit("superseded")),
    ]
    return _explode_reasons(flagged, "row_seq", rules)


def split_usage(usage: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): lines with a known account and month, and the rest."""
    known = accounts.select("customer").distinct().withColumn("_known", F.lit(True))
    flagged = usage.join(known, "customer", "left")
    ok = F.col("customer").isNotNull() & F.col("month").isNotNull() & F.col("_known").isNotNull()
    clean = flagged.where(ok).drop("_known")
    quarantined = flagged.where(~ok).drop("_known")
    return clean, quarantined


def subscription_violations(accounts: DataFrame) -> DataFrame:
    """One row per (customer, reason) for each rule an account row breaks."""
    s = F.lower(F.trim(F.col("status")))
    start, end, mrr = F.col("start_date"), F.col("end_date"), F.col("mrr")
    rules = [
        F.when(s.isNull() | ~s.isin(*KNOWN_STATUSES), F.lit("unknown_status")),
        F.when(start.isNull(), F.lit("null_start")),
        F.when(end < start, F.lit("end_before_start")),
        F.when(s.isin(*STAYED) & end.isNotNull(), F.lit("end_on_open")),
        F.when(s.isin(*LEFT) & end.isNull(), F.lit("missing_end")),
        F.when(mrr.isNull(), F.lit("null_mrr")),
        F.when(mrr <= 0, F.lit("nonpositive_mrr")),
    ]
    return _explode_reasons(accounts, "customer", rules)
