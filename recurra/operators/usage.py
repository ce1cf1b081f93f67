"""Monthly usage: de-duplication, roll-up, gaps, ratios and lag slots.

Usage lines are keyed by (customer, month) but a month may be reported by
several lines: corrections and re-sends arrive later and carry a larger
``row_seq``.  Two policies exist: the RFM job keeps only the last line of a
month, the churn job rolls all lines of a month up (sums and maxima).

All aggregations are hash aggregates with map-side partial aggregation, so a
hot account that reports many lines per month is combined before the shuffle.
Per-account windows run on the rolled-up table, whose size per account is
bounded by the number of calendar months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions.numeric import safe_ratio

MEASURES = ("hires", "plan_quota", "assessments", "invitations")


def keyed_lines(usage: DataFrame) -> DataFrame:
    """Usage lines whose account and month are both known."""
    return usage.where(F.col("customer").isNotNull() & F.col("month").isNotNull())


def dedup_keep_last(usage: DataFrame, by: tuple[str, ...] = (),
                    order: str = "row_seq") -> DataFrame:
    """One line per (by, customer, month): the line with the largest ``order``.

    ``max_by`` over a struct is a partial aggregate, so repeated months of a
    hot account are reduced on the map side before the shuffle.
    """
    keys = [*by, "customer", "month"]
    cols = [c for c in usage.columns if c not in keys]
    latest = F.max_by(F.struct(*cols), F.col(order)).alias("_last")
    return (keyed_lines(usage)
            .groupBy(*keys)
            .agg(latest)
            .select(*[F.col(f"_last.{c}").alias(c) if c in cols else F.col(c)
                      for c in usage.columns]))


def monthly_rollup(usage: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (customer, month): hires and invitations summed (0 when
    all null), plan quota and assessments at their maximum (null when all
    null).  The result does not depend on line order.  ``by`` adds grouping
    columns, such as an upload id, in front of the key.
    """
    keys = [*by, "customer", "month"]
    return (keyed_lines(usage)
            .groupBy(*keys)
            .agg(F.coalesce(F.sum("hires"), F.lit(0)).cast("long").alias("hires"),
                 F.max("plan_quota").alias("plan_quota"),
                 F.max("assessments").alias("assessments"),
                 F.coalesce(F.sum("invitations"), F.lit(0)).cast("long").alias("invitations")))


def with_ratios(rollup: DataFrame) -> DataFrame:
    """Add utilisation (assessments / quota) and hire ratio (hires /
    assessments); null when an operand is null or the divisor is 0."""
    return rollup.withColumns({
        "utilisation": safe_ratio("assessments", "plan_quota"),
        "hire_ratio": safe_ratio("hires", "assessments"),
    })


def usage_ratios(usage: DataFrame) -> DataFrame:
    """Per account and month: plan utilisation and hire ratio."""
    return with_ratios(monthly_rollup(usage)).select(
        "customer", "month", "utilisation", "hire_ratio")


def known_accounts(rollup: DataFrame, accounts: DataFrame,
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Rows of accounts present in the account table (left semi join)."""
    keys = [*by, "customer"]
    return rollup.join(accounts.select(*keys), keys, "left_semi")


def with_slots(rollup: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Number each account's months from the latest (slot 1) and add the gap
    in days to the previous month (0 when at most one day, and for the first
    month).  One window sorts each account's months once for both columns.
    """
    w = Window.partitionBy(*by, "customer").orderBy(F.col("month").desc())
    days = F.datediff(F.col("month"), F.lead("month").over(w))
    return rollup.withColumns({
        "slot": F.row_number().over(w),
        "gap": F.when(days > 1, days).otherwise(F.lit(0)).cast("int"),
    })


def month_gaps(rollup: DataFrame, accounts: DataFrame) -> DataFrame:
    """Days between each known account's month and its previous month."""
    return with_slots(known_accounts(rollup, accounts)).select("customer", "month", "gap")


def last_n_months(rollup: DataFrame, accounts: DataFrame, n: int = 4,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Each known account's latest ``n`` active months, slot 1 the latest,
    with utilisation, invitations, hire ratio and the gap over the full
    history."""
    slotted = with_slots(with_ratios(known_accounts(rollup, accounts, by)), by)
    return (slotted.where(F.col("slot") <= n)
            .select(*by, "customer", F.col("slot").cast("int").alias("slot"), "month",
                    "utilisation", "invitations", "gap", "hire_ratio"))


def latest_month_spans(rollup: DataFrame, accounts: DataFrame, as_of: str,
                       by: tuple[str, ...] = ()) -> DataFrame:
    """Per known account with usage: its latest month, the days from the
    start date to it, and from it to the end date (as-of when open)."""
    keys = [*by, "customer"]
    latest = known_accounts(rollup, accounts, by).groupBy(*keys).agg(
        F.max("month").alias("latest_month"))
    end = F.coalesce(F.col("end_date"), F.to_date(F.lit(as_of)))
    return (latest.join(accounts.select(*keys, "start_date", "end_date"), keys)
            .select(*keys, "latest_month",
                    F.abs(F.datediff("latest_month", "start_date")).alias("since_start"),
                    F.abs(F.datediff(end, "latest_month")).alias("since_end")))


def utc_date(ts_col: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def late_usage_lines(usage: DataFrame, max_days: int = 30) -> DataFrame:
    """Lines loaded more than ``max_days`` days after their month ended."""
    days_late = F.datediff(utc_date("loaded_at"), F.add_months(F.col("month"), 1))
    return (usage.where(F.col("month").isNotNull())
            .select("row_seq", "customer", "month", "loaded_at",
                    days_late.alias("days_late"))
            .where(F.col("days_late") > max_days))


def approx_active_accounts(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: HyperLogLog estimate of distinct accounts and exact lines."""
    return (keyed_lines(usage).groupBy("month")
            .agg(F.approx_count_distinct("customer", rsd).cast("double").alias("accounts"),
                 F.count(F.lit(1)).alias("lines")))
