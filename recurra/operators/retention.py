"""How many accounts of a cohort are still active after a number of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def active_months(usage: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """``customer`` and the ordered numbers of the calendar ``months`` before ``as_of`` with a usage line.

    An account's set of months is small however many lines it has, and is
    combined before the shuffle.
    """
    known = usage.where(F.col("month") < F.to_date(F.lit(as_of))).where("customer is not null")
    months = known.groupBy("customer").agg(F.sort_array(F.collect_set(_month_number(F.col("month")))).alias("months"))
    return months.join(accounts.select("customer"), "customer", "left_semi")


def cohort_retention(usage: DataFrame, accounts: DataFrame, as_of: str) -> DataFrame:
    """Per cohort (first active month) and ``months_since``: accounts, those active then, and their share.

    Every month up to the last one that begins before ``as_of`` has a row.
    """
    first = F.get("months", F.lit(0))
    counts = (active_months(usage, accounts, as_of).select(first.alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(F.count(F.lit(1)).alias("active")))
    by_cohort = counts.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("months_since", "active"))).alias("active"))
    last = _month_number(F.date_sub(F.to_date(F.lit(as_of)), 1))
    rows = by_cohort.select("*", F.explode(F.sequence(F.lit(0), last - F.col("first"))).alias("months_since"))
    accounts_then = F.coalesce(F.try_element_at("active", F.col("months_since")), F.lit(0))
    cohort = F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1))
    all_accounts = F.try_element_at("active", F.lit(0))
    return rows.select(cohort.alias("cohort"), "months_since", all_accounts.alias("cohort_accounts"),
                       accounts_then.alias("active_accounts"), (accounts_then / all_accounts).alias("retention"))
