"""Churn features: per account, day spans and the last n active months as lags.

The roll-up is shuffled once by (customer, month) with partial aggregation,
then once more by customer for the slot window; the lag block is a
conditional aggregate over slots 1..n on that same partitioning, so it adds
no shuffle, and one left join attaches it to the account table.  The lag
columns are fixed by ``n`` up front, so the schema never depends on the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.status import churn_label, clean_status
from recurra.operators.usage import last_n_months, monthly_rollup

LAG_MEASURES = ("utilisation", "invitations", "gap")
LAG_TYPES = {"utilisation": "double", "invitations": "long", "gap": "int", "hire_ratio": "double"}


def lag_columns(n: int, measures: tuple[str, ...] = LAG_MEASURES) -> list[str]:
    """Names of the lag feature columns, measure by measure, slot 1 first."""
    return [f"{m}_{i}" for m in measures for i in range(1, n + 1)]


def lag_block(slots: DataFrame, n: int, measures: tuple[str, ...] = LAG_MEASURES,
              by: tuple[str, ...] = ()) -> DataFrame:
    """Pivot slots 1..n of each measure into ``<measure>_<i>`` columns, with
    the account's latest month (slot 1) as ``latest_month``."""
    aggs = [F.max(F.when(F.col("slot") == i, F.col(m))).alias(f"{m}_{i}")
            for m in measures for i in range(1, n + 1)]
    latest = F.max(F.when(F.col("slot") == 1, F.col("month"))).alias("latest_month")
    return slots.groupBy(*by, "customer").agg(latest, *aggs)


def fill_lags(df: DataFrame, n: int, measures: tuple[str, ...]) -> DataFrame:
    """A missing slot or a null value becomes 0, typed per measure."""
    return df.withColumns({
        f"{m}_{i}": F.coalesce(F.col(f"{m}_{i}"), F.lit(0)).cast(LAG_TYPES[m])
        for m in measures for i in range(1, n + 1)})


def churn_features(accounts: DataFrame, usage: DataFrame, as_of: str, n: int = 4,
                   by: tuple[str, ...] = (), rolled_up: bool = False,
                   measures: tuple[str, ...] = LAG_MEASURES) -> DataFrame:
    """One row per account: normalised status, day spans from its latest
    month, ``n`` lags of each measure, and the churn label."""
    keys = [*by, "customer"]
    rollup = usage if rolled_up else monthly_rollup(usage, by)
    slots = last_n_months(rollup, accounts, n, by)
    lags = lag_block(slots, n, measures, by)
    out = accounts.select(*keys, "status", "start_date", "end_date").join(lags, keys, "left")
    end = F.coalesce(F.col("end_date"), F.to_date(F.lit(as_of)))
    since_start = F.abs(F.datediff("latest_month", "start_date")).cast("int")
    since_end = F.abs(F.datediff(end, "latest_month")).cast("int")
    out = fill_lags(out, n, measures)
    return out.select(*keys, clean_status("status").alias("status"),
                      since_start.alias("since_start"), since_end.alias("since_end"),
                      *lag_columns(n, measures),
                      churn_label("status").alias("label"))


def churn_features_asof(accounts: DataFrame, usage: DataFrame, cutoff: str,
                        n: int = 4) -> DataFrame:
    """Churn features as they stood at ``cutoff``: only usage months before it
    count, spans are measured to it, labels are today's."""
    before = usage.where(F.col("month") < F.to_date(F.lit(cutoff)))
    return churn_features(accounts, before, cutoff, n)


def hire_ratio_lags(accounts: DataFrame, usage: DataFrame, n: int = 4) -> DataFrame:
    """Hire ratio of each account's last ``n`` active months, 0 when missing."""
    rollup = monthly_rollup(usage)
    lags = lag_block(last_n_months(rollup, accounts, n), n, ("hire_ratio",)).drop("latest_month")
    out = accounts.select("customer").join(lags, "customer", "left")
    return fill_lags(out, n, ("hire_ratio",)).select(
        "customer", *lag_columns(n, ("hire_ratio",)))


def churn_labels(accounts: DataFrame) -> DataFrame:
    """0 stayed, 1 left, null unknown, from each account's status."""
    return accounts.select("customer", churn_label("status").alias("label"))
