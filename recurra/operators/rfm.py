"""RFM segmentation: recency, frequency and monetary scores, levels and summaries.

Recency is measured from an account's end date (an open account has
recency 0), frequency is its number of distinct usage months after keeping
the last line per month, and the monetary value is its MRR.  Each is turned
into a 1..4 score by four equal-width bins over tie-averaged percentile
ranks, taken over every account before non-renewing accounts are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.numeric import round_half_even
from recurra.functions.status import clean_status, churn_label
from recurra.operators.ranking import percentile_ranks as _percentile_ranks
from recurra.operators.ranking import rank_bins_many
from recurra.operators.usage import dedup_keep_last
from recurra.session import cut_lineage

# RFM levels by total score, highest first: (minimum score, label).  The top
# label is spelled as existing RFM reports spell it, so exports stay comparable.
RFM_LEVELS = (
    (9, "Can't Loose Them"),
    (8, "Champions"),
    (7, "Loyal"),
    (6, "Potential"),
    (5, "Promising"),
    (4, "Needs Attention"),
)
LOWEST_LEVEL = "Require Activation"

RFM_COLUMNS = ("customer", "status", "recency", "frequency", "mrr", "r", "f", "m",
               "rfm_segment", "rfm_score", "rfm_level")


def recency_days(as_of: str, clamp_end_date: bool = False) -> F.Column:
    """Days from the end date (as-of when open) to the as-of date.  Future end
    dates give negative recency unless ``clamp_end_date`` caps them."""
    as_of_date = F.to_date(F.lit(as_of))
    end = F.coalesce(F.col("end_date"), as_of_date)
    if clamp_end_date:
        end = F.least(end, as_of_date)
    return F.datediff(as_of_date, end)


def customer_metrics(accounts: DataFrame, usage: DataFrame, as_of: str,
                     by: tuple[str, ...] = (), clamp_end_date: bool = False,
                     deduplicated: bool = False) -> DataFrame:
    """Per account: recency, frequency (distinct months), total assessments
    over the last line of each month, and MRR.

    Usage is aggregated per account before the join, so the join sees one
    row per account on each side.  ``deduplicated`` says the usage already
    holds one line per (by, customer, month).
    """
    keys = [*by, "customer"]
    needed = usage.select(*keys, "month", "assessments",
                          *([] if deduplicated else ["row_seq"]))
    lines = needed if deduplicated else dedup_keep_last(needed, by)
    per_account = lines.groupBy(*keys).agg(
        F.count("month").alias("frequency"),
        F.coalesce(F.sum("assessments"), F.lit(0)).cast("long").alias("total_assessments"))
    return (accounts.select(*keys, "status", "end_date", "mrr")
            .join(per_account, keys, "left")
            .select(*keys, "status",
                    recency_days(as_of, clamp_end_date).alias("recency"),
                    "frequency", "total_assessments", "mrr"))


def percentile_ranks(metrics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Tie-averaged percentile rank of recency, frequency and MRR."""
    return _percentile_ranks(metrics, {"recency": "recency_pct",
                                       "frequency": "frequency_pct", "mrr": "mrr_pct"}, by)


def rfm_scores(metrics: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add r, f and m (1..4) over all rows of ``metrics``; recent accounts
    score a high r, frequent and high-paying accounts a high f and m."""
    return rank_bins_many(metrics, {"recency": ("r", True), "frequency": ("f", False),
                                    "mrr": ("m", False)}, by=by)


def rfm_level(score: F.Column) -> F.Column:
    """Level label for a total RFM score."""
    expr = None
    for threshold, label in RFM_LEVELS:
        expr = (F.when(score >= threshold, F.lit(label)) if expr is None
                else expr.when(score >= threshold, F.lit(label)))
    return expr.otherwise(F.lit(LOWEST_LEVEL))


def label_rfm(scored: DataFrame) -> DataFrame:
    """Add the segment code, total score and level to scored rows."""
    digits = [F.col(c).cast("string") for c in ("r", "f", "m")]
    score = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("r", "f", "m")), F.lit(0))
    return scored.withColumns({
        "rfm_segment": F.concat(*digits),
        "rfm_score": score.cast("int"),
    }).withColumn("rfm_level", rfm_level(F.col("rfm_score")))


def rfm_table(accounts: DataFrame, usage: DataFrame, as_of: str,
              by: tuple[str, ...] = (), clamp_end_date: bool = False,
              keep_non_renewing: bool = False, deduplicated: bool = False) -> DataFrame:
    """The RFM table: score every account, then (unless ``keep_non_renewing``)
    drop non-renewing accounts, and label the rest.  Scoring happens before
    the removal, so removed accounts still shape everyone's ranks."""
    metrics = customer_metrics(accounts, usage, as_of, by, clamp_end_date, deduplicated)
    # One row per account, read by every rank histogram: materialise it once
    # so the usage table is aggregated in a single pass.
    metrics = cut_lineage(metrics)
    scored = label_rfm(rfm_scores(metrics, by)).withColumn("status", clean_status("status"))
    if not keep_non_renewing:
        scored = scored.where(~F.col("status").eqNullSafe("non_renewing"))
    return scored.select(*by, *RFM_COLUMNS)


def rfm_level_summary(rfm: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per level: mean recency, frequency and MRR (1 decimal, halves to even)
    and the number of accounts that have an MRR."""
    return rfm.groupBy(*by, "rfm_level").agg(
        round_half_even(F.avg("recency")).alias("recency_mean"),
        round_half_even(F.avg("frequency")).alias("frequency_mean"),
        round_half_even(F.avg("mrr")).alias("monetary_mean"),
        F.count("mrr").alias("accounts"))


def rfm_hierarchy(rfm: DataFrame) -> DataFrame:
    """Status > level > account tree: per node the total score (size) and the
    score-weighted mean score (colour).  No grand-total node."""
    score = F.col("rfm_score").cast("long")
    tree = rfm.rollup("status", "rfm_level", "customer").agg(
        F.grouping_id().alias("_gid"),
        F.sum(score).alias("size"),
        F.sum(score * score).alias("_sq"))
    depth = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1))
    return (tree.where(F.col("_gid") != 7)
            .select(depth.cast("int").alias("depth"), "status", "rfm_level", "customer",
                    F.col("size").cast("long").alias("size"),
                    F.try_divide(F.col("_sq").cast("double"), F.col("size")).alias("colour")))


def rfm_segment_codes(rfm: DataFrame) -> DataFrame:
    """Distinct segment codes with the number of accounts holding each."""
    return (rfm.where(F.col("rfm_segment").isNotNull())
            .groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("accounts")))


def rfm_level_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Accounts moving from each level to each other level between two runs."""
    return (before.select("customer", F.col("rfm_level").alias("from_level"))
            .join(after.select("customer", F.col("rfm_level").alias("to_level")), "customer")
            .groupBy("from_level", "to_level").agg(F.count(F.lit(1)).alias("accounts")))


def churn_rate_by_level(rfm_all: DataFrame) -> DataFrame:
    """Share of labelled accounts that left, per RFM level.  ``rfm_all`` must
    keep non-renewing accounts; the label comes from each row's status."""
    label = churn_label("status")
    return (rfm_all.groupBy("rfm_level").agg(
                F.count(F.lit(1)).alias("accounts"),
                F.count(label).alias("labelled"),
                F.count(F.when(label == 1, 1)).alias("churned"))
            .withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                   F.col("labelled"))))
