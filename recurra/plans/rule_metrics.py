"""Quality of a fixed usage rule as a churn predictor, and feature scaling.

The rule flags an account when its latest month used under a quarter of its
plan (utilisation_1 < 0.25); its score ranks accounts by 1 - utilisation_1.
These jobs are the baseline any trained model should beat, and they exercise
the metric operators on the real feature table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators import metrics as M
from recurra.operators.churn import lag_columns
from recurra.operators.splits import minmax_scale as _minmax, stratified_folds as _folds
from recurra.operators.splits import stratified_split as _split
from recurra.plans.usage_jobs import churn_features

RULE_THRESHOLD = 0.25


def rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Labelled accounts with the rule's prediction and score."""
    f = churn_features(spark, root).where(F.col("label").isNotNull())
    return f.select("customer", "label",
                    (F.col("utilisation_1") < RULE_THRESHOLD).cast("int").alias("prediction"),
                    (1 - F.col("utilisation_1")).alias("score"))


def balanced_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per-class recalls of the rule and their mean."""
    return M.balanced_accuracy(rule_predictions(spark, root))


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC and average precision of the rule's score."""
    return M.ranking_metrics(rule_predictions(spark, root))


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and per-class precision, recall and F1 of the rule."""
    return M.class_report(rule_predictions(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The four label x prediction counts of the rule, with shares."""
    return M.confusion_matrix(rule_predictions(spark, root))


def stratified_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 stratified split of the labelled accounts."""
    f = churn_features(spark, root).select("customer", "label")
    return _split(f, "customer", "label", seed).select("customer", "label", "split")


def stratified_folds(spark: SparkSession, root: str, folds: int = 20, seed: int = 42
                     ) -> DataFrame:
    """Seeded stratified fold number of every labelled account."""
    f = churn_features(spark, root).select("customer", "label")
    return _folds(f, "customer", "label", folds, seed).select("customer", "label", "fold")


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The twelve lag features scaled to [0, 1] over all accounts."""
    cols = lag_columns(4)
    f = churn_features(spark, root).select("customer", *cols)
    return _minmax(f, cols)


_RULE_SQL = """WITH f AS ({features}),
r AS (SELECT customer, label, CAST(utilisation_1 < 0.25 AS INTEGER) AS prediction,
             1 - utilisation_1 AS score FROM f WHERE label IS NOT NULL),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM r)"""


def _rule_sql(body: str) -> str:
    from recurra.plans.usage_jobs import CHURN_FEATURES_SQL
    return _RULE_SQL.format(features=CHURN_FEATURES_SQL) + "\n" + body


BALANCED_ACCURACY_SQL = _rule_sql("""
SELECT CASE WHEN tn + fp = 0 THEN NULL ELSE tn / CAST(tn + fp AS DOUBLE) END AS recall_0,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / CAST(tp + fn AS DOUBLE) END AS recall_1,
       (CASE WHEN tn + fp = 0 THEN NULL ELSE tn / CAST(tn + fp AS DOUBLE) END
        + CASE WHEN tp + fn = 0 THEN NULL ELSE tp / CAST(tp + fn AS DOUBLE) END) / 2
         AS balanced_accuracy
FROM c""")

CONFUSION_MATRIX_SQL = _rule_sql("""
SELECT CAST(l AS INTEGER) AS label, CAST(p AS INTEGER) AS prediction,
       CAST(n AS BIGINT) AS row_count, n / CAST(tp + fp + tn + fn AS DOUBLE) AS share
FROM c, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(l, p),
LATERAL (SELECT CASE WHEN l = 0 AND p = 0 THEN tn WHEN l = 0 AND p = 1 THEN fp
                     WHEN l = 1 AND p = 0 THEN fn ELSE tp END AS n)""")

CLASS_REPORT_SQL = _rule_sql("""
, k AS (
  SELECT 0 AS label, tn AS hit, fn AS fpos, fp AS miss, tp + fp + tn + fn AS total,
         tp + tn AS correct FROM c
  UNION ALL
  SELECT 1, tp, fp, fn, tp + fp + tn + fn, tp + tn FROM c
),
s AS (
  SELECT label,
    CASE WHEN hit + fpos = 0 THEN 0.0 ELSE hit / CAST(hit + fpos AS DOUBLE) END AS p,
    CASE WHEN hit + miss = 0 THEN 0.0 ELSE hit / CAST(hit + miss AS DOUBLE) END AS r,
    hit + miss AS support,
    CASE WHEN total = 0 THEN 0.0 ELSE correct / CAST(total AS DOUBLE) END AS accuracy
  FROM k
)
SELECT CAST(label AS INTEGER) AS label, p AS precision_score, r AS recall_score,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1_score,
       CAST(support AS BIGINT) AS support, accuracy
FROM s""")

RANKING_METRICS_SQL = _rule_sql("""
, g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg FROM r GROUP BY score),
cum AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp,
               sum(neg) OVER (ORDER BY score DESC) AS fp FROM g),
t AS (SELECT sum(pos) AS p, sum(neg) AS n,
             sum(pos * tp / CAST(tp + fp AS DOUBLE)) AS ap,
             sum(neg * (tp - pos / 2.0)) AS auc FROM cum)
SELECT CASE WHEN p * n = 0 THEN NULL ELSE auc / (p * n) END AS roc_auc,
       CASE WHEN p = 0 THEN NULL ELSE ap / p END AS average_precision,
       CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives
FROM t""")


def _minmax_sql() -> str:
    from recurra.plans.usage_jobs import CHURN_FEATURES_SQL
    cols = lag_columns(4)
    exprs = ", ".join(
        f"CASE WHEN max({c}) OVER () > min({c}) OVER () THEN ({c} - min({c}) OVER ()) / "
        f"CAST(max({c}) OVER () - min({c}) OVER () AS DOUBLE) ELSE 0.0 END AS {c}"
        for c in cols)
    return f"WITH f AS ({CHURN_FEATURES_SQL}) SELECT customer, {exprs} FROM f"


MINMAX_SCALE_SQL = _minmax_sql()
