"""Metrics of leaving predictions, shown for a fixed rule-based score.

The rule score stands in for a model wherever metrics must be checked
exactly; the same metric code evaluates the trained forest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.labels import leaver_label
from workforce.functions.scores import RULE_THRESHOLD, rule_score
from workforce.ml.evaluation import confusion, curve_areas, threshold_sweep
from workforce.ml.training import fold_of, split_of
from workforce.plans.inputs import SETTLED_CTE, settled

_RULE_SQL = ("(CASE WHEN OverTime = 'Yes' THEN 30 ELSE 0 END + CASE WHEN JobSatisfaction = 1 THEN 20 ELSE 0 END"
             " + CASE WHEN MonthlyIncome < 5000 THEN 20 ELSE 0 END + CASE WHEN Age < 30 THEN 15 ELSE 0 END)")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled(spark, data_dir).select(rule_score().alias("score"), leaver_label().alias("label"))


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall and majority-class rate
    of the rule (score >= 45 predicts leaving)."""
    s = _scored(spark, data_dir)
    return confusion(s, "label", F.col("score") >= RULE_THRESHOLD)


EVALUATE_ACCURACY_SQL = f"""WITH {SETTLED_CTE},
s AS (SELECT {_RULE_SQL} >= 45 AS pred, Attrition = 'Yes' AS pos FROM settled),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE pos AND pred) AS tp, count(*) FILTER (WHERE NOT pos AND pred) AS fp,
        count(*) FILTER (WHERE pos AND NOT pred) AS fn, count(*) FILTER (WHERE NOT pos AND NOT pred) AS tn FROM s)
SELECT n::BIGINT AS employees, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
  CASE WHEN n > 0 THEN (tp + tn)::DOUBLE / n END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall,
  CASE WHEN n > 0 THEN greatest(tp + fn, fp + tn)::DOUBLE / n END AS majority_rate
FROM c"""


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall areas of the rule score (trapezoids, ties as one point)."""
    return curve_areas(_scored(spark, data_dir), "score", "label")


_CUM_SQL = f"""WITH {SETTLED_CTE},
g AS (SELECT {_RULE_SQL} AS t, count(*) FILTER (WHERE Attrition = 'Yes') AS tp,
        count(*) FILTER (WHERE Attrition IS DISTINCT FROM 'Yes') AS fp FROM settled GROUP BY 1),
c AS (SELECT t, tp, fp, sum(tp) OVER (ORDER BY t DESC) AS ctp, sum(fp) OVER (ORDER BY t DESC) AS cfp,
        sum(tp) OVER () AS p, sum(fp) OVER () AS n FROM g)"""

EVALUATE_AUC_SQL = f"""{_CUM_SQL}
SELECT (max(p) + max(n))::BIGINT AS employees, max(p)::BIGINT AS positives,
  CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(fp * (ctp - tp / 2.0)) / (max(p) * max(n)) END AS roc_auc,
  CASE WHEN max(p) > 0 AND max(n) > 0 THEN sum(tp * (ctp / (ctp + cfp)
    + CASE WHEN ctp + cfp - tp - fp > 0 THEN (ctp - tp) / (ctp + cfp - tp - fp) ELSE ctp / (ctp + cfp) END) / 2.0)
    / max(p) END AS pr_auc
FROM c"""


def rule_score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and rates of the rule at every distinct score."""
    return threshold_sweep(_scored(spark, data_dir), "score", "label")


RULE_SCORE_THRESHOLD_SWEEP_SQL = f"""{_CUM_SQL}
SELECT CAST(t AS INTEGER) AS threshold, ctp::BIGINT AS tp, cfp::BIGINT AS fp, (p - ctp)::BIGINT AS fn,
  (n - cfp)::BIGINT AS tn,
  CASE WHEN p > 0 THEN ctp / p END AS tpr, CASE WHEN n > 0 THEN cfp / n END AS fpr,
  CASE WHEN ctp + cfp > 0 THEN ctp / (ctp + cfp) END AS precision
FROM c"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """'test' for settled employees with an EmployeeNumber divisible by 5."""
    return settled(spark, data_dir).select("EmployeeNumber", split_of().alias("split"))


HOLDOUT_SPLIT_SQL = f"""WITH {SETTLED_CTE}
SELECT EmployeeNumber, CASE WHEN EmployeeNumber % 5 = 0 THEN 'test' ELSE 'train' END AS split FROM settled"""


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold (EmployeeNumber modulo 3) of each training employee."""
    s = settled(spark, data_dir)
    return s.where(split_of() == "train").select("EmployeeNumber", fold_of().alias("fold"))


CV_FOLD_ASSIGNMENT_SQL = f"""WITH {SETTLED_CTE}
SELECT EmployeeNumber, CAST(EmployeeNumber % 3 AS INTEGER) AS fold FROM settled WHERE EmployeeNumber % 5 <> 0"""
