"""Metrics of a leaving score or prediction, as DataFrames.

Curve metrics need scores in order. Rows are first grouped by distinct score
(tied scores form one point), then running totals of positives and negatives
are computed range by range (see ``running_totals``), so no step funnels all
scores through one task. From the counts at each threshold:

* ROC area by trapezoids: sum over thresholds of fp_k * (cumTP_k - tp_k / 2) / (P * N);
* precision-recall area by trapezoids over recall, the curve starting at
  recall 0 with the precision of the highest threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.functions.numeric import safe_ratio
from workforce.operators.ranking import DEFAULT_RANGES, running_totals


def _positive(label: str) -> Column:
    return F.coalesce(F.col(label) == F.lit(1.0), F.lit(False))


def confusion(scored: DataFrame, label: str, predicted: Column) -> DataFrame:
    """One row: employees, tp, fp, fn, tn, accuracy, precision, recall and
    majority_rate. ``predicted`` is a boolean column (True = leaving)."""
    pos = _positive(label)
    pred = F.coalesce(predicted, F.lit(False))
    counts = scored.agg(
        F.count(F.lit(1)).alias("employees"),
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count_if(~pos & ~pred).alias("tn"),
    )
    n = F.col("employees")
    return counts.select(
        n.cast("bigint").alias("employees"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        safe_ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        safe_ratio(F.greatest(F.col("tp") + F.col("fn"), F.col("fp") + F.col("tn")), n).alias("majority_rate"),
    )


def threshold_counts(scored: DataFrame, score: str, label: str,
                     ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Per distinct score t: ``tp``/``fp`` at t, ``cum_tp``/``cum_fp`` over
    scores >= t, and ``all_tp``/``all_fp`` (P and N)."""
    pos = _positive(label)
    per_score = (scored.where(F.col(score).isNotNull())
                 .groupBy(F.col(score).alias("threshold"))
                 .agg(F.count_if(pos).cast("long").alias("tp"),
                      F.count_if(~pos).cast("long").alias("fp")))
    return running_totals(per_score, "threshold", ["tp", "fp"], descending=True, ranges=ranges)


def threshold_sweep(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Confusion counts and rates when scores >= t are predicted positive."""
    t = threshold_counts(scored, score, label)
    tp, fp = F.col("cum_tp"), F.col("cum_fp")
    fn, tn = F.col("all_tp") - tp, F.col("all_fp") - fp
    return t.select(
        F.col("threshold"),
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
        safe_ratio(tp, tp + fn).alias("tpr"),
        safe_ratio(fp, fp + tn).alias("fpr"),
        safe_ratio(tp, tp + fp).alias("precision"),
    )


def curve_areas(scored: DataFrame, score: str, label: str, cut: float | None = None) -> DataFrame:
    """One row: employees, positives, roc_auc, pr_auc (areas NULL when either
    class is empty). With ``cut``, also the confusion counts and accuracy of
    predicting leaving when the score exceeds ``cut``, read off the same
    per-threshold counts, plus the majority-class rate."""
    t = threshold_counts(scored, score, label)
    tp, fp = F.col("tp"), F.col("fp")
    ctp, cfp = F.col("cum_tp"), F.col("cum_fp")
    precision = ctp / (ctp + cfp)
    prev_n = ctp + cfp - tp - fp
    prev_precision = F.when(prev_n > 0, (ctp - tp) / prev_n).otherwise(precision)
    aggs = [
        F.sum(fp * (ctp - tp / 2.0)).alias("__roc"),
        F.sum(tp * (precision + prev_precision) / 2.0).alias("__pr"),
        F.max("all_tp").alias("__p"),
        F.max("all_fp").alias("__n"),
    ]
    if cut is not None:
        above = F.col("threshold") > F.lit(cut)
        aggs += [F.coalesce(F.sum(F.when(above, tp)), F.lit(0)).alias("__tp"),
                 F.coalesce(F.sum(F.when(above, fp)), F.lit(0)).alias("__fp")]
    parts = t.agg(*aggs)
    p = F.coalesce(F.col("__p"), F.lit(0))
    n = F.coalesce(F.col("__n"), F.lit(0))
    both = (p > 0) & (n > 0)
    out = [
        (p + n).cast("bigint").alias("employees"),
        p.cast("bigint").alias("positives"),
        F.when(both, F.col("__roc") / (p.cast("double") * n)).alias("roc_auc"),
        F.when(both, F.col("__pr") / p).alias("pr_auc"),
    ]
    if cut is not None:
        tp_cut, fp_cut = F.col("__tp"), F.col("__fp")
        out += [
            tp_cut.cast("bigint").alias("tp"), fp_cut.cast("bigint").alias("fp"),
            (p - tp_cut).cast("bigint").alias("fn"), (n - fp_cut).cast("bigint").alias("tn"),
            safe_ratio(tp_cut + n - fp_cut, p + n).alias("accuracy"),
            safe_ratio(F.greatest(p, n), p + n).alias("majority_rate"),
        ]
    return parts.select(*out)
