"""Curve metrics and distributed ordering against brute force and MLlib."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from workforce.ml.evaluation import confusion, curve_areas, threshold_sweep
from workforce.operators.ranking import equal_groups, ordered_positions, running_totals


def _brute_areas(rows):
    p = sum(1 for _, y in rows if y == 1.0)
    n = len(rows) - p
    pts = sorted({s for s, _ in rows}, reverse=True)
    roc, pr, ctp, cfp = 0.0, 0.0, 0, 0
    prev_prec = None
    for t in pts:
        tp = sum(1 for s, y in rows if s == t and y == 1.0)
        fp = sum(1 for s, y in rows if s == t and y != 1.0)
        roc += (fp / n) * ((ctp + ctp + tp) / (2 * p))
        new_prec = (ctp + tp) / (ctp + tp + cfp + fp)
        if prev_prec is None:
            prev_prec = new_prec
        pr += (tp / p) * (new_prec + prev_prec) / 2
        prev_prec = new_prec
        ctp += tp
        cfp += fp
    return roc, pr


def _scored(spark, rows):
    return spark.createDataFrame(rows, "score double, label double")


@pytest.mark.parametrize("seed", [1, 2])
def test_areas_match_brute_force_and_mllib(spark, seed):
    rnd = random.Random(seed)
    # Made-up scores with many ties.
    rows = [(float(rnd.randint(0, 30)), float(rnd.random() < 0.3)) for _ in range(400)]
    got = curve_areas(_scored(spark, rows), "score", "label").first()
    roc, pr = _brute_areas(rows)
    assert got.roc_auc == pytest.approx(roc, abs=1e-12)
    assert got.pr_auc == pytest.approx(pr, abs=1e-12)
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0)
    df = _scored(spark, rows)
    assert got.roc_auc == pytest.approx(ev.setMetricName("areaUnderROC").evaluate(df), abs=1e-9)
    assert got.pr_auc == pytest.approx(ev.setMetricName("areaUnderPR").evaluate(df), abs=1e-9)


def test_areas_are_null_with_one_class(spark):
    got = curve_areas(_scored(spark, [(0.1, 0.0), (0.9, 0.0)]), "score", "label").first()
    assert got.employees == 2 and got.positives == 0
    assert got.roc_auc is None and got.pr_auc is None


def test_sweep_counts_add_up(spark):
    rows = [(float(s), float(s % 3 == 0)) for s in range(50)]
    sweep = threshold_sweep(_scored(spark, rows), "score", "label").orderBy("threshold").collect()
    assert len(sweep) == 50
    for r in sweep:
        assert r.tp + r.fp + r.fn + r.tn == 50
        assert r.tp == sum(1 for s, y in rows if s >= r.threshold and y == 1.0)
    tprs = [r.tpr for r in sweep]
    assert tprs == sorted(tprs, reverse=True)


def test_confusion(spark):
    df = spark.createDataFrame([(1.0, True), (1.0, False), (0.0, True), (0.0, False), (0.0, False)],
                               "label double, pred boolean")
    r = confusion(df, "label", F.col("pred")).first()
    assert (r.tp, r.fp, r.fn, r.tn) == (1, 1, 1, 2)
    assert r.accuracy == pytest.approx(0.6) and r.majority_rate == pytest.approx(0.6)


def test_positions_and_running_totals_match_a_sort(spark):
    rnd = random.Random(5)
    rows = [(i, float(rnd.randint(0, 40))) for i in range(1000)]
    df = spark.createDataFrame(rows, "k long, v double")
    placed = ordered_positions(df, "v", ["k"], ranges=16)
    got = {r.k: (r.position, r.total) for r in placed.collect()}
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert all(got[k] == (i + 1, 1000) for i, (k, _) in enumerate(expected))
    totals = running_totals(df.withColumn("one", F.lit(1)), "v", ["one"], descending=True, ranges=8)
    for r in totals.collect():
        assert r.cum_one == sum(1 for _, v in rows if v >= r.v) and r.all_one == 1000


def test_equal_groups_sizes(spark):
    for total in (1, 9, 10, 23, 101):
        df = spark.range(1, total + 1).select(
            equal_groups(F.col("id"), F.lit(total), 10).alias("g"))
        sizes = [r[1] for r in df.groupBy("g").count().orderBy("g").collect()]
        assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
        assert sum(sizes) == total


def test_cut_counts_match_confusion(spark):
    rnd = random.Random(9)
    # Made-up scores in [0, 1] with ties at the cut.
    rows = [(rnd.choice([0.2, 0.5, 0.5, 0.7, rnd.random()]), float(rnd.random() < 0.4)) for _ in range(300)]
    df = _scored(spark, rows)
    got = curve_areas(df, "score", "label", cut=0.5).first()
    want = confusion(df, "label", F.col("score") > 0.5).first()
    assert (got.tp, got.fp, got.fn, got.tn) == (want.tp, want.fp, want.fn, want.tn)
    assert got.accuracy == pytest.approx(want.accuracy) and got.majority_rate == pytest.approx(want.majority_rate)


def test_positions_with_a_heavy_tie_match_a_sort(spark):
    rnd = random.Random(11)
    # A third of the rows share one made-up score; the rest are spread out.
    rows = [(i, 0.5 if i % 3 == 0 else round(rnd.random(), 3)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v double")
    for descending in (False, True):
        placed = ordered_positions(df, "v", ["k"], descending=descending, ranges=8, tie_splits=4)
        got = {r.k: r.position for r in placed.collect()}
        expected = sorted(rows, key=lambda r: ((-r[1] if descending else r[1]), r[0]))
        assert [got[k] for k, _ in expected] == list(range(1, 3001))


def test_ordering_with_nulls_nan_and_empty_input(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan")), (3, 0.5), (4, 0.5), (5, -1.0)],
                               "k long, v double")
    placed = {r.k: r.position for r in ordered_positions(df, "v", ["k"], ranges=4).collect()}
    assert sorted(placed.values()) == [1, 2, 3, 4, 5]
    assert placed[5] < placed[3] < placed[4]
    empty = spark.createDataFrame([], "k long, v double")
    assert ordered_positions(empty, "v", ["k"]).count() == 0
    assert curve_areas(spark.createDataFrame([], "score double, label double"), "score", "label") \
        .first().employees == 0
