"""Early warning, explanations, length of stay, patterns and as-of joins."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from workforce.ml.evaluation import curve_areas
from workforce.ml.explanations import Nodes, field_changes
from workforce.ml.survival import stay_years
from workforce.operators import patterns, presence
from workforce.operators.asof import latest_before
from workforce.plans import modeling, outlook

DAY = datetime(2024, 3, 5, 12)


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def test_as_of_join_equals_plain_search(spark):
    numbers = np.random.default_rng(4)
    history = [(int(k), DAY + timedelta(hours=int(h)), int(v)) for k, h, v in numbers.integers(0, [3, 200, 9], (600, 3))]
    history += [(None, DAY, 1), (1, None, 2)]
    rows = [(i, int(k), DAY + timedelta(hours=int(h))) for i, (k, h) in enumerate(numbers.integers(0, [5, 220], (80, 2)))]
    rows += [(0, *rows[0][1:]), (90, None, DAY), (91, 1, None)]
    found = latest_before(spark.createDataFrame(rows, "id int, who int, asked timestamp"),
                          spark.createDataFrame(history, "who int, recorded timestamp, value int"),
                          key="who", at="asked", history_key="who", history_at="recorded", values=["value"])
    assert found.columns == ["id", "who", "asked", "recorded", "value"]

    def latest(who, asked):
        known = [(h, v) for k, h, v in history if asked and k == who and k is not None and h and h < asked]
        return max(known, default=(None, None))

    assert Counter(map(tuple, found.collect())) == Counter((*row, *latest(*row[1:])) for row in rows)


def test_as_of_join_reads_and_shuffles_the_history_once(spark, scratch):
    spark.createDataFrame([(1, DAY, 3), (1, DAY, 4), (2, DAY, 5)], "who int, recorded timestamp, value int").write.parquet(scratch + "/history")
    history = spark.read.parquet(scratch + "/history")
    rows = spark.createDataFrame([(7, 1, DAY + timedelta(days=2)), (8, 1, DAY), (9, 3, DAY)], "id int, who int, asked timestamp")
    names = dict(key="who", at="asked", history_key="who", history_at="recorded", values=["value"])
    found = latest_before(rows, history, **names)
    assert {x.id: x.value for x in found.collect()} == {7: 4, 8: None, 9: None}
    ran = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert ran.count("FileScan parquet") == 1 and "ReusedExchange" in ran
    none = latest_before(rows, history.limit(0), **names).collect()
    assert sorted(x.id for x in none) == [7, 8, 9] and all(x.recorded is None for x in none)


def test_warning_knows_nothing_that_was_recorded_later(spark):
    day = date(2024, 3, 5)
    people = spark.createDataFrame([(1, date(2020, 1, 1), None), (2, date(2024, 3, 5), date(2024, 3, 6)),
                                    (3, date(2024, 3, 6), None), (4, date(2020, 1, 1), day)],
                                   "EmployeeNumber long, hired_on date, left_on date")
    known = [(1, day, 3.0, datetime(2024, 3, 5, 23, 59)), (1, day - timedelta(days=364), 2.0, DAY)]
    later = [(1, day, 8.0, datetime(2024, 3, 6)), (2, day, 8.0, datetime(2024, 3, 9)), (1, day - timedelta(days=365), 8.0, DAY),
             (1, day + timedelta(days=1), 8.0, DAY)]
    for rows in (known, known + later):
        absences = spark.createDataFrame(rows, "employee_id long, absence_date date, absence_hours double, recorded_at timestamp")
        found = outlook.known_on(people, absences, day).select("EmployeeNumber", "absences", "absence_hours")
        assert sorted(map(tuple, found.collect())) == [(1, 2, 5.0), (2, 0, 0.0)]


def test_early_warning_ranks_those_who_leave_higher(spark, data_root):
    found = outlook.leaving_early_warning(spark, os.path.join(data_root, "sf0.1")).withColumn("label", F.col("left_after").cast("double"))
    assert found.select("EmployeeNumber").distinct().count() == found.where("risk BETWEEN 0 AND 1").count() > 20_000
    assert curve_areas(found, "risk", "label").first().roc_auc >= 0.7


def test_changes_along_the_paths_of_a_small_tree():
    # Slot 0 splits at 5, its left side then slot 1 at 2; a second tree is one leaf.
    nodes = Nodes(roots=np.array([0, 5]), left=np.array([1, 3, 2, 3, 4, 5]), right=np.array([2, 4, 2, 3, 4, 5]),
                  slot=np.array([0, 1, 0, 0, 0, 0]), threshold=np.array([5.0, 2.0, 0, 0, 0, 0]),
                  share=np.array([0.4, 0.3, 0.8, 0.1, 0.6, 0.2]))
    found = field_changes(nodes, np.array([[5.0, 2.0], [5.0, 3.0], [6.0, 0.0]]), np.array([1, 0]), 3)
    assert found == pytest.approx(np.array([[-0.2, -0.1, 0], [0.3, -0.1, 0], [0, 0.4, 0]]) / 2)


def test_explanations_add_up_to_the_risk(spark, small):
    rows = outlook.risk_explanations(spark, small).toPandas()
    risks = modeling.risk_scores(spark, small).toPandas().set_index("EmployeeNumber").risk
    people = rows.groupby("EmployeeNumber")
    assert len(rows) == 21 * people.ngroups > 0
    total = people.contribution.sum() + people.base_rate.first()
    assert np.allclose(total, people.risk.first()) and np.allclose(total, risks.loc[total.index])
    ordered = rows.sort_values(["EmployeeNumber", "contribution", "field"], ascending=[True, False, True])
    assert (ordered["rank"] == ordered.groupby("EmployeeNumber").cumcount() + 1).all()


def test_years_of_a_stay(spark):
    people = spark.createDataFrame([(1, 800, 2000, True), (2, 800, 800, False), (3, 800, 900, True), (4, 364, 364, False),
                                    (5, 9000, 9000, False), (6, 365, 800, True)],
                                   "EmployeeNumber long, stay int, observed int, left boolean")
    found = {}
    for x in stay_years(people).orderBy("EmployeeNumber", F.col("stay_year").cast("int")).collect():
        found.setdefault(x.EmployeeNumber, []).append(x.label)
    assert found == {1: [0, 0, 1], 2: [0, 0], 3: [0, 0], 5: [0] * 10, 6: [0, 1]}


def test_stays_are_ranked_and_never_grow_with_the_years(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = outlook.time_to_leave(spark, folder).toPandas().pivot(index="EmployeeNumber", columns="year", values="survival")
    assert (np.diff(found[[1, 2, 5, 10]].to_numpy(), axis=1) <= 0).all() and found.stack().between(0, 1).all()
    dates = outlook._employment(spark, folder).toPandas().set_index("EmployeeNumber").loc[found.index]
    left = dates.left_on.notna().to_numpy() & (dates.left_on.fillna(date(2100, 1, 1)) <= date(2024, 12, 31)).to_numpy()
    stay = np.array([((x if gone else date(2024, 12, 31)) - y).days for x, y, gone in zip(dates.left_on, dates.hired_on, left)])
    pairs = [(a, b) for a in np.flatnonzero(left) for b in np.flatnonzero(stay > stay[a])]
    five = found[5].to_numpy()
    assert np.mean([five[a] < five[b] for a, b in pairs]) > 0.6
    # Taking those who stay for leavers would have most of them gone in ten years.
    assert found[10].mean() > 0.5 > np.mean(stay >= 3650)


def test_a_task_hands_on_one_count_for_each_pattern():
    flags = np.random.default_rng(3).random((1_000, 4)) < 0.5
    batches = [pa.RecordBatch.from_arrays([pa.array(x.tolist())], names=["flags"]) for x in np.array_split(flags, 7)]
    sets = np.array([(1, 2), (1, 3), (2, 3)])
    counted, = patterns._counter(sets)(patterns._bitmaps(batches))
    assert counted.column("employees").to_pylist() == [flags[:, x].all(axis=1).sum() for x in sets]
    assert counted.column("leavers").to_pylist() == [flags[:, [0, *x]].all(axis=1).sum() for x in sets]


def test_patterns_equal_exhaustive_counts(spark):
    numbers = np.random.default_rng(6)
    rows = [(("Yes", "No")[int(x[0] > 0)], *(f"v{v}" if v else None for v in x[1:3]), int(x[3])) for x in numbers.integers(0, [4, 3, 4, 3], (300, 4))]
    people = spark.createDataFrame(rows, "Attrition string, b string, a string, c int")
    found = {tuple(x.pattern): tuple(x)[1:] for x in patterns.leaving_patterns(people, ["b", "a", "c"], percent=8).collect()}
    leavers = sum(x[0] == "Yes" for x in rows)
    counts = [Counter(), Counter()]
    for left, *values in rows:
        parts = [f"{name}={value}" for name, value in zip("bac", values) if value is not None]
        for pattern in (x for size in (2, 3) for x in combinations(parts, size)):
            counts[0][pattern] += left == "Yes"
            counts[1][pattern] += 1
    wanted = {x: n for x, n in counts[0].items() if 100 * n >= 8 * leavers}
    assert wanted and found.keys() == wanted.keys()
    for pattern, n in wanted.items():
        rate = n / counts[1][pattern]
        assert found[pattern] == pytest.approx((n, counts[1][pattern], rate, rate / (leavers / 300)))
    assert patterns.leaving_patterns(people.where("Attrition = 'No'"), ["b", "a"]).collect() == []


def test_summaries_answer_for_periods(spark):
    days = {0: range(1000), 1: range(500, 1500), 5: range(3), 40: range(2000)}
    rows = spark.createDataFrame([(x, date(2024, 1, 1) + timedelta(days=d)) for d, people in days.items() for x in people]
                                 + [(None, date(2024, 1, 9))], "employee_id long, absence_date date")
    stored = presence.daily_summaries(rows)
    for summaries in (stored, presence.merged(stored.unionByName(stored))):
        found = {(x.absence_date - date(2024, 1, 1)).days: x for x in presence.absent_within(summaries, (1, 7, 30, 365)).collect()}
        assert found.keys() == days.keys()
        for day, x in found.items():
            for period in (1, 7, 30, 365):
                exact = len({p for d, people in days.items() if day - period < d <= day for p in people})
                assert x[f"last_{period}"] == pytest.approx(exact, rel=0.05, abs=1)
    assert presence.absent_within(presence.daily_summaries(rows.limit(0)), (7,)).collect() == []
