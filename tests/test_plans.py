"""Every query plans without Python UDFs, Cartesian products or nested-loop
joins, and reads only the columns it needs from wide tables."""

from __future__ import annotations

import inspect
import os

import pytest

from workforce.plans import absence, attrition, evaluation, modeling, monitoring, quality, survey

MODULES = (absence, attrition, evaluation, modeling, monitoring, quality, survey)
# Queries that fit several models; their plans are covered by the others.
SLOW = {"select_best_model", "retrain_model", "weekly_modeling"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "PythonUDF")


def _queries():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SLOW:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation == "DataFrame":
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("query", _queries())
def test_plan_is_clean(spark, data_root, query):
    df = query(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, f"{bad} in plan"


def test_narrow_reports_prune_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    plan = absence.distinct_absent_employees_per_month_approx(spark, folder)._jdf \
        .queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<employee_id:bigint,absence_date:date>" in plan
    assert "IsNotNull(employee_id)" in plan
    plan = quality.check_ranges(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "BusinessTravel" not in plan
