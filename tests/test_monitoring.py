"""Scoring-input drift between two populations of records."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from workforce.plans.monitoring import input_drift


def test_drift_flags_a_shifted_field_only(spark, data_root):
    hr = spark.read.parquet(os.path.join(data_root, "sf0.01", "hr_employees.parquet"))
    same = {r.field: r for r in input_drift(hr, hr).collect()}
    assert len(same) == 21 and all(r.psi == 0.0 and r.drift == "none" for r in same.values())
    # A made-up shift: everyone in the current population works overtime.
    shifted = hr.withColumn("OverTime", F.lit("Yes"))
    drift = {r.field: r for r in input_drift(hr, shifted).collect()}
    assert drift["OverTime"].drift == "major"
    assert all(r.psi == 0.0 for f, r in drift.items() if f != "OverTime")
