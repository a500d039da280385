"""Absence spells on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from workforce.plans.absence import absence_spells


def test_spells_join_consecutive_days_and_ignore_repeats(spark):
    day = dt.date(2024, 1, 1)
    # Made-up absences: days 1-3, 5 and 8-9 for employee 1 (day 2 twice), day 1 for employee 2.
    rows = [(1, day + dt.timedelta(days=d)) for d in (0, 1, 1, 2, 4, 7, 8)] + [(2, day)]
    df = spark.createDataFrame(rows, "employee_id bigint, absence_date date")
    spells = absence_spells(df)
    one = sorted((r.spell_start.day, r.spell_end.day, r.days)
                 for r in spells.where(F.col("employee_id") == 1).collect())
    assert one == [(1, 3, 3), (5, 5, 1), (8, 9, 2)]
    per = spells.groupBy("employee_id").agg(F.count(F.lit(1)).alias("s"), F.sum("days").alias("d"))
    factors = {r.employee_id: r.s * r.s * r.d for r in per.collect()}
    assert factors == {1: 54, 2: 1}
