"""Streams equal batch results, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from workforce.schema import ABSENCE_SCHEMA
from workforce.streaming import absences as streams
from workforce.streaming.runner import file_stream, finish
from workforce.streaming.scoring import read_scored


def _deliver(spark, rows, folder, name):
    spark.createDataFrame(rows, ABSENCE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _rows(spark, when):
    import datetime as dt
    base = dt.datetime(2024, 1, 10, 9, 0)
    out = []
    for emp, hours, late in when:
        day = dt.date(2024, 1, 5)
        rec = base + dt.timedelta(days=10 if late else 0, seconds=emp or 0)
        out.append((emp, 30, 2, 5, 1, 1.0, day, hours, rec))
    return out


def test_incremental_stage_survives_restart(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    _deliver(spark, _rows(spark, [(1, 2.0, False), (1, 2.0, False)]), src, "d1")
    run = f"{scratch}/run"

    def go():
        finish(streams.stage_incrementally(file_stream(spark, src + "/*", ABSENCE_SCHEMA),
                                           f"{run}/staged", f"{run}/ck"))
    go()
    go()
    assert spark.read.parquet(f"{run}/staged").count() == 2
    _deliver(spark, _rows(spark, [(2, float("nan"), False)]), src, "d2")
    go()
    assert spark.read.parquet(f"{run}/staged").count() == 3


def test_dedupe_equals_batch_distinct_in_any_order(spark, scratch):
    rows = _rows(spark, [(1, 2.0, False), (1, 2.0, False), (None, float("nan"), False),
                         (None, float("nan"), False), (3, 0.0, True)])
    src = f"{scratch}/in"
    os.makedirs(src)
    _deliver(spark, list(reversed(rows))[:3], src, "a")
    run = f"{scratch}/run"
    finish(streams.dedupe_to(file_stream(spark, src + "/*", ABSENCE_SCHEMA), f"{run}/o", f"{run}/ck"))
    _deliver(spark, rows, src, "b")
    finish(streams.dedupe_to(file_stream(spark, src + "/*", ABSENCE_SCHEMA), f"{run}/o", f"{run}/ck"))
    got = streams.read_distinct(spark, f"{run}/o", ABSENCE_SCHEMA)
    assert got.count() == spark.createDataFrame(rows, ABSENCE_SCHEMA).dropDuplicates().count() == 3


def test_dedupe_finds_copies_written_by_earlier_triggers(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    (first, _, late) = _rows(spark, [(1, 2.0, False), (2, 2.0, False), (3, 1.0, True)])
    untimed = (*first[:-1], None)
    last_moment = (*first[:-1], first[-1].replace(month=1, day=31, hour=23, minute=59, second=59, microsecond=999_999))
    for name, rows in (("a", [first, untimed, last_moment]), ("b", [last_moment, untimed, late]), ("c", [first, late])):
        _deliver(spark, rows, src, name)
        finish(streams.dedupe_to(file_stream(spark, src + "/*", ABSENCE_SCHEMA), f"{scratch}/o", f"{scratch}/ck"))
    assert streams.read_distinct(spark, f"{scratch}/o", ABSENCE_SCHEMA).count() == 4


def test_nothing_scored_yet_is_an_empty_table(spark, scratch):
    assert read_scored(spark, f"{scratch}/none").collect() == []


def test_daily_hours_sets_late_rows_aside(spark, scratch):
    rows = _rows(spark, [(1, 2.0, False), (1, 3.0, False), (2, float("nan"), False), (3, 5.0, True)])
    src = f"{scratch}/in"
    os.makedirs(src)
    _deliver(spark, rows, src, "a")
    run = f"{scratch}/run"
    for _ in range(2):
        finish(*streams.daily_hours(file_stream(spark, src + "/*", ABSENCE_SCHEMA), run))
    r = streams.read_daily_hours(spark, run).first()
    assert (r.records, r.hours, r.employees, r.late_records) == (3, 5.0, 2, 1)
    assert spark.read.parquet(f"{run}/late").where(F.col("employee_id") == 3).count() == 1


def test_department_stream_with_a_heavy_employee(spark, scratch):
    rows = _rows(spark, [(1, 2.0, False), (1, 3.0, False), (2, float("nan"), False), (3, 5.0, True),
                         (None, 1.0, False), (9, 4.0, False)] + [(1, float(h), False) for h in range(40)])
    src = f"{scratch}/in"
    os.makedirs(src)
    _deliver(spark, rows, src, "a")
    # Made-up HR pairs: employee 1 in two departments, 9 has none.
    pairs = spark.createDataFrame([(1, "Sales"), (1, "R&D"), (2, "Sales"), (3, None)],
                                  "EmployeeNumber bigint, Department string")
    run = f"{scratch}/run"
    finish(*streams.department_hours(file_stream(spark, src + "/*", ABSENCE_SCHEMA), run))
    found = {x.Department: tuple(x)[1:] for x in streams.read_department_hours(spark, run, pairs).collect()}
    assert found == {"Sales": (43, 785.0, 2), "R&D": (42, 785.0, 1), None: (3, 10.0, 2)}


def test_daily_people_state_bound_keeps_result_for_ordered_arrivals(spark, data_root, scratch):
    import sql_check
    from pyspark.sql import Window

    from workforce.plans.streams import ABSENCE_DAILY_HOURS_STREAM_SQL

    folder = os.path.join(data_root, "sf0.01")
    table = spark.read.parquet(os.path.join(folder, "absences.parquet"))
    # Deliver the table as four files, in the order its records were entered.
    parts = table.withColumn("__part", F.ntile(4).over(Window.orderBy("recorded_at")))
    for part in range(1, 5):
        parts.where(F.col("__part") == part).drop("__part").coalesce(1) \
            .write.parquet(f"{scratch}/in/part{part}")
    stream = file_stream(spark, f"{scratch}/in/part*", ABSENCE_SCHEMA, max_files_per_trigger=1)
    finish(*streams.daily_hours(stream, f"{scratch}/run", people_within="8 days"))
    got = streams.read_daily_hours(spark, f"{scratch}/run")
    ok, msg = sql_check.same_rows(got, ABSENCE_DAILY_HOURS_STREAM_SQL, folder)
    assert ok, msg


def test_dedupe_of_deliveries_out_of_order(spark, data_root, scratch):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "absences.parquet"))
    for part in range(3):
        (table.where(F.pmod(F.xxhash64("employee_id", "absence_hours"), F.lit(3)) == part)
         .unionByName(table.limit(200)).coalesce(1).write.parquet(f"{scratch}/in/part{2 - part}"))
    stream = file_stream(spark, f"{scratch}/in/part*", ABSENCE_SCHEMA, max_files_per_trigger=1)
    finish(streams.dedupe_to(stream, f"{scratch}/out", f"{scratch}/ck"))
    got, want = streams.read_distinct(spark, f"{scratch}/out", ABSENCE_SCHEMA), table.dropDuplicates()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch):
    from workforce.plans import streams as plans

    for name in ("absences", "hr_employees", "survey_responses"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{scratch}/data/{name}.parquet")
    for query in (plans.ingest_absences_incremental, plans.absence_dedup_stream, plans.absence_daily_hours_stream,
                  plans.absence_department_stream, plans.survey_stream_team_share):
        one, parts = (query(spark, x).drop("hours", "mean_rating") for x in (f"{data_root}/sf0.001", f"{scratch}/data"))
        assert one.count() > 0
        assert one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty(), query.__name__
