"""Cleaning, joining and quality operators on hand-sized rows."""

from __future__ import annotations

import math

import pytest

from workforce.operators import (
    clean_rows,
    conflicting_rows,
    drop_incomplete,
    quarantine_incomplete,
    settled_employees,
)

HR = [
    (1, 30, 2, "Sales", "Yes"),
    (1, 30, 2, "Sales", "Yes"),
    (2, 45, 3, "Sales", "No"),
    (3, None, 1, "Sales", "No"),
    (4, 28, 4, "Human Resources", "No"),
    (5, 50, 3, "Sales", "Yes"),
]
HR_SCHEMA = "EmployeeNumber bigint, Age int, Education int, Department string, Attrition string"
ABS = [
    (1, 31, 1, 10, 8.0),
    (1, 31, 1, 10, 8.0),
    (1, 31, 1, 10, 2.0),
    (2, 45, 3, 5, 4.0),
    (3, 22, 1, 7, 1.0),
    (5, 50, 3, 9, float("nan")),
    (9, 40, 2, 3, 6.0),
    (None, 40, 2, 3, 6.0),
]
ABS_SCHEMA = ("employee_id bigint, reported_age int, reported_education int, distance_to_work int, "
              "absence_hours double")


def _row(e, i, h):
    from pyspark.sql import Row
    return Row(EmployeeNumber=e, employee_id=i, absence_hours=h)


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_completeness_matches_dropna_on_narrow_frames(spark):
    df = spark.createDataFrame(ABS, ABS_SCHEMA)
    assert sorted(map(str, drop_incomplete(df).collect())) == sorted(map(str, df.dropna().collect()))


def test_empty_strings_are_present_and_nan_is_missing(spark):
    df = spark.createDataFrame([("", 1.0), (" ", 2.0), (None, 3.0), ("x", float("nan"))],
                               "s string, d double")
    assert _rows(drop_incomplete(df), "s") == [("",), (" ",)]


def test_cleaning_is_idempotent(spark):
    df = spark.createDataFrame(ABS, ABS_SCHEMA)
    once = clean_rows(df)
    assert sorted(map(str, clean_rows(once).collect())) == sorted(map(str, once.collect()))


def test_duplicates_nan_nulls_and_signed_zero_collapse(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), (1, 0.0), (1, -0.0)],
                               "a int, d double")
    assert df.dropDuplicates().count() == 2


def test_settled_employees_drop_conflicts_and_keep_copies(spark):
    rows = [(1, "a", 10), (1, "a", 10), (2, "b", 5), (2, "b", 6), (3, None, 1), (3, "c", 1), (4, None, 2)]
    df = spark.createDataFrame(rows, "EmployeeNumber bigint, team string, v int")
    got = _rows(settled_employees(df), "EmployeeNumber", "team", "v")
    assert got == [(1, "a", 10), (3, "c", 1)]


def test_quarantine_names_missing_columns_and_counts_copies(spark):
    df = spark.createDataFrame(HR + [(3, None, 1, "Sales", "No")], HR_SCHEMA)
    got = quarantine_incomplete(df).collect()
    assert [(r.EmployeeNumber, r.missing_columns, r.copies) for r in got] == [(3, ["Age"], 2)]


def test_conflicting_rows_name_differing_columns(spark):
    rows = [(1, 10, "a"), (1, 11, "a"), (1, 11, "a"), (2, 5, None), (2, 5, "x"), (3, 1, "z"), (3, 1, "z")]
    df = spark.createDataFrame(rows, "k bigint, v int, t string")
    got = {r.k: (r.distinct_rows, r.differing_columns) for r in conflicting_rows(df, "k").collect()}
    assert got == {1: (2, ["v"]), 2: (2, ["t"])}


def test_duplicate_summary_counts_null_and_nan_copies(spark):
    from workforce.operators import duplicate_summary
    rows = [(1, 1.0), (1, 1.0), (None, float("nan")), (None, float("nan")), (2, None), (3, 0.0)]
    df = spark.createDataFrame(rows, "a int, d double")
    r = duplicate_summary("t", df).first()
    assert (r.table_name, r.total_rows, r.distinct_rows, r.extra_copies, r.complete_distinct_rows) == \
        ("t", 6, 4, 2, 2)
