"""Shared inputs of the queries, and their SQL counterparts.

* settled employees: complete HR rows, exact repeats dropped, employees with
  still more than one row dropped;
* clean absences: complete absence rows (no NULL, no NaN), repeats dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.operators.cleaning import clean_rows
from workforce.operators.settled import settled_employees
from workforce.schema import ABSENCE_SCHEMA, HR_COLUMNS
from workforce.sources.tables import read_table


def hr(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hr_employees")


def absences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "absences")


def settled(spark: SparkSession, data_dir: str) -> DataFrame:
    return settled_employees(hr(spark, data_dir))


def clean_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(absences(spark, data_dir))


def survey_responses(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per response_id, narrowed to the columns needed."""
    return (read_table(spark, data_dir, "survey_responses")
            .select("response_id", *columns).dropDuplicates(["response_id"]))


def loose_key_sql(column: str) -> str:
    """SQL of a loosely compared name: white space collapsed, trimmed, lower case."""
    return rf"lower(trim(regexp_replace({column}, '[\s\pZ\x{{0085}}\x{{000B}}]+', ' ', 'g')))"


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _complete_sql(columns, floating=()) -> str:
    tests = [f"{_quoted(c)} IS NOT NULL" for c in columns]
    tests += [f"NOT isnan({_quoted(c)})" for c in floating]
    return " AND ".join(tests)


HR_COMPLETE_SQL = _complete_sql(HR_COLUMNS)
ABSENCE_COMPLETE_SQL = _complete_sql(
    ABSENCE_SCHEMA.fieldNames(), [f.name for f in ABSENCE_SCHEMA.fields if f.dataType.typeName() == "double"])

# Common table expressions: hr_clean, settled, absence_clean.
SETTLED_CTE = f"""hr_clean AS (
  SELECT DISTINCT * FROM hr_employees WHERE {HR_COMPLETE_SQL}),
settled AS (
  SELECT * FROM hr_clean WHERE EmployeeNumber IN (
    SELECT EmployeeNumber FROM hr_clean GROUP BY EmployeeNumber HAVING count(*) = 1))"""

ABSENCE_CLEAN_CTE = f"""absence_clean AS (
  SELECT DISTINCT * FROM absences WHERE {ABSENCE_COMPLETE_SQL})"""
