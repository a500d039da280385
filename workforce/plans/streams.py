"""Streaming queries over the data folder's tables read as arriving files.

Each query runs its streams until the available input is processed, then
runs them once more from their checkpoints (as a restarted daily job would)
and returns the result tables, which the restart must leave unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.operators.cleaning import drop_incomplete
from workforce.plans.inputs import HR_COMPLETE_SQL, hr
from workforce.schema import TABLE_SCHEMAS
from workforce.session import fresh_folder
from workforce.sources.tables import table_path
from workforce.streaming import absences as absence_streams
from workforce.streaming import scoring as scoring_streams
from workforce.streaming import survey as survey_streams
from workforce.streaming.runner import file_stream, finish


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # The table may be one file or a folder of part files.
    return file_stream(spark, f"{table_path(data_dir, table)}*", TABLE_SCHEMAS[table])


def _twice(start) -> None:
    finish(*start())
    finish(*start())


def ingest_absences_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attendance files staged as they arrive, each exactly once."""
    run = fresh_folder(spark, "stream_stage")
    _twice(lambda: [absence_streams.stage_incrementally(
        _stream(spark, data_dir, "absences"), f"{run}/staged", f"{run}/_checkpoint")])
    return spark.read.schema(TABLE_SCHEMAS["absences"]).parquet(f"{run}/staged")


INGEST_ABSENCES_INCREMENTAL_SQL = "SELECT * FROM absences"


def absence_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate absence rows dropped from the arriving stream."""
    run = fresh_folder(spark, "stream_dedup")
    _twice(lambda: [absence_streams.dedupe_to(
        _stream(spark, data_dir, "absences"), f"{run}/rows", f"{run}/_checkpoint")])
    return absence_streams.read_distinct(spark, f"{run}/rows", TABLE_SCHEMAS["absences"])


ABSENCE_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM absences"


def absence_daily_hours_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily absence totals; records entered a week or more late set aside."""
    run = fresh_folder(spark, "stream_daily")
    _twice(lambda: absence_streams.daily_hours(_stream(spark, data_dir, "absences"), run))
    return absence_streams.read_daily_hours(spark, run)


ABSENCE_DAILY_HOURS_STREAM_SQL = """WITH f AS (
  SELECT *, epoch(recorded_at) >= ((absence_date - DATE '1970-01-01') + 8) * 86400 AS late FROM absences)
SELECT absence_date, count(*) FILTER (WHERE NOT late)::BIGINT AS records,
  coalesce(sum(absence_hours) FILTER (WHERE NOT late AND NOT isnan(absence_hours)), 0.0) AS hours,
  count(DISTINCT employee_id) FILTER (WHERE NOT late)::BIGINT AS employees,
  count(*) FILTER (WHERE late)::BIGINT AS late_records
FROM f GROUP BY absence_date"""


def absence_department_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running absence hours per department of the cleaned HR table."""
    run = fresh_folder(spark, "stream_department")
    pairs = drop_incomplete(hr(spark, data_dir)).select("EmployeeNumber", "Department").distinct()
    _twice(lambda: absence_streams.department_hours(_stream(spark, data_dir, "absences"), run))
    return absence_streams.read_department_hours(spark, run, pairs)


ABSENCE_DEPARTMENT_STREAM_SQL = f"""WITH pairs AS (
  SELECT DISTINCT EmployeeNumber, Department FROM hr_employees WHERE {HR_COMPLETE_SQL}),
j AS (SELECT a.employee_id, a.absence_hours, p.Department
      FROM absences a LEFT JOIN pairs p ON a.employee_id = p.EmployeeNumber)
SELECT Department, count(*)::BIGINT AS records,
  coalesce(sum(absence_hours) FILTER (WHERE NOT isnan(absence_hours)), 0.0) AS hours,
  count(DISTINCT employee_id)::BIGINT AS employees
FROM j GROUP BY Department"""


def survey_stream_team_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: responses (each response_id once), mean rating, share satisfied."""
    run = fresh_folder(spark, "stream_survey")
    _twice(lambda: [survey_streams.team_share(_stream(spark, data_dir, "survey_responses"), run)])
    return spark.read.parquet(f"{run}/teams")


SURVEY_STREAM_TEAM_SHARE_SQL = """WITH r AS (SELECT DISTINCT response_id, team, rating, satisfied FROM survey_responses)
SELECT team, count(*)::BIGINT AS responses, avg(rating) AS mean_rating, avg(satisfied) AS satisfied_share
FROM r GROUP BY team"""


def score_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests scored as they arrive with the saved models."""
    from workforce.plans.modeling import trained_model
    _, store, _ = trained_model(spark, data_dir)
    transform, forest = store.load()
    run = fresh_folder(spark, "stream_scoring")
    _twice(lambda: scoring_streams.score_requests(
        _stream(spark, data_dir, "score_requests"), transform, forest, run))
    return scoring_streams.read_scored(spark, run).select(
        "request_id", "EmployeeNumber", "risk", F.col("prediction"))
