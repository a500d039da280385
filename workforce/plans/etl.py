"""ETL queries over the staged tables of a data folder.

Each run writes into its own new zone folders under the session's shared
checkpoint folder and returns the table it produced, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.jobs import etl
from workforce.plans.inputs import ABSENCE_COMPLETE_SQL, HR_COMPLETE_SQL
from workforce.schema import ABSENCE_SCHEMA, TABLE_SCHEMAS
from workforce.session import fresh_folder
from workforce.sources.sinks import qualified
from workforce.sources.tables import read_table, table_path

# The staged tables are the data folder's own tables.
STAGED_NAMES = {etl.STAGED_HR: "hr_employees", etl.STAGED_SURVEY: "survey_responses",
                etl.STAGED_ABSENCES: "absences"}


class StagedFolder(etl.Zone):
    """The data folder seen as the staging zone (read only)."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_table(spark, self.data_dir, STAGED_NAMES[name])

    def write(self, df: DataFrame, name: str, mode: str) -> None:
        raise PermissionError("the source data folder is read only")

    def place(self, spark: SparkSession, name: str) -> str:
        return qualified(spark, table_path(self.data_dir, STAGED_NAMES[name]))


def _zones(spark: SparkSession, data_dir: str) -> etl.Zones:
    run = fresh_folder(spark, "etl")
    return etl.Zones(StagedFolder(data_dir), etl.FolderZone(f"{run}/cleaned"),
                     etl.FolderZone(f"{run}/warehouse"))


def clean_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete HR rows, replacing the cleaned HR table."""
    z = _zones(spark, data_dir)
    return etl.clean(spark, z.staging, etl.STAGED_HR, z.cleaned, etl.CLEAN_HR)


CLEAN_HR_SQL = f"SELECT DISTINCT * FROM hr_employees WHERE {HR_COMPLETE_SQL}"


def clean_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct complete survey rows (a NULL comment removes the row)."""
    z = _zones(spark, data_dir)
    return etl.clean(spark, z.staging, etl.STAGED_SURVEY, z.cleaned, etl.CLEAN_SURVEY)


CLEAN_SURVEY_SQL = "SELECT DISTINCT * FROM survey_responses WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in TABLE_SCHEMAS["survey_responses"].fieldNames())


def clean_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct absence rows without NULL or NaN; zero hours stay."""
    z = _zones(spark, data_dir)
    return etl.clean(spark, z.staging, etl.STAGED_ABSENCES, z.cleaned, etl.CLEAN_ABSENCES)


CLEAN_ABSENCES_SQL = f"SELECT DISTINCT * FROM absences WHERE {ABSENCE_COMPLETE_SQL}"


def _integrated(spark: SparkSession, data_dir: str) -> etl.Zones:
    z = _zones(spark, data_dir)
    etl.clean(spark, z.staging, etl.STAGED_HR, z.cleaned, etl.CLEAN_HR)
    etl.clean(spark, z.staging, etl.STAGED_ABSENCES, z.cleaned, etl.CLEAN_ABSENCES)
    etl.integrate(spark, z.cleaned)
    return z


def integrate_hr_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned HR rows left-joined to cleaned absences, HR values winning."""
    z = _integrated(spark, data_dir)
    return z.cleaned.read(spark, etl.JOINED)


_JOIN_SQL = f"""WITH h AS ({CLEAN_HR_SQL}),
a AS (SELECT employee_id, reason_code, workload_per_day, absence_date, absence_hours, recorded_at
      FROM ({CLEAN_ABSENCES_SQL}) c)
SELECT h.*, a.employee_id, a.reason_code, a.workload_per_day, a.absence_date, a.absence_hours, a.recorded_at
FROM h {{join}} JOIN a ON h.EmployeeNumber = a.employee_id"""

INTEGRATE_HR_ABSENCES_SQL = _JOIN_SQL.format(join="LEFT")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete joined rows (the matched pairs), replacing the warehouse."""
    z = _integrated(spark, data_dir)
    return etl.load_warehouse(spark, z.cleaned, z.warehouse)


LOAD_WAREHOUSE_SQL = _JOIN_SQL.format(join="INNER")


def idempotent_absence_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged absence table after the same delivery was staged twice:
    the second, repeated run adds nothing."""
    target = fresh_folder(spark, "staged_absences")
    delivery = spark.read.parquet(table_path(data_dir, "absences"))
    etl.ingest_absences_once(spark, delivery, target)
    return etl.ingest_absences_once(spark, delivery, target)


IDEMPOTENT_ABSENCE_STAGE_SQL = "SELECT * FROM absences"


def rejected_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw attendance lines, staged where readable and otherwise set aside:
    each line's fields, or what keeps it from being read."""
    run = fresh_folder(spark, "attendance_lines")
    lines = read_table(spark, data_dir, "attendance_lines").select("line_id", "file", "line")
    parsed = etl.ingest_absence_lines(spark, lines, etl.FolderZone(f"{run}/staging"), f"{run}/quarantine")
    return parsed.drop("file", "line")


def _rejected_file_rows_sql() -> str:
    forms = {"integer": "-?[0-9]+", "long": "-?[0-9]+", "double": r"-?[0-9]+(\.[0-9]+)?", "date": r"\d{4}-\d\d-\d\d",
             "timestamp": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ"}
    names = {"integer": "INTEGER", "long": "BIGINT", "double": "DOUBLE", "date": "DATE", "timestamp": "TIMESTAMP"}
    fields = [(f.name, f.dataType.typeName()) for f in ABSENCE_SCHEMA.fields]
    values = [f"CASE WHEN regexp_full_match(p[{i}], '{forms[kind]}') THEN TRY_CAST(rtrim(p[{i}], 'Z') AS {names[kind]}) END AS {name}"
              for i, (name, kind) in enumerate(fields, start=1)]
    faults = [f"CASE WHEN {name} IS NULL AND (p[{i}] <> '' OR {name in ('absence_date', 'recorded_at')}) THEN '{name}' END"
              for i, (name, _) in enumerate(fields, start=1)]
    return f"""WITH parts AS (
  SELECT line_id, string_split(line, ';') AS p FROM attendance_lines
  WHERE line IS DISTINCT FROM '{";".join(name for name, _ in fields)}'),
read AS (SELECT line_id, p, {", ".join(values)} FROM parts),
judged AS (
  SELECT *, CASE WHEN len(p) = {len(fields)} THEN list_filter([{", ".join(faults)}], lambda x: x IS NOT NULL)
                 ELSE ['fields'] END AS problems FROM read)
SELECT line_id, problems, {", ".join(f"CASE WHEN len(problems) = 0 THEN {name} END AS {name}" for name, _ in fields)}
FROM judged"""


REJECTED_FILE_ROWS_SQL = _rejected_file_rows_sql()
