"""Streaming jobs over arriving attendance files.

State is kept only where a result needs it: running totals hold one row per
absence day or employee, exact distinct counts the distinct (day, employee)
pairs. Dropping repeated rows needs none: each trigger compares its rows with
those already written for the same months of entry.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from workforce.functions.numeric import present
from workforce.sources.tables import read_existing
from workforce.streaming.runner import replace_result, start

LATE_AFTER_DAYS = 8


def stage_incrementally(stream: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each arriving file's rows to ``target`` exactly once; the file
    sink's commit log and the checkpoint survive stops and restarts."""
    return start(stream, checkpoint, path=target, available_now=available_now)


def _by_value(rows: DataFrame) -> list[Column]:
    """The columns of a table, so that equal values compare as equal: every
    NaN is one value, and -0.0 is 0.0."""
    return [F.when(F.isnan(f.name), F.lit(float("nan"))).otherwise(F.col(f.name) + F.lit(0.0)).alias(f.name)
            if f.dataType.typeName() in ("double", "float") else F.col(f.name) for f in rows.schema.fields]


def dedupe_to(stream: DataFrame, target: str, checkpoint: str, entered: str = "recorded_at",
              available_now: bool = True) -> StreamingQuery:
    """Write rows that equal no row written before, in any order of arrival.

    Copies share their time of entry, so a trigger's distinct rows are joined
    only to rows already written for the same months, and of these only to
    files that hold the trigger's days. Each trigger has a folder of its own,
    which a repeated trigger replaces, with one file for a small month and
    several for a large one. Read the rows with :func:`read_distinct`.
    """
    columns = stream.columns

    def write(batch: DataFrame, trigger: int) -> None:
        spark = batch.sparkSession
        fresh = batch.select(*_by_value(batch)).distinct().withColumn("entered_in", F.trunc(entered, "month"))
        day = F.to_date(entered)
        # One row for each calendar month, and one for rows without a time.
        months = fresh.groupBy("entered_in").agg(F.min(day).alias("first"), F.max(day).alias("last")).collect()
        written = _written_rows(spark, target, stream.schema)
        if written is not None and months:
            near = [F.col("entered_in").isNull() if x["entered_in"] is None else
                    (F.col("entered_in") == x["entered_in"]) & (F.col(entered) >= F.lit(x["first"]))
                    & (F.col(entered) < F.lit(x["last"] + timedelta(days=1))) for x in months]
            earlier = written.where((F.col("trigger") < trigger) & reduce(Column.__or__, near)).alias("earlier")
            same = [F.col(f"fresh.{x}").eqNullSafe(F.col(f"earlier.{x}")) for x in columns]
            fresh = fresh.alias("fresh").join(earlier, reduce(Column.__and__, same), "left_anti")
        fresh.hint("rebalance", "entered_in").write.mode("overwrite").partitionBy("entered_in").parquet(f"{target}/trigger={trigger}")

    return start(stream, checkpoint, foreach_batch=write, available_now=available_now)


def _written_rows(spark: SparkSession, target: str, schema: StructType) -> DataFrame | None:
    places = StructType([*schema.fields, StructField("trigger", LongType()), StructField("entered_in", DateType())])
    return read_existing(spark, target, places)


def read_distinct(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The rows that :func:`dedupe_to` has written."""
    rows = _written_rows(spark, target, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """Entered at or after midnight UTC of the absence day plus ``days``."""
    due = (F.unix_date("absence_date").cast("long") + F.lit(days)) * F.lit(86400)
    return F.unix_seconds("recorded_at") >= due


def daily_hours(stream: DataFrame, folder: str, available_now: bool = True,
                people_within: str | None = None) -> list[StreamingQuery]:
    """Running totals per absence day; late records go to ``folder/late``.

    Three queries share the stream: late rows to a side table, totals per
    day (one state row per day), and distinct on-time employees per day.
    Their results are combined by :func:`read_daily_hours`.

    The distinct (day, employee) pairs are the only state that grows with
    the data. On-time rows of a day are entered within eight days of it, so
    when files arrive in the order records were entered, ``people_within``
    set to the lateness window ("8 days") lets a day's pairs be forgotten
    once rows more than that past the day have arrived, without changing
    the result. By default nothing is forgotten, which is exact in any
    arrival order.
    """
    flagged = stream.withColumn("__late", is_late())
    late = flagged.where("__late").drop("__late")
    totals = flagged.groupBy("absence_date").agg(
        F.count_if(~F.col("__late")).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(~F.col("__late"), present("absence_hours"))), F.lit(0.0)).alias("hours"),
        F.count_if("__late").cast("bigint").alias("late_records"))
    on_time = (flagged.where(~F.col("__late") & F.col("employee_id").isNotNull())
               .select(F.col("absence_date").cast("timestamp").alias("__day"), "employee_id"))
    if people_within:
        on_time = on_time.withWatermark("__day", people_within)
    people = (on_time.dropDuplicates(["__day", "employee_id"])
              .groupBy(F.col("__day").cast("date").alias("absence_date"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("employees")))
    return [
        start(late, f"{folder}/_checkpoints/late", path=f"{folder}/late", available_now=available_now),
        start(totals, f"{folder}/_checkpoints/totals", mode="complete",
              foreach_batch=replace_result(f"{folder}/totals"), available_now=available_now),
        start(people, f"{folder}/_checkpoints/people", mode="complete",
              foreach_batch=replace_result(f"{folder}/people"), available_now=available_now),
    ]


def read_daily_hours(spark, folder: str) -> DataFrame:
    totals = spark.read.parquet(f"{folder}/totals")
    people = read_existing(spark, f"{folder}/people")
    if people is None:
        people = spark.createDataFrame([], "absence_date date, employees bigint")
    joined = totals.join(people, "absence_date", "left")
    return joined.select("absence_date", "records", "hours",
                         F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
                         "late_records")


def department_hours(stream: DataFrame, folder: str, available_now: bool = True) -> list[StreamingQuery]:
    """Running absence totals per employee, from which
    :func:`read_department_hours` makes those of departments.

    Rows are combined before they are shuffled, so an employee with a large
    share of all absences costs one row per task, and the state holds one row
    per employee.
    """
    totals = stream.groupBy("employee_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.sum(present("absence_hours")).alias("hours"))
    return [start(totals, f"{folder}/_checkpoints/totals", mode="complete",
                  foreach_batch=replace_result(f"{folder}/totals"), available_now=available_now)]


def read_department_hours(spark: SparkSession, folder: str, hr_pairs: DataFrame) -> DataFrame:
    """Totals per department. ``hr_pairs`` holds the distinct (EmployeeNumber,
    Department) pairs of the cleaned HR table; absences without a pair count
    under a NULL department."""
    totals = spark.read.parquet(f"{folder}/totals")
    joined = totals.join(hr_pairs, totals["employee_id"] == hr_pairs["EmployeeNumber"], "left")
    return joined.groupBy("Department").agg(
        F.sum("records").cast("bigint").alias("records"), F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
        F.count("employee_id").cast("bigint").alias("employees"))
