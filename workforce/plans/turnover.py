"""Reports on when people join and leave.

The employment table has one person per EmployeeNumber, on rows that may be
repeated. Months and years without any event are filled in by adding rows
that count nothing, so they need no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions.labels import is_leaver
from workforce.functions.numeric import safe_ratio
from workforce.functions.text import loose_key
from workforce.plans.inputs import (ABSENCE_CLEAN_CTE, SETTLED_CTE, clean_absences, loose_key_sql, settled,
                                    survey_responses)
from workforce.sources.tables import read_table

MONTHS_BEFORE_LEAVING = 12


def _employment(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (read_table(spark, data_dir, "employment").select("EmployeeNumber", *columns)
            .dropDuplicates(["EmployeeNumber"]))


def _month(date: str) -> Column:
    return F.trunc(date, "month")


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def survey_team_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaving rate of each team beside its satisfaction in the survey, with
    team names compared loosely."""
    people = (settled(spark, data_dir).select("EmployeeNumber", "Attrition")
              .join(_employment(spark, data_dir, "team"), "EmployeeNumber")
              .groupBy(loose_key("team").alias("team_key"))
              .agg(F.count(F.lit(1)).alias("employees"), F.count_if(is_leaver()).alias("leavers")))
    answers = (survey_responses(spark, data_dir, "team", "rating", "satisfied")
               .groupBy(loose_key("team").alias("team_key"))
               .agg(F.count(F.lit(1)).alias("responses"), F.avg("rating").alias("mean_rating"),
                    F.avg("satisfied").alias("satisfied_share")))
    both = (people.where("team_key IS NOT NULL").join(answers.where("team_key IS NOT NULL"), "team_key", "full")
            .fillna(0, ["employees", "leavers", "responses"]))
    return both.select("team_key", "employees", "leavers",
                       safe_ratio(F.col("leavers"), F.col("employees")).alias("leave_rate"),
                       "responses", "mean_rating", "satisfied_share")


SURVEY_TEAM_ATTRITION_SQL = f"""WITH {SETTLED_CTE},
people AS (
  SELECT {loose_key_sql("team")} AS team_key, count(*) AS employees, count(*) FILTER (WHERE Attrition = 'Yes') AS leavers
  FROM settled JOIN (SELECT DISTINCT EmployeeNumber, team FROM employment) USING (EmployeeNumber)
  WHERE team IS NOT NULL GROUP BY 1),
answers AS (
  SELECT {loose_key_sql("team")} AS team_key, count(*) AS responses, avg(rating) AS mean_rating,
    avg(satisfied) AS satisfied_share
  FROM (SELECT DISTINCT response_id, team, rating, satisfied FROM survey_responses) WHERE team IS NOT NULL GROUP BY 1)
SELECT team_key, coalesce(employees, 0) AS employees, coalesce(leavers, 0) AS leavers, leavers / employees AS leave_rate,
  coalesce(responses, 0) AS responses, mean_rating, satisfied_share
FROM people FULL JOIN answers USING (team_key)"""


def monthly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, joiners, leavers and turnover rate per month and department.

    People hired on an unknown day, or after they left, are left out; those
    without a settled HR row form a department of their own, NULL."""
    departments = settled(spark, data_dir).select("EmployeeNumber", loose_key("Department").alias("department_key"))
    people = (_employment(spark, data_dir, "hired_on", "left_on")
              .where("hired_on IS NOT NULL AND (left_on IS NULL OR hired_on <= left_on)")
              .join(departments, "EmployeeNumber", "left"))
    moves = (people.select("department_key", F.explode(F.array(
                 F.struct(_month("hired_on").alias("month"), F.lit(1).alias("joined"), F.lit(0).alias("left")),
                 F.struct(_month("left_on").alias("month"), F.lit(0).alias("joined"), F.lit(1).alias("left")))).alias("move"))
             .select("department_key", "move.*").where("month IS NOT NULL")
             .groupBy("department_key", "month").agg(F.sum("joined").alias("joiners"), F.sum("left").alias("leavers")))
    left_in = F.when(F.col("leavers") > 0, F.col("month"))
    reported = (moves.agg(F.min(left_in).alias("first"), F.max(left_in).alias("last"),
                          F.collect_set(F.struct("department_key")).alias("departments"))
                .select("departments", _months(F.col("first"), F.col("last")).alias("month"))
                .select(F.explode("departments").alias("department"), "month")
                .select("department.department_key", "month", F.lit(0).alias("joiners"), F.lit(0).alias("leavers"),
                        F.lit(True).alias("reported")))
    earlier = Window.partitionBy("department_key").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    opening, closing = F.col("opening"), F.col("opening") + F.col("joiners") - F.col("leavers")
    return (moves.withColumn("reported", F.lit(False)).unionByName(reported).groupBy("department_key", "month")
            .agg(F.sum("joiners").alias("joiners"), F.sum("leavers").alias("leavers"), F.max("reported").alias("reported"))
            .withColumn("opening", F.coalesce(F.sum(F.col("joiners") - F.col("leavers")).over(earlier), F.lit(0)))
            .where("reported")
            .select("month", "department_key", "opening", "joiners", "leavers", closing.alias("closing"),
                    safe_ratio(F.col("leavers") * 2, opening + closing).alias("turnover_rate")))


MONTHLY_TURNOVER_SQL = f"""WITH {SETTLED_CTE},
people AS (
  SELECT e.*, {loose_key_sql("Department")} AS department_key
  FROM (SELECT DISTINCT EmployeeNumber, hired_on, left_on FROM employment) e LEFT JOIN settled USING (EmployeeNumber)
  WHERE hired_on IS NOT NULL AND (left_on IS NULL OR hired_on <= left_on)),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(left_on)), date_trunc('month', max(left_on)),
                                     INTERVAL 1 MONTH)) AS DATE) AS month FROM people),
counted AS (
  SELECT month, department_key,
    count(*) FILTER (WHERE hired_on < month AND (left_on IS NULL OR left_on >= month)) AS opening,
    count(*) FILTER (WHERE date_trunc('month', hired_on) = month) AS joiners,
    count(*) FILTER (WHERE date_trunc('month', left_on) = month) AS leavers
  FROM months, people GROUP BY ALL)
SELECT month, department_key, opening, joiners, leavers, opening + joiners - leavers AS closing,
  leavers / nullif((opening + opening + joiners - leavers) / 2, 0) AS turnover_rate
FROM counted"""


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people expected to stay beyond each year of service, per
    department: the Kaplan-Meier estimate, which counts current staff among
    those at risk for the years that they have served."""
    counts = (settled(spark, data_dir)
              .groupBy(loose_key("Department").alias("department_key"),
                       F.greatest("YearsAtCompany", F.lit(0)).alias("year"))
              .agg(F.count(F.lit(1)).alias("ended"), F.count_if(is_leaver()).alias("leavers")))
    years = (counts.groupBy("department_key").agg(F.max("year").alias("last"))
             .select("department_key", F.explode(F.sequence(F.lit(0), "last")).alias("year"),
                     F.lit(0).alias("ended"), F.lit(0).alias("leavers")))
    by_year = Window.partitionBy("department_key").orderBy("year")
    onwards, so_far = by_year.rowsBetween(0, Window.unboundedFollowing), by_year.rowsBetween(Window.unboundedPreceding, 0)
    return (counts.unionByName(years).groupBy("department_key", "year")
            .agg(F.sum("ended").alias("ended"), F.sum("leavers").alias("leavers"))
            .withColumn("at_risk", F.sum("ended").over(onwards))
            .select("department_key", "year", "at_risk", "leavers",
                    F.product(1 - F.col("leavers") / F.col("at_risk")).over(so_far).alias("survival")))


TENURE_SURVIVAL_SQL = f"""WITH {SETTLED_CTE},
people AS (
  SELECT {loose_key_sql("Department")} AS department_key, greatest(YearsAtCompany, 0) AS served, Attrition FROM settled),
years AS (
  SELECT department_key, CAST(unnest(range(max(served) + 1)) AS INTEGER) AS year FROM people GROUP BY 1),
counted AS (
  SELECT department_key, year, count(*) AS at_risk,
    count(*) FILTER (WHERE served = year AND Attrition = 'Yes') AS leavers
  FROM years JOIN people USING (department_key) WHERE served >= year GROUP BY ALL)
SELECT department_key, year, at_risk, leavers,
  product(1 - leavers / at_risk) OVER (PARTITION BY department_key ORDER BY year) AS survival
FROM counted"""


def absence_rate_before_leaving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absence hours in each of the twelve months before people leave,
    beside those of stayers in the same months.

    A person counts in the months that they were employed from the first day
    of. Absences are summed per person and month before any join, and
    leavers and stayers per month before they meet."""
    # The first month that starts on or after the day of hiring.
    start = F.trunc(F.add_months(F.date_sub("hired_on", 1), 1), "month")
    people = (_employment(spark, data_dir, "hired_on", "left_on").where("hired_on IS NOT NULL")
              .select("EmployeeNumber", start.alias("start"), _month("left_on").alias("left_in")))
    hours = (clean_absences(spark, data_dir)
             .groupBy(F.col("employee_id").alias("EmployeeNumber"), _month("absence_date").alias("month"))
             .agg(F.sum("absence_hours").alias("hours")))
    leavers = (people.where("left_in IS NOT NULL")
               .withColumn("months_before", F.explode(F.sequence(F.lit(1), F.lit(MONTHS_BEFORE_LEAVING))))
               .withColumn("month", F.add_months("left_in", -F.col("months_before"))).where("start <= month")
               .join(hours, ["EmployeeNumber", "month"], "left")
               .groupBy("months_before", "month")
               .agg(F.count(F.lit(1)).alias("leavers"), F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours")))
    stayers = people.where("left_in IS NULL")
    none, nothing = F.lit(0).alias("started"), F.lit(0.0).alias("stayer_hours")
    covered = (hours.agg(F.min("month").alias("first"), F.max("month").alias("last"))
               .select(_months(F.col("first"), F.col("last")).alias("month"), none, nothing, F.lit(True).alias("covered")))
    started = (stayers.groupBy(F.col("start").alias("month")).agg(F.count(F.lit(1)).alias("started"))
               .select("month", "started", nothing, F.lit(False).alias("covered")))
    absent = (stayers.join(hours, "EmployeeNumber").where("start <= month")
              .groupBy("month").agg(F.sum("hours").alias("stayer_hours"))
              .select("month", none, "stayer_hours", F.lit(False).alias("covered")))
    # One row per calendar month, so one task can add them up.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    stayed = (covered.unionByName(started).unionByName(absent).groupBy("month")
              .agg(F.sum("started").alias("started"), F.sum("stayer_hours").alias("stayer_hours"),
                   F.max("covered").alias("covered"))
              .withColumn("mean", safe_ratio(F.col("stayer_hours"), F.sum("started").over(so_far)))
              .where("covered").select("month", "mean"))
    matched = F.when(F.col("mean").isNotNull(), F.col("leavers"))
    return (leavers.join(stayed, "month").groupBy("months_before")
            .agg(F.sum("leavers").alias("leavers"), (F.sum("hours") / F.sum("leavers")).alias("leaver_hours"),
                 safe_ratio(F.sum(F.col("mean") * matched), F.sum(matched)).alias("stayer_hours")))


ABSENCE_RATE_BEFORE_LEAVING_SQL = f"""WITH {ABSENCE_CLEAN_CTE},
people AS (SELECT DISTINCT EmployeeNumber, hired_on, left_on FROM employment),
hours AS (
  SELECT employee_id AS EmployeeNumber, CAST(date_trunc('month', absence_date) AS DATE) AS month, sum(absence_hours) AS hours
  FROM absence_clean GROUP BY ALL),
months AS (
  SELECT CAST(unnest(generate_series(CAST(min(month) AS TIMESTAMP), CAST(max(month) AS TIMESTAMP), INTERVAL 1 MONTH))
              AS DATE) AS month FROM hours),
employed AS (
  SELECT EmployeeNumber, month, left_on, coalesce(hours, 0) AS hours
  FROM people JOIN months ON hired_on <= month LEFT JOIN hours USING (EmployeeNumber, month)),
stayed AS (SELECT month, avg(hours) AS mean FROM employed WHERE left_on IS NULL GROUP BY month)
SELECT CAST(date_diff('month', month, left_on) AS INTEGER) AS months_before, count(*) AS leavers,
  avg(hours) AS leaver_hours, avg(mean) AS stayer_hours
FROM employed LEFT JOIN stayed USING (month)
WHERE date_diff('month', month, left_on) BETWEEN 1 AND {MONTHS_BEFORE_LEAVING} GROUP BY 1"""
