"""Satisfaction survey reports.

Resubmitted responses arrive as identical rows, so each response_id counts
once. Team and department names were typed freely; reports compare them
loosely (white space collapsed, trimmed, lower case).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.labels import is_leaver
from workforce.functions.numeric import safe_ratio
from workforce.functions.text import loose_key
from workforce.plans.inputs import SETTLED_CTE, loose_key_sql, settled, survey_responses


def _satisfaction(df: DataFrame, *groups) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count("rating").cast("bigint").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.avg("satisfied").alias("satisfied_share"))


def survey_team_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loosely compared team name: responses, rated, mean rating, share satisfied."""
    r = survey_responses(spark, data_dir, "team", "rating", "satisfied") \
        .withColumn("team_key", loose_key("team")).where(F.col("team_key").isNotNull())
    return _satisfaction(r, "team_key")


SURVEY_TEAM_SATISFACTION_SQL = f"""WITH r AS (SELECT DISTINCT response_id, team, rating, satisfied FROM survey_responses)
SELECT {loose_key_sql("team")} AS team_key, count(DISTINCT response_id)::BIGINT AS responses,
  count(rating)::BIGINT AS rated, avg(rating) AS mean_rating, avg(satisfied) AS satisfied_share
FROM r WHERE team IS NOT NULL GROUP BY 1"""


def _utc_date(ts: str):
    # Days since the epoch from the instant itself, whatever the session's time zone.
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def survey_wave_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction per calendar quarter (UTC) and loosely compared department."""
    r = survey_responses(spark, data_dir, "submitted_at", "department", "rating", "satisfied") \
        .withColumn("quarter_start", F.trunc(_utc_date("submitted_at"), "quarter")) \
        .withColumn("department_key", loose_key("department"))
    out = _satisfaction(r, "quarter_start", "department_key")
    return out.select("quarter_start", "department_key", "responses", "mean_rating", "satisfied_share")


SURVEY_WAVE_SATISFACTION_SQL = f"""WITH r AS (SELECT DISTINCT response_id, submitted_at, department, rating, satisfied
                FROM survey_responses)
SELECT CAST(date_trunc('quarter', CAST(timezone('UTC', submitted_at) AS DATE)) AS DATE) AS quarter_start,
  {loose_key_sql("department")} AS department_key, count(DISTINCT response_id)::BIGINT AS responses,
  avg(rating) AS mean_rating, avg(satisfied) AS satisfied_share
FROM r GROUP BY 1, 2"""


def department_satisfaction_vs_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey satisfaction beside the leaving rate of each department, the two
    linked by loosely compared department names (the survey has no employee
    key). Each side is aggregated on its own first, so only one row per
    department and side is joined; departments seen on one side only keep
    NULLs for the other."""
    people = settled(spark, data_dir).withColumn("department_key", loose_key("Department")) \
        .groupBy("department_key").agg(
            F.count(F.lit(1)).cast("bigint").alias("employees"),
            F.count_if(is_leaver()).cast("bigint").alias("leavers")) \
        .withColumn("leave_rate", safe_ratio(F.col("leavers"), F.col("employees")))
    answers = survey_responses(spark, data_dir, "department", "rating", "satisfied") \
        .withColumn("department_key", loose_key("department")).where(F.col("department_key").isNotNull())
    opinions = _satisfaction(answers, "department_key").drop("rated")
    return people.join(opinions, "department_key", "full_outer").select(
        "department_key", "employees", "leavers", "leave_rate", "responses", "mean_rating",
        "satisfied_share")


def _department_sql() -> str:
    return f"""WITH {SETTLED_CTE},
people AS (SELECT {loose_key_sql("Department")} AS department_key, count(*)::BIGINT AS employees,
             count(*) FILTER (WHERE Attrition = 'Yes')::BIGINT AS leavers,
             (count(*) FILTER (WHERE Attrition = 'Yes'))::DOUBLE / count(*) AS leave_rate
           FROM settled GROUP BY 1),
r AS (SELECT DISTINCT response_id, department, rating, satisfied FROM survey_responses),
opinions AS (SELECT {loose_key_sql("department")} AS department_key, count(*)::BIGINT AS responses,
               avg(rating) AS mean_rating, avg(satisfied) AS satisfied_share
             FROM r WHERE department IS NOT NULL GROUP BY 1)
SELECT coalesce(p.department_key, o.department_key) AS department_key, p.employees, p.leavers,
  p.leave_rate, o.responses, o.mean_rating, o.satisfied_share
FROM people p FULL OUTER JOIN opinions o ON p.department_key = o.department_key"""


DEPARTMENT_SATISFACTION_VS_ATTRITION_SQL = _department_sql()
