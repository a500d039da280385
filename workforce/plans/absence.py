"""Absence reports.

Absences are the largest table and one employee may own a large share of
them. Every report therefore aggregates absences per employee (or per
employee and month) first, with partial aggregation before the shuffle, and
only then joins the one-row-per-employee result to HR: the join sees no hot
key and the HR side never has to be broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.functions.labels import is_leaver
from workforce.functions.numeric import safe_ratio
from workforce.operators import presence
from workforce.operators.cleaning import clean_rows
from workforce.operators.integration import drop_conflicts
from workforce.operators.quality import keys_without_match, orphan_absences as orphans
from workforce.operators.ranking import top_k_per_group
from workforce.plans.inputs import (
    ABSENCE_CLEAN_CTE,
    SETTLED_CTE,
    absences,
    clean_absences,
    hr,
    settled,
)
from workforce.session import fresh_folder
from workforce.sources.sinks import write_table
from workforce.sources.tables import read_table


def _per_employee(clean: DataFrame, *extra) -> DataFrame:
    return clean.groupBy("employee_id", *extra).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum("absence_hours").alias("hours"))


def department_absence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among employees with recorded absences (the warehouse rows): headcount,
    leavers and total absence hours per department. An employee with two
    cleaned HR rows counts each absence twice, as in the warehouse."""
    hours = _per_employee(drop_conflicts(clean_absences(spark, data_dir)))
    hr_rows = clean_rows(hr(spark, data_dir)).select("EmployeeNumber", "Department", "Attrition")
    joined = hr_rows.join(hours, hr_rows["EmployeeNumber"] == hours["employee_id"], "inner")
    per_person = joined.groupBy("Department", "EmployeeNumber").agg(
        F.max(is_leaver().cast("int")).alias("__left"), F.sum("hours").alias("__hours"))
    return per_person.groupBy("Department").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.sum("__left").cast("bigint").alias("leavers"),
        F.sum("__hours").alias("absence_hours"))


DEPARTMENT_ABSENCE_SUMMARY_SQL = f"""WITH {SETTLED_CTE}, {ABSENCE_CLEAN_CTE},
wh AS (SELECT h.EmployeeNumber, h.Department, h.Attrition, a.absence_hours
       FROM hr_clean h JOIN absence_clean a ON h.EmployeeNumber = a.employee_id)
SELECT Department, count(DISTINCT EmployeeNumber)::BIGINT AS employees,
  count(DISTINCT EmployeeNumber) FILTER (WHERE Attrition = 'Yes')::BIGINT AS leavers,
  sum(absence_hours) AS absence_hours
FROM wh GROUP BY Department"""


def employee_absence_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: clean absence records, hours, first and last day, reasons."""
    return clean_absences(spark, data_dir).groupBy("employee_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum("absence_hours").alias("total_hours"),
        F.min("absence_date").alias("first_absence"),
        F.max("absence_date").alias("last_absence"),
        F.count_distinct("reason_code").cast("bigint").alias("reasons"))


EMPLOYEE_ABSENCE_TOTALS_SQL = f"""WITH {ABSENCE_CLEAN_CTE}
SELECT employee_id, count(*)::BIGINT AS records, sum(absence_hours) AS total_hours,
  min(absence_date) AS first_absence, max(absence_date) AS last_absence,
  count(DISTINCT reason_code)::BIGINT AS reasons
FROM absence_clean GROUP BY employee_id"""


def absence_hours_leavers_vs_stayers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absence volume of leavers against stayers (per Attrition value)."""
    per = _per_employee(clean_absences(spark, data_dir))
    s = settled(spark, data_dir).select("EmployeeNumber", "Attrition")
    joined = s.join(per, s["EmployeeNumber"] == per["employee_id"], "left")
    return joined.groupBy("Attrition").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count("employee_id").cast("bigint").alias("absent_employees"),
        F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"),
    ).withColumn("hours_per_employee", safe_ratio(F.col("hours"), F.col("employees")))


ABSENCE_HOURS_LEAVERS_VS_STAYERS_SQL = f"""WITH {SETTLED_CTE}, {ABSENCE_CLEAN_CTE},
per AS (SELECT employee_id, count(*) AS records, sum(absence_hours) AS hours
        FROM absence_clean GROUP BY employee_id)
SELECT s.Attrition, count(*)::BIGINT AS employees, count(p.employee_id)::BIGINT AS absent_employees,
  coalesce(sum(p.records), 0)::BIGINT AS records, coalesce(sum(p.hours), 0.0) AS hours,
  coalesce(sum(p.hours), 0.0) / count(*) AS hours_per_employee
FROM settled s LEFT JOIN per p ON s.EmployeeNumber = p.employee_id GROUP BY s.Attrition"""


def absence_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly absence records, hours and absent employees per department."""
    month = F.trunc("absence_date", "month").alias("month")
    per = _per_employee(clean_absences(spark, data_dir), month)
    s = settled(spark, data_dir).select("EmployeeNumber", "Department")
    joined = per.join(s, per["employee_id"] == s["EmployeeNumber"], "inner")
    return joined.groupBy("Department", "month").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("hours").alias("hours"),
        F.count(F.lit(1)).cast("bigint").alias("employees"))


ABSENCE_MONTHLY_TREND_SQL = f"""WITH {SETTLED_CTE}, {ABSENCE_CLEAN_CTE}
SELECT s.Department, CAST(date_trunc('month', a.absence_date) AS DATE) AS month,
  count(*)::BIGINT AS records, sum(a.absence_hours) AS hours,
  count(DISTINCT a.employee_id)::BIGINT AS employees
FROM absence_clean a JOIN settled s ON a.employee_id = s.EmployeeNumber
GROUP BY 1, 2"""


def absence_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and hours per reason code, named from the lookup, with each
    code's share of all clean absence hours."""
    per = clean_absences(spark, data_dir).groupBy("reason_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.sum("absence_hours").alias("hours"))
    reasons = read_table(spark, data_dir, "absence_reasons")
    named = per.join(reasons, per["reason_code"] == reasons["code"], "left")
    # One row per distinct code: the grand total is a window over a small table.
    total = F.sum("hours").over(Window.partitionBy(F.lit(0)))
    return named.select(
        "reason_code", "reason", "category", "records", "hours",
        F.when(total != 0, F.col("hours") / total).alias("hours_share"))


ABSENCE_BY_REASON_SQL = f"""WITH {ABSENCE_CLEAN_CTE},
per AS (SELECT reason_code, count(*) AS records, sum(absence_hours) AS hours
        FROM absence_clean GROUP BY reason_code)
SELECT p.reason_code, r.reason, r.category, p.records::BIGINT AS records, p.hours,
  CASE WHEN sum(p.hours) OVER () <> 0 THEN p.hours / sum(p.hours) OVER () END AS hours_share
FROM per p LEFT JOIN absence_reasons r ON p.reason_code = r.code"""


def absence_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and hours per weekday, 1 = Monday to 7 = Sunday."""
    return clean_absences(spark, data_dir).groupBy(
        (F.weekday("absence_date") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.sum("absence_hours").alias("hours"))


ABSENCE_BY_WEEKDAY_SQL = f"""WITH {ABSENCE_CLEAN_CTE}
SELECT CAST(isodow(absence_date) AS INTEGER) AS weekday, count(*)::BIGINT AS records,
  sum(absence_hours) AS hours
FROM absence_clean GROUP BY 1"""


def high_absence_employees(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The employees with the most absence hours in each department."""
    per = _per_employee(clean_absences(spark, data_dir))
    s = settled(spark, data_dir).select("EmployeeNumber", "Department")
    joined = per.join(s, per["employee_id"] == s["EmployeeNumber"], "inner")
    ranked = top_k_per_group(joined, ["Department"],
                             [F.col("hours").desc(), F.col("EmployeeNumber").asc()], top)
    return ranked.select("Department", "rank", "EmployeeNumber", "hours", "records")


HIGH_ABSENCE_EMPLOYEES_SQL = f"""WITH {SETTLED_CTE}, {ABSENCE_CLEAN_CTE},
per AS (SELECT s.Department, s.EmployeeNumber, sum(a.absence_hours) AS hours, count(*)::BIGINT AS records
        FROM absence_clean a JOIN settled s ON a.employee_id = s.EmployeeNumber
        GROUP BY s.Department, s.EmployeeNumber),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY Department
             ORDER BY hours DESC, EmployeeNumber ASC) AS INTEGER) AS rank FROM per)
SELECT Department, rank, EmployeeNumber, hours, records FROM ranked WHERE rank <= 10"""


def absence_hours_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of absence length over clean absences."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    q = clean_absences(spark, data_dir).agg(F.percentile_approx("absence_hours", qs, 10000).alias("__q"))
    return q.select(F.inline(F.arrays_zip(F.array(*[F.lit(x) for x in qs]).alias("quantile"),
                                          F.col("__q").alias("hours"))))


def distinct_absent_employees_per_month_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the raw attendance data: exact records, approximate
    distinct employees (HyperLogLog++, 1% relative standard deviation)."""
    raw = absences(spark, data_dir).where(F.col("employee_id").isNotNull())
    return raw.groupBy(F.trunc("absence_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.approx_count_distinct("employee_id", 0.01).cast("bigint").alias("employees"))


def orphan_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absence keys that are NULL or name no HR employee, with their volume."""
    return orphans(absences(spark, data_dir), hr(spark, data_dir))


ORPHAN_ABSENCES_SQL = """SELECT employee_id, count(*)::BIGINT AS records,
  coalesce(sum(absence_hours) FILTER (WHERE NOT isnan(absence_hours)), 0.0) AS hours
FROM absences
WHERE employee_id IS NULL OR employee_id NOT IN (SELECT EmployeeNumber FROM hr_employees)
GROUP BY employee_id"""


def employees_without_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """HR employees with no absence record at all: those the warehouse loses."""
    return keys_without_match(hr(spark, data_dir), absences(spark, data_dir))


EMPLOYEES_WITHOUT_ABSENCES_SQL = """SELECT DISTINCT EmployeeNumber FROM hr_employees
WHERE EmployeeNumber NOT IN (SELECT employee_id FROM absences WHERE employee_id IS NOT NULL)"""


def absence_spells(clean: DataFrame) -> DataFrame:
    """Spells of consecutive absence days per employee: (employee_id,
    spell_start, spell_end, days).

    Days are reduced to distinct (employee, day) pairs first, so no employee
    holds more rows than there are calendar days, however many absence
    records they have; consecutive days then share ``day - row number``.
    """
    days = clean.select("employee_id", "absence_date").distinct()
    order = Window.partitionBy("employee_id").orderBy("absence_date")
    islands = days.withColumn("__island", F.date_sub("absence_date", F.row_number().over(order)))
    return islands.groupBy("employee_id", "__island").agg(
        F.min("absence_date").alias("spell_start"), F.max("absence_date").alias("spell_end"),
        F.count(F.lit(1)).cast("bigint").alias("days")).drop("__island")


def bradford_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee with clean absences: absence spells S, absent days D and
    the Bradford factor S * S * D, which weighs many short absences above
    few long ones."""
    spells = absence_spells(clean_absences(spark, data_dir))
    per = spells.groupBy("employee_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("spells"), F.sum("days").cast("bigint").alias("days"))
    return per.withColumn("bradford_factor", (F.col("spells") * F.col("spells") * F.col("days")).cast("bigint"))


BRADFORD_FACTOR_SQL = f"""WITH {ABSENCE_CLEAN_CTE},
d AS (SELECT DISTINCT employee_id, absence_date FROM absence_clean),
i AS (SELECT employee_id, absence_date - CAST(row_number() OVER (PARTITION BY employee_id ORDER BY absence_date)
        AS INTEGER) AS island FROM d),
s AS (SELECT employee_id, island, count(*) AS days FROM i GROUP BY employee_id, island)
SELECT employee_id, count(*)::BIGINT AS spells, sum(days)::BIGINT AS days,
  (count(*) * count(*) * sum(days))::BIGINT AS bradford_factor
FROM s GROUP BY employee_id"""


def absence_late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of absence, over all staged rows: records, records entered
    eight or more days after the absence day (UTC), their share, and the mean
    delay in days between the absence day and its entry."""
    from workforce.streaming.absences import is_late
    rows = absences(spark, data_dir)
    delay = (F.unix_micros("recorded_at") / 1e6 - F.unix_date("absence_date").cast("long") * 86400) / 86400.0
    return rows.groupBy(F.trunc("absence_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if(is_late()).cast("bigint").alias("late_records"),
        F.avg(delay).alias("mean_delay_days"),
    ).withColumn("late_share", safe_ratio(F.col("late_records"), F.col("records")))


ABSENCE_LATE_ENTRIES_SQL = """WITH f AS (
  SELECT absence_date, (epoch(recorded_at) - (absence_date - DATE '1970-01-01') * 86400) / 86400.0 AS delay
  FROM absences)
SELECT CAST(date_trunc('month', absence_date) AS DATE) AS month, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE delay >= 8)::BIGINT AS late_records, avg(delay) AS mean_delay_days,
  (count(*) FILTER (WHERE delay >= 8))::DOUBLE / count(*) AS late_share
FROM f GROUP BY 1"""


def absence_reasons_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department of settled employees and reason category: clean absence
    records, hours and the category's share of the department's hours.
    Absences are summed per employee and category first, so the join to HR
    and the lookup sees one row per pair; unknown codes form category NULL."""
    reasons = read_table(spark, data_dir, "absence_reasons").select("code", "category")
    clean = clean_absences(spark, data_dir)
    per_code = clean.groupBy("employee_id", "reason_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"), F.sum("absence_hours").alias("hours"))
    named = per_code.join(reasons, per_code["reason_code"] == reasons["code"], "left")
    s = settled(spark, data_dir).select("EmployeeNumber", "Department")
    joined = named.join(s, named["employee_id"] == s["EmployeeNumber"], "inner")
    out = joined.groupBy("Department", "category").agg(
        F.sum("records").cast("bigint").alias("records"), F.sum("hours").alias("hours"))
    # One row per department and category: a small table.
    dept_hours = F.sum("hours").over(Window.partitionBy("Department"))
    return out.withColumn("hours_share", F.when(dept_hours != 0, F.col("hours") / dept_hours))


ABSENCE_REASONS_BY_DEPARTMENT_SQL = f"""WITH {SETTLED_CTE}, {ABSENCE_CLEAN_CTE},
g AS (SELECT s.Department, r.category, count(*)::BIGINT AS records, sum(a.absence_hours) AS hours
      FROM absence_clean a JOIN settled s ON a.employee_id = s.EmployeeNumber
      LEFT JOIN absence_reasons r ON a.reason_code = r.code
      GROUP BY s.Department, r.category)
SELECT Department, category, records, hours,
  CASE WHEN sum(hours) OVER (PARTITION BY Department) <> 0
       THEN hours / sum(hours) OVER (PARTITION BY Department) END AS hours_share
FROM g"""


def absent_employee_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many people were absent in the 1, 7, 30 and 365 days up to
    each day, from stored daily summaries alone. Rows that arrive later only
    add summaries of their own days."""
    folder = fresh_folder(spark, "absent_people")
    write_table(presence.daily_summaries(absences(spark, data_dir)), folder, "append")
    return presence.absent_within(presence.merged(spark.read.parquet(folder)), (1, 7, 30, 365))
