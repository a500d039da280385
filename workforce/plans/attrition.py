"""Which factors go with leaving: rates and correlations over settled employees.

Each settled employee counts once. A leaver has Attrition exactly 'Yes'.
Rates are grouped aggregations with partial aggregation before the shuffle,
so a department or level holding most employees adds no skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.bands import age_band, income_band, tenure_band
from workforce.functions.labels import is_leaver
from workforce.functions.numeric import safe_ratio
from workforce.operators.exploration import correlations_with_leaving, rates_by_factor
from workforce.plans.inputs import SETTLED_CTE, settled
from workforce.schema import HR_NUMERIC_FIELDS, SCORING_FIELDS
from workforce.sources.tables import read_table
from workforce.functions.labels import encode_label

FACTORS = (*SCORING_FIELDS, "Education")


def _rates(df: DataFrame, *groups: Column | str) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if(is_leaver()).cast("bigint").alias("leavers"),
    ).withColumn("leave_rate", safe_ratio(F.col("leavers"), F.col("employees")))


def rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, leavers and leaving rate for each level of each factor."""
    return rates_by_factor(settled(spark, data_dir), FACTORS)


RATE_BY_FACTOR_SQL = f"""WITH {SETTLED_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS factor, CAST({f} AS VARCHAR) AS level, Attrition FROM settled" for f in FACTORS)})
SELECT factor, level, count(*)::BIGINT AS employees,
  count(*) FILTER (WHERE Attrition = 'Yes')::BIGINT AS leavers,
  (count(*) FILTER (WHERE Attrition = 'Yes'))::DOUBLE / count(*) AS leave_rate
FROM long GROUP BY factor, level"""


def label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric field with leaving (1/0)."""
    return correlations_with_leaving(settled(spark, data_dir), HR_NUMERIC_FIELDS)


LABEL_CORRELATION_SQL = f"""WITH {SETTLED_CTE},
long AS (
  {" UNION ALL ".join(f"SELECT '{f}' AS column_name, CAST({f} AS DOUBLE) AS x, CASE WHEN Attrition = 'Yes' THEN 1.0 ELSE 0.0 END AS y FROM settled" for f in HR_NUMERIC_FIELDS)})
SELECT column_name,
  CASE WHEN count(*) < 2 OR stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
       ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation,
  count(*)::BIGINT AS employees
FROM long GROUP BY column_name"""


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leavers, stayers and the majority-class rate of the HR data and the
    new labelled batch (one row per batch employee with a usable label)."""
    hr_part = settled(spark, data_dir).select(is_leaver().alias("__left"))
    batch = read_table(spark, data_dir, "retrain_batch")
    batch_part = (batch.select("EmployeeNumber", encode_label("Attrition").alias("__label"))
                  .where(F.col("__label").isNotNull())
                  .dropDuplicates(["EmployeeNumber"])
                  .select((F.col("__label") == 1.0).alias("__left")))

    def summary(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("employees"), F.count_if("__left").alias("leavers")) \
            .select(F.lit(name).alias("table_name"),
                    F.col("employees").cast("bigint"), F.col("leavers").cast("bigint"),
                    safe_ratio(F.col("leavers"), F.col("employees")).alias("leave_rate"),
                    safe_ratio(F.greatest(F.col("leavers"), F.col("employees") - F.col("leavers")),
                               F.col("employees")).alias("majority_rate"))

    return summary("hr_employees", hr_part).unionByName(summary("retrain_batch", batch_part))


CLASS_BALANCE_SQL = f"""WITH {SETTLED_CTE},
parts AS (
  SELECT 'hr_employees' AS table_name, count(*) AS employees,
    count(*) FILTER (WHERE Attrition = 'Yes') AS leavers FROM settled
  UNION ALL
  SELECT 'retrain_batch', count(*), count(*) FILTER (WHERE label = 1.0) FROM (
    SELECT DISTINCT EmployeeNumber,
      CASE WHEN Attrition IN ('Yes', '1') THEN 1.0 WHEN Attrition IN ('No', '0') THEN 0.0 END AS label
    FROM retrain_batch) b WHERE label IS NOT NULL)
SELECT table_name, employees::BIGINT AS employees, leavers::BIGINT AS leavers,
  CASE WHEN employees > 0 THEN leavers::DOUBLE / employees END AS leave_rate,
  CASE WHEN employees > 0 THEN greatest(leavers, employees - leavers)::DOUBLE / employees END AS majority_rate
FROM parts"""


def attrition_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, leavers and leaving rate per department, names as given."""
    return _rates(settled(spark, data_dir), "Department")


def _rate_sql(select_key: str, key_name: str) -> str:
    return f"""WITH {SETTLED_CTE}
SELECT {select_key} AS {key_name}, count(*)::BIGINT AS employees,
  count(*) FILTER (WHERE Attrition = 'Yes')::BIGINT AS leavers,
  (count(*) FILTER (WHERE Attrition = 'Yes'))::DOUBLE / count(*) AS leave_rate
FROM settled GROUP BY 1"""


ATTRITION_RATE_BY_DEPARTMENT_SQL = _rate_sql("Department", "Department")


def attrition_by_overtime_and_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaving rate per (OverTime, BusinessTravel), with subtotals for each
    and a grand total (NULL meaning 'all'), in one cube aggregation."""
    s = settled(spark, data_dir)
    return s.cube("OverTime", "BusinessTravel").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if(is_leaver()).cast("bigint").alias("leavers"),
    ).withColumn("leave_rate", safe_ratio(F.col("leavers"), F.col("employees")))


ATTRITION_BY_OVERTIME_AND_TRAVEL_SQL = f"""WITH {SETTLED_CTE}
SELECT OverTime, BusinessTravel, count(*)::BIGINT AS employees,
  count(*) FILTER (WHERE Attrition = 'Yes')::BIGINT AS leavers,
  (count(*) FILTER (WHERE Attrition = 'Yes'))::DOUBLE / count(*) AS leave_rate
FROM settled GROUP BY CUBE (OverTime, BusinessTravel)"""


def attrition_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(settled(spark, data_dir).withColumn("age_band", age_band()), "age_band")


ATTRITION_RATE_BY_AGE_BAND_SQL = _rate_sql(
    "CASE WHEN Age < 25 THEN 'under 25' WHEN Age < 35 THEN '25-34' WHEN Age < 45 THEN '35-44' "
    "WHEN Age < 55 THEN '45-54' ELSE '55 and over' END", "age_band")


def attrition_rate_by_income_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(settled(spark, data_dir).withColumn("income_band", income_band()), "income_band")


ATTRITION_RATE_BY_INCOME_BAND_SQL = _rate_sql(
    "CASE WHEN MonthlyIncome < 3000 THEN 'under 3000' WHEN MonthlyIncome < 6000 THEN '3000-5999' "
    "WHEN MonthlyIncome < 10000 THEN '6000-9999' ELSE '10000 and over' END", "income_band")


def attrition_rate_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rates(settled(spark, data_dir).withColumn("tenure_band", tenure_band()), "tenure_band")


ATTRITION_RATE_BY_TENURE_BAND_SQL = _rate_sql(
    "CASE WHEN YearsAtCompany < 2 THEN 'under 2' WHEN YearsAtCompany < 5 THEN '2-4' "
    "WHEN YearsAtCompany < 10 THEN '5-9' WHEN YearsAtCompany < 20 THEN '10-19' ELSE '20 and over' END",
    "tenure_band")


def income_quantiles_by_job_level_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of MonthlyIncome per JobLevel (Greenwald-Khanna
    sketches merged across tasks; error well within 1% of rank)."""
    qs = [0.25, 0.5, 0.75]
    s = settled(spark, data_dir)
    per_level = s.groupBy("JobLevel").agg(
        F.percentile_approx("MonthlyIncome", qs, 10000).alias("__q"))
    return per_level.select(
        "JobLevel",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                              F.col("__q").alias("monthly_income"))))


