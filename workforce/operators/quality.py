"""Data-quality reports over staged tables.

Every report aggregates before it joins: counts per key are combined map-side,
so a key holding a large share of the rows adds no skew to the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.numeric import sum_present
from workforce.operators.cleaning import is_complete
from workforce.operators.columns import col


def duplicate_summary(name: str, df: DataFrame) -> DataFrame:
    """One row: total rows, distinct rows, extra copies and how many distinct
    rows are complete. Distinctness treats NULL as NULL and NaN as NaN."""
    groups = (df.groupBy(*[col(c) for c in df.columns])
              .agg(F.count(F.lit(1)).alias("__n"))
              .select(F.col("__n"), is_complete(df).alias("__complete")))
    return groups.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        (F.coalesce(F.sum("__n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("__complete")).cast("bigint").alias("complete_distinct_rows"),
    )


def duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_summary` for each named table, one row per table."""
    parts = [duplicate_summary(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def conflicting_rows(df: DataFrame, key: str) -> DataFrame:
    """Keys with two or more distinct rows, how many, and which columns differ.

    A column differs when its values are not all equal across the distinct
    rows, NULL counting as different from any value.
    """
    others = [c for c in df.columns if c != key]
    distinct = df.dropDuplicates()
    aggs = [F.count(F.lit(1)).alias("distinct_rows")]
    for i, c in enumerate(others):
        aggs += [F.min(col(c)).alias(f"__lo{i}"), F.max(col(c)).alias(f"__hi{i}"),
                 F.count(col(c)).alias(f"__nn{i}")]
    per_key = distinct.groupBy(col(key)).agg(*aggs).where(F.col("distinct_rows") > 1)
    flags = []
    for i, c in enumerate(others):
        has_null = F.col(f"__nn{i}") < F.col("distinct_rows")
        has_value = F.col(f"__nn{i}") > 0
        differs = (has_null & has_value) | (F.col(f"__lo{i}") != F.col(f"__hi{i}"))
        flags.append(F.when(F.coalesce(differs, F.lit(False)), F.lit(c)))
    return per_key.select(col(key), F.col("distinct_rows").cast("bigint"),
                          F.array_compact(F.array(*flags)).alias("differing_columns"))


def orphan_absences(absences: DataFrame, hr: DataFrame, absence_key: str = "employee_id",
                    hr_key: str = "EmployeeNumber") -> DataFrame:
    """Per absence key that is NULL or names no HR employee: records and hours."""
    per_key = absences.groupBy(col(absence_key)).agg(
        F.count(F.lit(1)).alias("records"), sum_present("absence_hours").alias("hours"))
    known = hr.select(col(hr_key).alias("__key")).distinct()
    return per_key.join(known, per_key[absence_key] == known["__key"], "left_anti")


def keys_without_match(hr: DataFrame, absences: DataFrame, hr_key: str = "EmployeeNumber",
                       absence_key: str = "employee_id") -> DataFrame:
    """Distinct HR keys that no absence row names."""
    keys = hr.select(col(hr_key)).distinct()
    seen = absences.select(col(absence_key).alias("__key")).distinct()
    return keys.join(seen, keys[hr_key] == seen["__key"], "left_anti")
