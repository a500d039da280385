"""Settled employees: one trustworthy HR row per employee.

Analyses and models need one row per person. A settled employee has at
least one complete HR row, and all of their complete rows are identical
(exact copies collapse); employees whose complete rows disagree are left out
rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.operators.cleaning import drop_incomplete
from workforce.operators.columns import col


def settled_employees(hr: DataFrame, key: str = "EmployeeNumber") -> DataFrame:
    """One row per employee whose complete rows are all the same.

    Rows are grouped by the key once, comparing the smallest and the largest
    whole row of each group: they are equal exactly when the group holds one
    distinct row. Both are partial aggregates, combined before the shuffle,
    so an employee with very many rows costs no more than one with two.
    """
    complete = drop_incomplete(hr)
    others = [c for c in hr.columns if c != key]
    row = F.struct(*[col(c) for c in others])
    grouped = complete.groupBy(col(key)).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    kept = grouped.where(F.col("__lo") == F.col("__hi"))
    return kept.select(*[col(key) if c == key else F.col("__lo")[c].alias(c) for c in hr.columns])
