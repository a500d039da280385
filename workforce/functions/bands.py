"""Reporting bands for age, income and tenure.

Values outside the form bounds fall into the outer bands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _band(c: Column, edges: list[tuple[int, str]], last: str) -> Column:
    expr = None
    for upper_exclusive, name in edges:
        cond = c < F.lit(upper_exclusive)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(last)))


def age_band(col: str = "Age") -> Column:
    return _band(F.col(col), [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54")],
                 "55 and over")


def income_band(col: str = "MonthlyIncome") -> Column:
    return _band(F.col(col), [(3000, "under 3000"), (6000, "3000-5999"), (10000, "6000-9999")],
                 "10000 and over")


def tenure_band(col: str = "YearsAtCompany") -> Column:
    return _band(F.col(col), [(2, "under 2"), (5, "2-4"), (10, "5-9"), (20, "10-19")],
                 "20 and over")
