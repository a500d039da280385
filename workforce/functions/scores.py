"""A fixed, rule-based leaving score.

It stands in for a model wherever metrics must be checked exactly: overtime,
low job satisfaction, low income and youth each add points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points per risk sign, and the score from which the rule predicts leaving.
OVERTIME_POINTS = 30
LOW_SATISFACTION_POINTS = 20
LOW_INCOME_POINTS = 20
YOUTH_POINTS = 15
LOW_INCOME_BELOW = 5000
YOUTH_BELOW = 30
RULE_THRESHOLD = 45


def rule_score() -> Column:
    """Integer score of the four risk signs; a NULL input adds nothing."""
    def points(cond: Column, n: int) -> Column:
        return F.when(cond, F.lit(n)).otherwise(F.lit(0))

    return (points(F.col("OverTime") == "Yes", OVERTIME_POINTS)
            + points(F.col("JobSatisfaction") == 1, LOW_SATISFACTION_POINTS)
            + points(F.col("MonthlyIncome") < LOW_INCOME_BELOW, LOW_INCOME_POINTS)
            + points(F.col("Age") < YOUTH_BELOW, YOUTH_POINTS)).cast("int")
