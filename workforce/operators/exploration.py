"""Exploration of leaving: rates per factor level and correlations.

Both take one row per person (settled employees) and turn each row into one
(factor, value) cell per factor, so every factor is summarised by a single
grouped aggregation with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import is_leaver
from workforce.functions.numeric import safe_ratio
from workforce.operators.columns import col, every_name


def rates_by_factor(people: DataFrame, factors, label: str = "Attrition") -> DataFrame:
    """Per factor and level (as text): employees, leavers, leave_rate."""
    cells = F.array(*[F.struct(F.lit(f).alias("factor"), col(f).cast("string").alias("level"))
                      for f in factors])
    long = people.select(F.inline(cells), is_leaver(label).alias("__left"))
    return long.groupBy("factor", "level").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if("__left").cast("bigint").alias("leavers"),
    ).withColumn("leave_rate", safe_ratio(F.col("leavers"), F.col("employees")))


def correlations_with_leaving(people: DataFrame, fields, label: str = "Attrition") -> DataFrame:
    """Pearson correlation of each numeric field with leaving (1/0): NULL when
    either side has no deviation or fewer than two people exist."""
    cells = F.array(*[F.struct(F.lit(f).alias("column_name"), col(f).cast("double").alias("x"))
                      for f in fields])
    long = people.select(F.inline(cells), is_leaver(label).cast("double").alias("__y"))
    found = long.groupBy("column_name").agg(
        F.try_divide(F.covar_samp("x", "__y"), F.stddev_samp("x") * F.stddev_samp("__y")).alias("correlation"),
        F.count(F.lit(1)).cast("bigint").alias("employees"),
    )
    return every_name(found, fields).fillna(0, ["employees"])
