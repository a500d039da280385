"""NULL- and NaN-aware numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(col: str | Column) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def sum_present(col: str | Column) -> Column:
    """Sum skipping NULL and NaN; 0.0 when nothing is left."""
    return F.coalesce(F.sum(present(col)), F.lit(0.0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
