"""Exact column references, safe for names with dots, spaces or slashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def float_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))}


def every_name(found: DataFrame, names: Iterable[str]) -> DataFrame:
    """A result per column name, with a row for each of ``names`` even where
    there was no input to find one in."""
    listed = found.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("column_name"))
    return listed.join(found, "column_name", "left")
