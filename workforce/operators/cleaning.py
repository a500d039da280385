"""Cleaning staged rows: completeness, exact duplicates and quarantine.

A row is complete when no column is NULL and no float or double column is
NaN; empty and blank strings count as present. Completeness is one
``isNotNull`` test per column (plus ``isnan`` for floating columns) rather
than ``dropna()``: the per-column tests push down to Parquet and JDBC
scans, let the optimizer turn an outer join followed by the filter into an
inner join, and keep constraint propagation cheap on wide tables, where the
single ``AtLeastNNonNulls`` predicate of ``dropna()`` blows up planning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.operators.columns import col, float_columns


def is_complete(df: DataFrame, columns: list[str] | None = None) -> Column:
    """True when none of ``columns`` (default: all) is NULL or NaN."""
    names = list(columns) if columns is not None else df.columns
    floats = float_columns(df)
    tests = []
    for name in names:
        tests.append(col(name).isNotNull())
        if name in floats:
            tests.append(~F.isnan(col(name)))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with a value in every column."""
    return df.where(is_complete(df))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over all columns. NULLs match NULLs, NaN matches NaN and
    0.0 matches -0.0; text compares exactly. Partial aggregation before the
    shuffle collapses copies map-side."""
    return df.dropDuplicates()


def clean_rows(df: DataFrame) -> DataFrame:
    """Distinct complete rows: what every staged table goes through."""
    return dedupe_rows(drop_incomplete(df))


def missing_columns(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Names of the NULL (or NaN) columns of a row, in table order."""
    names = list(columns) if columns is not None else df.columns
    floats = float_columns(df)
    flags = []
    for name in names:
        missing = col(name).isNull()
        if name in floats:
            missing = missing | F.isnan(col(name))
        flags.append(F.when(missing, F.lit(name)))
    return F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")


def quarantine_incomplete(df: DataFrame, keep_rows: bool = False) -> DataFrame:
    """One row per distinct incomplete row, with ``missing_columns`` and
    ``copies`` (how often the row occurs). With ``keep_rows`` every column of
    the row is kept, for a quarantine table; otherwise only the first column
    (the key) is."""
    bad = df.where(~is_complete(df))
    grouped = bad.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    flagged = grouped.withColumn("missing_columns", missing_columns(df))
    head = df.columns if keep_rows else df.columns[:1]
    return flagged.select(*[col(c) for c in head], "missing_columns", "copies")
