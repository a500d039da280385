"""Column profiles for exploration.

All columns are profiled in one scan: each row is turned into one
(column, value) pair per column, and a single grouped aggregation computes
every statistic. Aggregates are partial, so the scan is combined map-side
and only per-column summaries (plus distinct values, when counted exactly)
cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workforce.operators.columns import col, every_name

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
            T.DecimalType)


def _is_numeric(f: T.StructField) -> bool:
    return isinstance(f.dataType, _NUMERIC)


def _missing(f: T.StructField):
    c = col(f.name)
    return c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c.isNull()


def profile_columns(df: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """One row per column: row_count, null_count, distinct_count, min_value,
    max_value, mean and stddev (sample; NULL below two values).

    NaN counts as missing in floating columns. Statistics describe numeric
    columns only and are NULL for text, dates and timestamps. With
    ``exact=False`` distinct values are counted with HyperLogLog++ at
    relative standard deviation ``rsd``.
    """
    cells = []
    for f in df.schema.fields:
        c = col(f.name)
        missing = _missing(f)
        floating = isinstance(f.dataType, (T.FloatType, T.DoubleType))
        value = c + F.lit(0.0) if floating else c  # -0.0 and 0.0 are one value
        # Exact counts compare the values themselves, as text; approximate
        # counts only need a 64-bit hash of each value.
        key = value.cast("string") if exact else F.xxhash64(value)
        number = F.when(~missing, c.cast("double")) if _is_numeric(f) else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(f.name).alias("column_name"), missing.alias("missing"),
                              F.when(~missing, key).alias("value"), number.alias("number")))
    long = df.select(F.inline(F.array(*cells)))
    distinct = F.count_distinct("value") if exact else F.approx_count_distinct("value", rsd)
    found = long.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_if("missing").cast("bigint").alias("null_count"),
        distinct.cast("bigint").alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("stddev"),
    )
    return every_name(found, df.columns).fillna(0, ["row_count", "null_count", "distinct_count"])
