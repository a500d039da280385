"""Ordering operators that stay distributed.

``top_k_per_group`` relies on Spark's window group limit: each task keeps
only its own top k per group before the shuffle, so a group holding a third
of all rows sends k rows per task, not all of them.

A global order (positions for equal-sized groups, running totals for curve
metrics) would normally need a window without a partition, which runs in one
task. Here the ordering column is first cut into value ranges at approximate
quantiles; each range is ordered in its own task, and a small table of range
totals (one row per range, a bounded size) supplies each range's offset.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_RANGES = 256
_SPLITTABLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by the
    later ordering columns), with the rank as an int column."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def _ranges(df: DataFrame, order_col: str, ranges: int) -> DataFrame:
    probs = [i / ranges for i in range(1, ranges)]
    cuts = [float(c) for c in df.stat.approxQuantile(order_col, probs, 1.0 / (4 * ranges))] \
        if ranges > 1 else []
    cuts = [c for c in cuts if math.isfinite(c)]
    # A value cut at more than once holds several ranges' worth of rows; a
    # split just above it gives it a range of its own.
    heavy = {c for c in cuts if cuts.count(c) > 1}
    inner = sorted(set(cuts) | {math.nextafter(c, math.inf) for c in heavy}) or [0.0]
    splits = [float("-inf"), *inner, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="__order", outputCol="__range",
                            handleInvalid="keep")
    ranged = bucketizer.transform(df.withColumn("__order", F.col(order_col).cast("double")))
    # NULL sorts first ascending and last descending: a range below all others.
    return ranged.withColumn("__range", F.coalesce(F.col("__range"), F.lit(-1.0)))


def ordered_positions(df: DataFrame, order_col: str, tie_cols: list[str],
                      descending: bool = False, ranges: int = DEFAULT_RANGES,
                      tie_splits: int = 16) -> DataFrame:
    """Adds ``position`` (1-based, by ``order_col`` then ``tie_cols``) and
    ``total`` (row count) without a single-task window.

    A range holding one value only, with more than twice the rows of an even
    share, is cut again at approximate quantiles of the first (numeric)
    tie-break column: inside such a range rows are ordered by that column,
    so the cut keeps the order while a value shared by a large part of the
    table is spread over ``tie_splits`` tasks.
    """
    ranged = _ranges(df, order_col, ranges)
    stats = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"),
                                          F.min("__order").alias("__lo"), F.max("__order").alias("__hi"))
    tie = tie_cols[0] if tie_cols and isinstance(
        df.schema[tie_cols[0]].dataType, _SPLITTABLE) else None
    if tie is not None and tie_splits > 1:
        heavy = (stats.withColumn("__rows", F.sum("__size").over(Window.partitionBy(F.lit(0))))
                 .where((F.col("__lo") == F.col("__hi"))
                        & (F.col("__size") > 2 * F.col("__rows") / F.lit(ranges)))
                 .select("__range"))
        # One row of cut points per heavy range: at most `ranges` rows of
        # `tie_splits` values, a bounded table.
        probs = [i / tie_splits for i in range(1, tie_splits)]
        cuts = ranged.join(F.broadcast(heavy), "__range", "left_semi").groupBy("__range").agg(
            F.percentile_approx(F.col(tie).cast("double"), probs, 10000).alias("__cuts"))
        ranged = ranged.join(F.broadcast(cuts), "__range", "left").withColumn(
            "__sub", F.coalesce(F.size(F.filter("__cuts", lambda c: c <= F.col(tie).cast("double"))),
                                F.lit(0))).drop("__cuts")
    else:
        ranged = ranged.withColumn("__sub", F.lit(0))
    sizes = ranged.groupBy("__range", "__sub").agg(F.count(F.lit(1)).alias("__size"))
    range_order = [F.col("__range").desc(), F.col("__sub").asc()] if descending else \
        [F.col("__range").asc(), F.col("__sub").asc()]
    before = Window.orderBy(*range_order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    # At most (`ranges` + 2) * `tie_splits` rows: a proven bound, safe to broadcast.
    offsets = sizes.select(
        "__range", "__sub",
        F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"),
        F.sum("__size").over(everything).alias("total"))
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy("__range", "__sub").orderBy(key, *[F.col(c).asc() for c in tie_cols])
    placed = ranged.join(F.broadcast(offsets), ["__range", "__sub"])
    return (placed.withColumn("position", F.col("__offset") + F.row_number().over(inside))
            .drop("__range", "__sub", "__order", "__offset"))


def running_totals(df: DataFrame, order_col: str, value_cols: list[str], descending: bool = True,
                   ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Adds ``cum_<v>`` (sum of v over rows ordered at or before this row's
    value, ties included) and ``all_<v>`` (the grand total) for each v."""
    ranged = _ranges(df, order_col, ranges)
    sums = ranged.groupBy("__range").agg(*[F.sum(v).alias(f"__s_{v}") for v in value_cols])
    range_order = F.col("__range").desc() if descending else F.col("__range").asc()
    before = Window.orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = sums.select(
        "__range",
        *[F.coalesce(F.sum(f"__s_{v}").over(before), F.lit(0)).alias(f"__o_{v}") for v in value_cols],
        *[F.sum(f"__s_{v}").over(everything).alias(f"all_{v}") for v in value_cols])
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = (Window.partitionBy("__range").orderBy(key)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranged.join(F.broadcast(offsets), "__range")
    for v in value_cols:
        placed = placed.withColumn(f"cum_{v}", F.col(f"__o_{v}") + F.sum(v).over(inside))
    return placed.drop("__range", "__order", *[f"__o_{v}" for v in value_cols])


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """Group number 1..groups of a 1-based position among ``total`` rows:
    group sizes differ by at most one and larger groups come first."""
    small = F.floor(total / groups)
    extra = total % groups
    big_span = extra * (small + 1)
    in_big = F.ceil(position / (small + 1))
    in_small = extra + F.ceil((position - big_span) / small)
    return F.when(position <= big_span, in_big).otherwise(in_small).cast("int")
