"""As-of joins: each row with what was on record at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workforce.operators.columns import col

#: History of one key within such a span is searched together.
SPAN = "day"


def latest_before(rows: DataFrame, history: DataFrame, *, key: str, at: str, history_key: str, history_at: str,
                  values: Sequence[str]) -> DataFrame:
    """The columns of ``rows`` with ``history_at`` and ``values`` of the latest
    record of ``history`` that has the same key and an earlier time, or NULLs.

    Records at one time are told apart by ``values``, in order: the greatest
    counts. Rows without a key or time match nothing and stay; repeated rows
    stay repeated.

    A window over the records of a key and day finds the latest record of the
    same day; one over the days, with a row each, that of the days before. So
    a key with any number of records spreads over as many tasks as it has days.
    Both start from one shuffle by key and day, and only the days that ``rows``
    ask about are joined back.
    """
    record = F.struct(*[col(c) for c in (history_at, *values)])
    known = history.where(col(history_key).isNotNull() & col(history_at).isNotNull()).select(
        col(history_key).alias("__key"), F.date_trunc(SPAN, col(history_at)).alias("__span"), record.alias("__record"))
    usable = col(key).isNotNull() & col(at).isNotNull()
    asked = rows.where(usable).select(
        col(key).alias("__key"), F.date_trunc(SPAN, col(at)).alias("__span"), F.struct(*[col(c) for c in rows.columns]).alias("__row"))
    # Spark reuses the shuffle if both sides of the join below need the same
    # rows and columns of it: hence this filter, which the join implies for one.
    both = (known.unionByName(asked, allowMissingColumns=True).where(F.col("__span").isNotNull())
            .repartition("__key", "__span"))
    time = F.coalesce(F.col("__record")[history_at], F.col("__row")[at])
    # At one time the row stands first: it only sees what was recorded before.
    within = (Window.partitionBy("__key", "__span").orderBy(time, F.col("__row").isNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy("__key").orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("__key", "__span").agg(F.max("__record").alias("__last"), F.bool_or(F.col("__row").isNotNull()).alias("__asked"))
    carried = days.withColumn("__carried", F.max("__last").over(earlier)).where("__asked").drop("__last", "__asked")
    found = (both.withColumn("__near", F.max("__record").over(within)).where(F.col("__row").isNotNull())
             .join(carried, ["__key", "__span"]).withColumn("__found", F.coalesce("__near", "__carried")))
    matched = found.select("__row.*", *[F.col("__found")[c].alias(c) for c in (history_at, *values)])
    return matched.unionByName(rows.where(~usable), allowMissingColumns=True)
