"""Daily summaries of who was absent, which can be merged for any period.

A summary is a sketch of a day's distinct employees. Merging the sketches of
several days counts someone absent on all of them once, and merging a day's
sketch with itself changes nothing, so repeated deliveries do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's registers: a relative error of 0.8%.
PRECISION = 14


def daily_summaries(absences: DataFrame) -> DataFrame:
    """``absence_date, people``: a sketch of each day's absent employees."""
    return (absences.where("employee_id IS NOT NULL AND absence_date IS NOT NULL").groupBy("absence_date")
            .agg(F.hll_sketch_agg("employee_id", F.lit(PRECISION)).alias("people")))


def merged(summaries: DataFrame) -> DataFrame:
    """One summary a day, of all that were stored for it."""
    return summaries.groupBy("absence_date").agg(F.hll_union_agg("people").alias("people"))


def absent_within(summaries: DataFrame, periods: tuple[int, ...]) -> DataFrame:
    """``absence_date`` and, for each period, ``last_<days>``: about how many
    people were absent in so many days up to that one.

    Summaries of 1, 2, 4 and more days are built from each other, and two of
    them that overlap cover a period. All days stand in one window; there is
    one row a day, however many people there are.
    """
    days = Window.orderBy("absence_date")
    ends = summaries.agg(F.min("absence_date").alias("first"), F.max("absence_date").alias("last")).where("first IS NOT NULL")
    calendar = ends.select(F.explode(F.sequence("first", "last")).alias("absence_date"))
    spans = calendar.join(summaries, "absence_date", "left").withColumn("span", F.col("people"))

    def with_earlier(days_before: int):
        earlier = F.lag("span", days_before).over(days) if days_before else F.col("span")
        return F.coalesce(F.hll_union("span", earlier), "span", earlier)

    length, found = 1, spans
    for period in sorted(periods):
        while 2 * length <= period:
            found = found.withColumn("span", with_earlier(length))
            length *= 2
        found = found.withColumn(f"last_{period}", F.hll_sketch_estimate(with_earlier(period - length)))
    return found.where("people IS NOT NULL").select("absence_date", *[f"last_{x}" for x in periods])
