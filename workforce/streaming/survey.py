"""Streaming satisfaction per team, counting each response once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce.streaming.runner import replace_result, start


def team_share(stream: DataFrame, folder: str, dedupe_within: str | None = None,
               available_now: bool = True) -> StreamingQuery:
    """Per team value (exact text; NULL its own group): distinct responses,
    mean rating and share satisfied. Repeated response_ids are dropped
    across triggers; ``dedupe_within`` may bound that state by submission
    time, since copies of a response share it."""
    s = stream
    keys = ["response_id"]
    if dedupe_within:
        s = s.withWatermark("submitted_at", dedupe_within)
        keys.append("submitted_at")
    once = s.dropDuplicates(keys)
    totals = once.groupBy("team").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.avg("rating").alias("mean_rating"),
        F.avg("satisfied").alias("satisfied_share"))
    return start(totals, f"{folder}/_checkpoints/teams", mode="complete",
                 foreach_batch=replace_result(f"{folder}/teams"), available_now=available_now)
