"""Scoring requests as they arrive.

The saved transform and forest are loaded once by the caller and applied to
the stream as ordinary transformations, so each trigger scores its new
requests in parallel with no per-request model loading. Valid requests are
scored and invalid ones, with their violations, set aside in one pass per
trigger; a restart neither loses nor rescores requests.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from workforce.ml.scoring import score
from workforce.operators.form import validate
from workforce.sources.tables import read_existing
from workforce.streaming.runner import start


def score_requests(stream: DataFrame, transform: PipelineModel,
                   forest: RandomForestClassificationModel, folder: str,
                   dedupe_within: str | None = None,
                   available_now: bool = True) -> list[StreamingQuery]:
    """One query: repeated request_ids are dropped across triggers, then each
    trigger's requests are validated once and written to ``folder/scored``
    (valid, scored) and ``folder/quarantine`` (invalid, with violations),
    each in a folder named after the trigger's batch id. A trigger replayed
    after a failure overwrites its own folders, so no request is lost,
    doubled or rescored."""
    s = stream
    keys = ["request_id"]
    if dedupe_within:
        s = s.withWatermark("requested_at", dedupe_within)
        keys.append("requested_at")
    checked = validate(s.dropDuplicates(keys))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            good = batch.where(F.col("valid"))
            scored = score(good, transform, forest, ["request_id", "EmployeeNumber"]).select(
                "request_id", "EmployeeNumber", "risk", "prediction")
            scored.write.mode("overwrite").parquet(f"{folder}/scored/batch={batch_id}")
            batch.where(~F.col("valid")).drop("valid") \
                .write.mode("overwrite").parquet(f"{folder}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    return [start(checked, f"{folder}/_checkpoints/requests", foreach_batch=write,
                  available_now=available_now)]


def read_scored(spark, folder: str) -> DataFrame:
    """All scored requests written by :func:`score_requests`."""
    scored = read_existing(spark, f"{folder}/scored")
    if scored is None:
        return spark.createDataFrame([], "request_id bigint, EmployeeNumber bigint, risk double, "
                                         "prediction string")
    return scored.drop("batch")
