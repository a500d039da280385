"""Saved feature transform and forest.

A model store keeps each trained version in its own folder (``transform``
and ``forest`` beside each other). Promotions are appended to a log and the
latest one names the current version; an append either commits whole or not
at all, so a failure while promoting never leaves the store without a
current model. New versions are written first and become current only when
promoted, so a failed or worse refit never replaces the working model.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from workforce.ml.training import TrainedModel


def load_transform(folder: str) -> PipelineModel:
    return PipelineModel.load(f"{folder}/transform")


def load_forest(folder: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(f"{folder}/forest")


class ModelStore:
    """Versions under ``root/versions/<id>``; the promotion log in ``root/promotions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        return f"{self.root}/versions/{uuid.uuid4().hex[:12]}"

    def add(self, transform: PipelineModel, forest: RandomForestClassificationModel,
            transform_folder: str | None = None) -> str:
        """Write a version; a frozen transform may be shared by pointing at
        the folder it was loaded from."""
        folder = self.new_version()
        forest.write().overwrite().save(f"{folder}/forest")
        source = transform_folder or folder
        if transform_folder is None:
            transform.write().overwrite().save(f"{folder}/transform")
        (self.spark.createDataFrame([(folder, source)], "version string, transform_from string")
         .write.mode("overwrite").parquet(f"{folder}/_manifest"))
        return folder

    def promote(self, folder: str) -> None:
        (self.spark.createDataFrame([(folder,)], "version string")
         .withColumn("promoted_at", F.current_timestamp())
         .withColumn("sequence", F.lit(time.time_ns()))
         .write.mode("append").parquet(f"{self.root}/promotions"))

    def current(self) -> str:
        log = self.spark.read.parquet(f"{self.root}/promotions")
        return log.orderBy(F.col("sequence").desc()).select("version").first()[0]

    def load(self, folder: str | None = None) -> tuple[PipelineModel, RandomForestClassificationModel]:
        folder = folder or self.current()
        source = self.spark.read.parquet(f"{folder}/_manifest").first()["transform_from"]
        return load_transform(source), load_forest(folder)
