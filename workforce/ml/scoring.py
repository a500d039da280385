"""Scoring records with a fitted transform and forest.

Rows keep their identifying columns; risk is the forest's probability of
leaving (class 1.0) and prediction says 'Yes' when risk exceeds 0.5. The
transform and forest are loaded once and applied to whole tables or
streams; no per-record model loading or collection takes place.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.functions.labels import decode_prediction
from workforce.ml.features import FEATURES


def score(df: DataFrame, transform: PipelineModel, forest: RandomForestClassificationModel,
          keys: list[str], threshold: float = 0.5) -> DataFrame:
    """``keys`` + ``risk`` + ``prediction`` ('Yes' when risk > threshold) +
    ``predicted_class`` (the forest's own class)."""
    encoded = transform.transform(df).select(*dict.fromkeys([*keys, FEATURES]))
    return score_encoded(encoded, forest, keys, threshold)


def score_encoded(encoded: DataFrame, forest: RandomForestClassificationModel, keys: list[str],
                  threshold: float = 0.5) -> DataFrame:
    """:func:`score` for rows that the transform has already encoded."""
    scored = forest.transform(encoded)
    risk = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *keys,
        risk.alias("risk"),
        F.when(risk > F.lit(threshold), F.lit("Yes")).otherwise(F.lit("No")).alias("prediction"),
        decode_prediction(F.col("prediction")).alias("predicted_class"),
    )
