"""The feature transform: 21 scoring fields to one scaled vector.

Integer fields enter as they are. Each text field is indexed by descending
frequency (ties by value) and one-hot encoded; a value never seen while
fitting gets no slot and encodes as all zeros. Every slot is then divided by
its sample standard deviation, without centring. All statistics are
computed by distributed aggregations over the fitting rows; the label is
never used, so the transform also works on records without one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame

from workforce.schema import SCORING_FORM, ScoringForm

FEATURES = "scaled_features"


def feature_stages(form: ScoringForm = SCORING_FORM) -> list:
    text = list(form.text_fields)
    indexed = [f"{f}__index" for f in text]
    encoded = [f"{f}__onehot" for f in text]
    indexer = StringIndexer(inputCols=text, outputCols=indexed, stringOrderType="frequencyDesc",
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True)
    ordered = [f"{f}__onehot" if f in form.options else f for f in form.fields]
    assembler = VectorAssembler(inputCols=ordered, outputCol="features", handleInvalid="error")
    scaler = StandardScaler(inputCol="features", outputCol=FEATURES, withMean=False, withStd=True)
    return [indexer, encoder, assembler, scaler]


def feature_pipeline(form: ScoringForm = SCORING_FORM) -> Pipeline:
    return Pipeline(stages=feature_stages(form))


def fit_features(df: DataFrame, form: ScoringForm = SCORING_FORM) -> PipelineModel:
    """Learn categories and scales from ``df`` (complete rows only)."""
    return feature_pipeline(form).fit(df)


def slot_fields(transform: PipelineModel, form: ScoringForm = SCORING_FORM) -> list[str]:
    """The source field of every slot of the feature vector, in slot order."""
    indexer = transform.stages[0]
    sizes = {f: len(labels) for f, labels in zip(form.text_fields, indexer.labelsArray)}
    out: list[str] = []
    for f in form.fields:
        out += [f] * sizes.get(f, 1)
    return out
