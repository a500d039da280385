"""Training the leaving forest on settled employees.

Splits are by key, never by row, so an employee is only ever on one side:
test employees have an EmployeeNumber divisible by 5, and training employees
are cut into three cross-validation folds by EmployeeNumber modulo 3. The
feature transform is fitted on training rows only.

A forest depends on how its input is partitioned (bootstrap samples are
drawn per partition). Fitting data is therefore laid out in a fixed number
of hash partitions by key and sorted within them, which makes a fit depend
only on the rows, the seed and the settings, not on the cluster's layout.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.labels import leaver_label
from workforce.ml.features import FEATURES, fit_features
from workforce.schema import SCORING_FORM, ScoringForm

KEY = "EmployeeNumber"
LABEL = "label"
TEST_MODULUS = 5
FOLDS = 3


@dataclass(frozen=True)
class ForestSettings:
    """Settings of one forest; ``name`` describes them in reports."""

    num_trees: int = 60
    max_depth: int = 6
    min_instances_per_node: int = 5
    feature_subset: str = "sqrt"
    seed: int = 42

    @property
    def name(self) -> str:
        return (f"numTrees={self.num_trees},maxDepth={self.max_depth},"
                f"minInstancesPerNode={self.min_instances_per_node},"
                f"featureSubsetStrategy={self.feature_subset}")

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            featuresCol=FEATURES, labelCol=LABEL, numTrees=self.num_trees, maxDepth=self.max_depth,
            minInstancesPerNode=self.min_instances_per_node,
            featureSubsetStrategy=self.feature_subset, seed=self.seed)


def settings_of(forest: RandomForestClassificationModel) -> ForestSettings:
    """The settings that a fitted, perhaps reloaded, forest was made with."""
    return ForestSettings(forest.getNumTrees, forest.getMaxDepth(), forest.getMinInstancesPerNode(),
                          forest.getFeatureSubsetStrategy(), forest.getSeed())


DEFAULT_SETTINGS = ForestSettings()

# Candidates compared by cross-validation, in order of preference on ties.
CANDIDATES: tuple[ForestSettings, ...] = (
    ForestSettings(num_trees=40, max_depth=4),
    ForestSettings(num_trees=60, max_depth=6),
)

# Fitting rows are laid out in at least this many hash partitions, and in
# more (a power of two) when there are more than this many rows per partition.
FIT_PARTITIONS = 16
ROWS_PER_FIT_PARTITION = 250_000


def fit_partitions(rows: int) -> int:
    """Partitions for ``rows`` fitting rows: a function of the input alone, so
    the layout, and with it the fit, does not depend on the cluster."""
    needed = math.ceil(max(rows, 1) / ROWS_PER_FIT_PARTITION)
    return max(FIT_PARTITIONS, 1 << max(0, math.ceil(math.log2(needed))))


def split_of(key: str = KEY) -> Column:
    """'test' for keys divisible by 5, else 'train'."""
    return F.when(F.col(key) % TEST_MODULUS == 0, F.lit("test")).otherwise(F.lit("train"))


def fold_of(key: str = KEY) -> Column:
    return (F.col(key) % FOLDS).cast("int")


def labelled(settled: DataFrame) -> DataFrame:
    """Settled employees with the training ``label`` and their ``split``."""
    return settled.withColumn(LABEL, leaver_label("Attrition")).withColumn("split", split_of())


def fit_layout(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Fixed partitioning and order, so a fit is repeatable."""
    return df.repartition(partitions, KEY).sortWithinPartitions(KEY)


@dataclass
class TrainedModel:
    transform: PipelineModel
    forest: RandomForestClassificationModel
    settings: ForestSettings


def train_forest(train_rows: DataFrame, settings: ForestSettings = DEFAULT_SETTINGS,
                 partitions: int | None = None, form: ScoringForm = SCORING_FORM) -> TrainedModel:
    """Fit the feature transform and a forest on labelled training rows."""
    partitions = partitions or fit_partitions(train_rows.count())
    layout = fit_layout(train_rows, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        transform = fit_features(layout, form)
        # A fit reads its rows several times; they are encoded once.
        features = transform.transform(layout).select(KEY, FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            forest = settings.estimator().fit(features)
        finally:
            features.unpersist()
    finally:
        layout.unpersist()
    return TrainedModel(transform, forest, settings)


def refit_forest(train_rows: DataFrame, transform: PipelineModel,
                 current: RandomForestClassificationModel,
                 partitions: int | None = None) -> RandomForestClassificationModel:
    """Fit a new forest with the current forest's settings on rows encoded by
    a frozen transform. A fitted model cannot be refitted itself, so a fresh
    estimator is built from the model's own parameter values."""
    estimator = RandomForestClassifier()
    values = {p.name: v for p, v in current.extractParamMap().items() if estimator.hasParam(p.name)}
    estimator = estimator.setParams(**values)
    layout = fit_layout(train_rows, partitions or fit_partitions(train_rows.count()))
    features = transform.transform(layout).select(KEY, FEATURES, LABEL)
    return estimator.setFeaturesCol(FEATURES).setLabelCol(LABEL).fit(features)


def cross_validate(train_rows: DataFrame, candidates=CANDIDATES,
                   partitions: int | None = None, parallelism: int | None = None):
    """Mean held-out ROC area of each candidate over the key-based folds.

    For every fold the feature transform is fitted on the other folds and
    all rows are encoded once; each candidate is then fitted on the other
    folds' rows and scores the fold's. The fits are independent Spark jobs,
    submitted concurrently from driver threads: the candidates of
    ``parallelism`` folds at once. By default that is all folds, so small
    fits overlap instead of queueing, but one fold when the rows need more
    than the least number of partitions, as each fit then fills the cluster
    and keeps its own copy of the rows. Returns (mean areas in candidate
    order, index of the best candidate); ties go to the earlier candidate.
    """
    from workforce.ml.evaluation import curve_areas
    from workforce.ml.scoring import score_encoded

    partitions = partitions or fit_partitions(train_rows.count())
    rows = fit_layout(train_rows.withColumn("fold", fold_of()), partitions) \
        .persist(StorageLevel.MEMORY_AND_DISK)

    def held_out_areas(fold: int) -> list[float | None]:
        held_out = F.col("fold") == fold
        # Without a fold, the rows keep the partitions and order of fit_layout.
        transform = fit_features(rows.where(~held_out))
        encoded = transform.transform(rows).select("fold", FEATURES, LABEL).persist(StorageLevel.MEMORY_AND_DISK)

        def area(settings: ForestSettings) -> float | None:
            forest = settings.estimator().fit(encoded.where(~held_out))
            # The curve reads the scores several times.
            scored = score_encoded(encoded.where(held_out), forest, [LABEL]).select("risk", LABEL).persist()
            try:
                return curve_areas(scored, "risk", LABEL).first()["roc_auc"]
            finally:
                scored.unpersist()

        try:
            with ThreadPoolExecutor(max_workers=len(candidates)) as pool:
                return list(pool.map(area, candidates))
        finally:
            encoded.unpersist()

    at_once = parallelism or (FOLDS if partitions <= FIT_PARTITIONS else 1)
    try:
        with ThreadPoolExecutor(max_workers=at_once) as pool:
            areas = list(pool.map(held_out_areas, range(FOLDS)))
    finally:
        rows.unpersist()
    means = []
    for c in range(len(candidates)):
        values = [of_fold[c] for of_fold in areas if of_fold[c] is not None]
        means.append(sum(values) / len(values) if values else float("nan"))
    best = max(range(len(candidates)),
               key=lambda i: (means[i] if means[i] == means[i] else float("-inf"), -i))
    return means, best
