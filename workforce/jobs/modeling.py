"""Model jobs: weekly training, table scoring and monthly refitting.

Each job takes DataFrames and a :class:`~workforce.ml.artifacts.ModelStore`;
the saved transform and forest are loaded once per job and applied to whole
tables. Rejected rows are written, with their reasons, to a quarantine path.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.labels import encode_label
from workforce.ml.artifacts import ModelStore
from workforce.ml.evaluation import curve_areas
from workforce.ml.scoring import score
from workforce.ml.training import (
    CANDIDATES,
    DEFAULT_SETTINGS,
    ForestSettings,
    TEST_MODULUS,
    TrainedModel,
    cross_validate,
    labelled,
    refit_forest,
    settings_of,
    train_forest,
)
from workforce.operators.form import split_valid, validate
from workforce.operators.ranking import top_k_per_group
from workforce.operators.settled import settled_employees
from workforce.session import shared_root
from workforce.sources.sinks import write_table


@dataclass
class Training:
    model: TrainedModel
    store: ModelStore
    version: str


def train_and_save(spark: SparkSession, hr: DataFrame, store_root: str,
                   settings: ForestSettings = DEFAULT_SETTINGS) -> Training:
    """Fit the transform and forest on the settled training employees of
    ``hr``, save both as a new version and make it current."""
    rows = labelled(settled_employees(hr)).where(F.col("split") == "train")
    model = train_forest(rows, settings)
    store = ModelStore(spark, store_root)
    version = store.add(model.transform, model.forest)
    store.promote(version)
    return Training(model, store, version)


def publish_best(spark: SparkSession, hr: DataFrame, store_root: str,
                 candidates: Sequence[ForestSettings] = CANDIDATES) -> Training:
    """Choose the best candidate by cross-validation on the training
    employees of ``hr``, refit it on all of them and make it the store's
    current model. Until then, and if anything fails, the store goes on
    serving the model it had."""
    rows = labelled(settled_employees(hr)).where(F.col("split") == "train")
    _, best = cross_validate(rows, candidates)
    return train_and_save(spark, hr, store_root, candidates[best])


def weekly(spark: SparkSession, hr: DataFrame, store_root: str,
           settings: ForestSettings = DEFAULT_SETTINGS) -> tuple[Training, DataFrame]:
    """The weekly run: explore, fit features, train and save.

    Writes the column profile, the leaving rate per factor level and the
    correlations with leaving under the new version's ``exploration``
    folder, trains and saves the transform and forest, and returns the
    training together with a one-row summary of held-out figures.
    """
    from workforce.operators.exploration import correlations_with_leaving, rates_by_factor
    from workforce.operators.profile import profile_columns
    from workforce.schema import HR_NUMERIC_FIELDS, SCORING_FIELDS

    run = train_and_save(spark, hr, store_root, settings)
    people = settled_employees(hr)
    for name, table in (("profile_columns", profile_columns(hr)),
                        ("rate_by_factor", rates_by_factor(people, (*SCORING_FIELDS, "Education"))),
                        ("label_correlation", correlations_with_leaving(people, HR_NUMERIC_FIELDS))):
        write_table(table, f"{run.version}/exploration/{name}")
    return run, holdout_summary(run, hr)


def holdout_summary(run: Training, hr: DataFrame) -> DataFrame:
    """Held-out accuracy, majority-class rate and curve areas of a training."""
    test = labelled(settled_employees(hr)).where(F.col("split") == "test")
    shared_root(hr.sparkSession)
    scored = score(test, run.model.transform, run.model.forest, ["EmployeeNumber", "label"]).checkpoint()
    return curve_areas(scored, "risk", "label", cut=0.5).select(
        F.lit(run.version).alias("model_version"),
        F.lit(run.model.settings.name).alias("settings"),
        F.col("employees").alias("test_rows"), "accuracy", "majority_rate", "roc_auc", "pr_auc")


def score_requests(requests: DataFrame, store: ModelStore, quarantine: str,
                   keys: tuple[str, ...] = ("request_id", "EmployeeNumber")) -> DataFrame:
    """Score every distinct valid request with the current saved models;
    invalid requests go to ``quarantine`` with their violations. ``candidate``
    names the settings of the forest that scored."""
    transform, forest = store.load()
    # Keeping a ranked row of each key is cheaper than aggregating every column.
    distinct = top_k_per_group(requests, [keys[0]], [F.col(keys[0])], 1, "__copy").drop("__copy")
    good, bad = split_valid(distinct)
    write_table(bad, quarantine)
    return score(good, transform, forest, list(keys)).select(
        *keys, F.lit(settings_of(forest).name).alias("candidate"), "risk", "prediction")


def retrain(batch: DataFrame, store: ModelStore, quarantine: str,
            key: str = "EmployeeNumber") -> DataFrame:
    """Refit the forest on a new labelled batch with the current transform
    frozen and the current forest's settings. Current and refit are evaluated
    on the batch rows whose key is divisible by 5; the refit is saved as a
    new version and becomes current only if its ROC area is not lower.
    Returns one row per model with train and test sizes, accuracy,
    majority-class rate and ROC area."""
    spark = batch.sparkSession
    shared_root(spark)
    current_version = store.current()
    transform, current = store.load(current_version)
    checked = validate(batch.dropDuplicates([key])).withColumn("label", encode_label("Attrition"))
    ok = F.col("valid") & F.col("label").isNotNull()
    write_table(checked.where(~ok), quarantine)
    usable = checked.where(ok)
    train = usable.where(F.col(key) % TEST_MODULUS != 0)
    test = usable.where(F.col(key) % TEST_MODULUS == 0)
    refit = refit_forest(train, transform, current)
    n_train = train.count()

    def evaluated(name: str, forest) -> DataFrame:
        scored = score(test, transform, forest, [key, "label"]).checkpoint()
        return curve_areas(scored, "risk", "label", cut=0.5).select(
            F.lit(name).alias("model"), F.lit(n_train).cast("bigint").alias("train_rows"),
            F.col("employees").alias("test_rows"), "accuracy", "majority_rate", "roc_auc")

    # Two rows; collected once to decide the promotion and returned as a table.
    rows = evaluated("current", current).unionByName(evaluated("refit", refit)).collect()
    figures = {r["model"]: r["roc_auc"] for r in rows}
    candidate = store.add(transform, refit, transform_folder=_transform_folder(spark, store, current_version))
    better = figures.get("refit") is not None and (
        figures.get("current") is None or figures["refit"] >= figures["current"])
    if better:
        store.promote(candidate)
    return spark.createDataFrame(rows, "model string, train_rows bigint, test_rows bigint, "
                                       "accuracy double, majority_rate double, roc_auc double")


def _transform_folder(spark: SparkSession, store: ModelStore, version: str) -> str:
    return spark.read.parquet(f"{version}/_manifest").first()["transform_from"]
