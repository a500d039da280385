"""Model queries: feature fitting, forest training and selection, factor
ranking, risk reports, scoring and retraining.

A fitted model is kept for the rest of the Spark application, keyed by the
data folder and the forest settings, so reports built on the same model do
not refit it; every fit is saved to the shared folder as it is made.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.bands import age_band
from workforce.functions.numeric import safe_ratio
from workforce.jobs import modeling as model_jobs
from workforce.ml.artifacts import ModelStore
from workforce.ml.evaluation import curve_areas
from workforce.ml.features import FEATURES, fit_features as fit_transform, slot_fields
from workforce.ml.scoring import score
from workforce.ml.training import (
    CANDIDATES,
    DEFAULT_SETTINGS,
    ForestSettings,
    TrainedModel,
    cross_validate,
    labelled,
)
from workforce.operators.form import validate
from workforce.operators.ranking import equal_groups, ordered_positions, top_k_per_group
from workforce.plans.inputs import SETTLED_CTE, hr, settled
from workforce.schema import SCORING_FORM, SCORING_FIELDS
from workforce.session import fresh_folder, shared_root
from workforce.sources.sinks import files_id
from workforce.sources.tables import read_table

_MODELS: dict[tuple, tuple[TrainedModel, ModelStore, str]] = {}


def trained_model(spark: SparkSession, data_dir: str,
                  settings: ForestSettings = DEFAULT_SETTINGS) -> tuple[TrainedModel, ModelStore, str]:
    """The forest trained on the training employees of ``data_dir``, saved
    in a model store and promoted there as the current version. Trained once
    for as long as the table's files stay the same."""
    rows = hr(spark, data_dir)
    key = (spark.sparkContext.applicationId, files_id(rows), settings)
    if key not in _MODELS:
        run = model_jobs.train_and_save(spark, rows, fresh_folder(spark, "models"), settings)
        _MODELS[key] = (run.model, run.store, run.version)
    return _MODELS[key]


def _risks(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = trained_model(spark, data_dir)
    rows = labelled(settled(spark, data_dir))
    scored = score(rows, model.transform, model.forest, ["EmployeeNumber", "Department", "Attrition",
                                                         "Age", "MaritalStatus", "label", "split"])
    return scored


def fit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled feature vector of every settled employee, from a transform
    fitted on training employees, saved, and reloaded before use."""
    s = settled(spark, data_dir)
    train = s.where(F.col("EmployeeNumber") % 5 != 0)
    transform = fit_transform(train)
    folder = fresh_folder(spark, "transform")
    transform.write().overwrite().save(folder)
    reloaded = PipelineModel.load(folder)
    out = reloaded.transform(s.drop("Attrition"))
    return out.select("EmployeeNumber", vector_to_array(F.col(FEATURES)).alias("scaled_features"))


def _fit_features_sql() -> str:
    C = SCORING_FORM
    parts, stats = [], []
    for f in C.fields:
        if f in C.bounds:
            stats.append(f"(SELECT stddev_samp({f}) FROM fit) AS sd_{f}")
            parts.append(f"[CASE WHEN coalesce(sd_{f}, 0) = 0 THEN 0.0 ELSE {f} / sd_{f} END]")
        else:
            # Categories by descending frequency, ties by value; an indicator's
            # sample deviation follows from its count.
            stats.append(
                f"(SELECT list({{'v': v, 'sd': CASE WHEN m < 2 THEN 0.0 ELSE sqrt(k * (m - k) / (m * (m - 1.0))) END}}"
                f" ORDER BY k DESC, v) FROM (SELECT {f} AS v, count(*) AS k, (SELECT count(*) FROM fit) AS m"
                f" FROM fit GROUP BY {f}) c) AS cats_{f}")
            parts.append(f"list_transform(cats_{f}, lambda c: CASE WHEN c.sd = 0 THEN 0.0 "
                         f"WHEN {f} = c.v THEN 1.0 / c.sd ELSE 0.0 END)")
    return (f"WITH {SETTLED_CTE},\nfit AS (SELECT * FROM settled WHERE EmployeeNumber % 5 <> 0),\n"
            f"st AS (SELECT {', '.join(stats)})\n"
            f"SELECT EmployeeNumber, CAST(list_concat({', '.join(parts)}) AS DOUBLE[]) AS scaled_features "
            f"FROM settled, st")


FIT_FEATURES_SQL = _fit_features_sql()


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the forest trained on training employees."""
    r = _risks(spark, data_dir).where(F.col("split") == "test")
    return r.select("EmployeeNumber", "label", "risk", "prediction")


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of leaving of every settled employee, with their split."""
    return _risks(spark, data_dir).select("EmployeeNumber", "split", "risk", "prediction")


def top_risk_by_department(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The current employees most at risk of leaving in each department."""
    current = _risks(spark, data_dir).where(F.col("Attrition") == "No")
    ranked = top_k_per_group(current, ["Department"],
                             [F.col("risk").desc(), F.col("EmployeeNumber").asc()], top)
    return ranked.select("Department", "rank", "EmployeeNumber", "risk")


def department_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: headcount, actual leavers, mean risk, predicted leavers."""
    return _risks(spark, data_dir).groupBy("Department").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("actual_leavers"),
        F.avg("risk").alias("mean_risk"),
        F.count_if(F.col("risk") > 0.5).cast("bigint").alias("predicted_leavers"))


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean risk against observed leaving in ten equal-sized groups of
    held-out employees ordered by risk."""
    test = _risks(spark, data_dir).where(F.col("split") == "test").select("EmployeeNumber", "risk", "label")
    # The ordering reads the scored rows several times; a checkpoint in the
    # shared folder scores them once and cuts the lineage.
    shared_root(spark)
    placed = ordered_positions(test.checkpoint(), "risk", ["EmployeeNumber"])
    grouped = placed.withColumn("decile", equal_groups(F.col("position"), F.col("total"), 10))
    return grouped.groupBy("decile").agg(
        F.count(F.lit(1)).cast("bigint").alias("employees"),
        F.avg("risk").alias("mean_risk"),
        F.avg("label").alias("observed_rate"))


def model_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy, majority-class rate and curve areas of the forest."""
    shared_root(spark)
    test = _risks(spark, data_dir).where(F.col("split") == "test").select("risk", "label").checkpoint()
    return curve_areas(test, "risk", "label", cut=0.5).select(
        F.col("employees").alias("test_rows"), "accuracy", "majority_rate", "roc_auc", "pr_auc")


def model_errors_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error rates per age band and marital status, to show whether
    the forest treats groups of people unequally."""
    test = _risks(spark, data_dir).where(F.col("split") == "test")
    groups = F.array(F.struct(F.lit("Age").alias("factor"), age_band().alias("level")),
                     F.struct(F.lit("MaritalStatus").alias("factor"), F.col("MaritalStatus").alias("level")))
    left, flagged = F.col("label") == 1.0, F.col("prediction") == "Yes"
    return (test.withColumn("group", F.explode(groups)).groupBy("group.factor", "group.level")
            .agg(F.count(F.lit(1)).alias("employees"), F.count_if(left).alias("leavers"),
                 F.count_if(flagged).alias("flagged"), F.avg("risk").alias("mean_risk"),
                 safe_ratio(F.count_if(flagged & ~left), F.count_if(~left)).alias("false_alarm_rate"),
                 safe_ratio(F.count_if(~flagged & left), F.count_if(left)).alias("miss_rate")))


def rank_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 scoring fields ranked by the forest's importance, summed over
    each field's feature slots."""
    model, _, _ = trained_model(spark, data_dir)
    slots = slot_fields(model.transform)
    weights = model.forest.featureImportances.toArray().tolist()
    per_field = {f: 0.0 for f in SCORING_FIELDS}
    for f, w in zip(slots, weights):
        per_field[f] += float(w)
    ordered = sorted(per_field.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = [(f, w, i + 1) for i, (f, w) in enumerate(ordered)]
    return spark.createDataFrame(rows, "field string, importance double, rank int")


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated ROC area of each candidate forest over key-based
    folds of the training employees. The chosen settings are refitted on all
    training employees and saved (a fit with the same rows, settings and
    seed made earlier in the application is reused, being identical)."""
    rows = labelled(settled(spark, data_dir)).where(F.col("split") == "train")
    means, top = cross_validate(rows, CANDIDATES)
    trained_model(spark, data_dir, CANDIDATES[top])
    out = [(c.name, float(m), i == top) for i, (c, m) in enumerate(zip(CANDIDATES, means))]
    return spark.createDataFrame(out, "candidate string, mean_auc double, chosen boolean")


def weekly_modeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly run of exploration, feature fitting and forest training:
    exploration tables are written beside the newly saved transform and
    forest; returns the run's summary with the held-out figures."""
    run, summary = model_jobs.weekly(spark, hr(spark, data_dir), fresh_folder(spark, "weekly"))
    return summary.select("model_version", "settings",
                          F.lit(len(slot_fields(run.model.transform))).alias("feature_slots"),
                          "test_rows", "accuracy", "majority_rate", "roc_auc", "pr_auc")


def load_scoring_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the current saved transform and forest once and describe them."""
    _, store, _ = trained_model(spark, data_dir)
    version = store.current()
    transform, forest = store.load(version)
    rows = [
        ("transform", version, "PipelineModel",
         ",".join(type(s).__name__ for s in transform.stages), len(slot_fields(transform))),
        ("forest", version, type(forest).__name__, f"trees={forest.getNumTrees}", forest.numFeatures),
    ]
    return spark.createDataFrame(rows, "artifact string, version string, kind string, detail string, "
                                       "features int")


def _current(spark: SparkSession, data_dir: str):
    _, store, _ = trained_model(spark, data_dir)
    return store.load()


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct valid scoring request scored with the saved models;
    invalid requests go to a quarantine table with their violations."""
    _, store, _ = trained_model(spark, data_dir)
    return model_jobs.score_requests(read_table(spark, data_dir, "score_requests"), store,
                                     fresh_folder(spark, "quarantine/score_requests")).drop("candidate")


def serve_selected_model(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Select the best forest, publish it in the model store at
    ``store_root`` (by default a new one) and score every distinct valid
    request with the published copy. ``jobs.modeling.score_requests`` on the
    same store serves it again later without training."""
    published = model_jobs.publish_best(spark, hr(spark, data_dir), store_root or fresh_folder(spark, "serving"))
    return model_jobs.score_requests(read_table(spark, data_dir, "score_requests"), published.store,
                                     fresh_folder(spark, "quarantine/served_requests"))


def score_single_record(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """'Yes' (the forest predicts leaving) or 'No' for one request, by
    default the lowest request_id, for answering a single enquiry; no row
    when the request is invalid."""
    transform, forest = _current(spark, data_dir)
    requests = read_table(spark, data_dir, "score_requests")
    if request_id is None:
        lowest = requests.agg(F.min("request_id").alias("__r"))
        one = requests.join(lowest, requests["request_id"] == lowest["__r"], "left_semi")
    else:
        one = requests.where(F.col("request_id") == F.lit(request_id))
    one = validate(one.dropDuplicates(["request_id"])).where("valid")
    scored = score(one, transform, forest, ["request_id"])
    return scored.select("request_id", F.col("predicted_class").alias("prediction"))


def retrain_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the forest on the new labelled batch with the transform frozen,
    evaluate current and refit on held-out batch rows, keep the better one.
    The refit works on its own copy of the model store, so other queries of
    the same application keep scoring with the trained model."""
    model, _, version = trained_model(spark, data_dir)
    store = ModelStore(spark, fresh_folder(spark, "retraining"))
    store.promote(store.add(model.transform, model.forest, transform_folder=version))
    return model_jobs.retrain(read_table(spark, data_dir, "retrain_batch"), store,
                              fresh_folder(spark, "quarantine/retrain_batch"))
