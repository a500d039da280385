"""Looking ahead: who may leave soon, why, and how long people stay."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.ml.artifacts import ModelStore
from workforce.ml.explanations import explain, load_nodes
from workforce.ml.features import FEATURES, slot_fields
from workforce.ml.scoring import score
from workforce.ml.survival import fit_stays, survival
from workforce.ml.training import ForestSettings, split_of, train_forest
from workforce.operators import patterns
from workforce.operators.asof import latest_before
from workforce.plans.inputs import ABSENCE_CLEAN_CTE, clean_absences, settled
from workforce.plans.modeling import trained_model
from workforce.schema import SCORING_FIELDS, ScoringForm
from workforce.session import fresh_folder
from workforce.sources.tables import read_table

#: Days of absences that count as known circumstances.
ABSENCE_DAYS = 365
#: The fields of the scoring form that are chosen from a list or slider.
PATTERN_FIELDS = ("BusinessTravel", "Department", "EducationField", "EnvironmentSatisfaction", "JobInvolvement", "JobLevel",
                  "JobRole", "JobSatisfaction", "MaritalStatus", "OverTime", "StockOptionLevel", "TrainingTimesLastYear",
                  "WorkLifeBalance")
WARNING_FORM = ScoringForm(fields=(*SCORING_FIELDS, "absences", "absence_hours"))
WARNING_SETTINGS = ForestSettings(num_trees=100, max_depth=7, min_instances_per_node=20)


def _employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per person; repeated rows are identical."""
    return (read_table(spark, data_dir, "employment").select("EmployeeNumber", "hired_on", "left_on")
            .dropDuplicates(["EmployeeNumber"]))


def known_on(people: DataFrame, absences: DataFrame, day: date) -> DataFrame:
    """Those employed on ``day`` with ``absences`` and ``absence_hours``: what
    was on record by the end of that day (UTC) about the year before.

    ``people`` has ``EmployeeNumber, hired_on, left_on`` and further columns;
    ``absences`` are clean absence records.
    """
    recorded = F.floor(F.unix_seconds("recorded_at") / 86_400)
    age = F.datediff(F.lit(day), "absence_date")
    known = (absences.where((recorded <= F.unix_date(F.lit(day))) & age.between(0, ABSENCE_DAYS - 1))
             .groupBy(F.col("employee_id").alias("EmployeeNumber"))
             .agg(F.count(F.lit(1)).alias("absences"), F.sum("absence_hours").alias("absence_hours")))
    employed = people.where((F.col("hired_on") <= F.lit(day)) & (F.col("left_on").isNull() | (F.col("left_on") > F.lit(day))))
    return employed.join(known, "EmployeeNumber", "left").fillna(0, ["absences", "absence_hours"])


def _left_by(day: date):
    return F.coalesce(F.col("left_on") <= F.lit(day), F.lit(False))


def leaving_early_warning(spark: SparkSession, data_dir: str, learn_on: date = date(2023, 12, 31),
                          day: date = date(2024, 6, 30), until: date = date(2024, 12, 31)) -> DataFrame:
    """Risk of leaving by ``until`` for everyone employed on ``day``, from HR
    fields and the absences known that day.

    The forest learns from people employed on ``learn_on`` who had left by
    ``day``, so nothing that came later takes part. It is saved in the
    session's shared folder.
    """
    people = settled(spark, data_dir).select("EmployeeNumber", *SCORING_FIELDS).join(_employment(spark, data_dir), "EmployeeNumber")
    absences = clean_absences(spark, data_dir)
    past = known_on(people, absences, learn_on).where(split_of() == "train").withColumn("label", _left_by(day).cast("double"))
    model = train_forest(past, WARNING_SETTINGS, form=WARNING_FORM)
    store = ModelStore(spark, fresh_folder(spark, "early-warning"))
    store.promote(store.add(model.transform, model.forest))
    now = known_on(people, absences, day).withColumn("left_after", _left_by(until))
    keys = ["EmployeeNumber", "absences", "absence_hours", "left_after"]
    return score(now, model.transform, model.forest, keys).select(*keys, "risk")


def risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each field raises or lowers the predicted risk of each current
    employee."""
    model, _, version = trained_model(spark, data_dir)
    current = settled(spark, data_dir).where(F.col("Attrition") == "No")
    scored = score(current, model.transform, model.forest, ["EmployeeNumber", FEATURES])
    nodes = load_nodes(spark, f"{version}/forest")
    parts = explain(scored, nodes, slot_fields(model.transform), SCORING_FIELDS, ["EmployeeNumber", "risk"], FEATURES)
    return parts.select("EmployeeNumber", "field", "contribution", "base_rate", "risk", "rank")


def leaving_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of circumstances that at least 5% of leavers share, with
    their leaving rate."""
    return patterns.leaving_patterns(settled(spark, data_dir), PATTERN_FIELDS)


def time_to_leave(spark: SparkSession, data_dir: str, last_day: date = date(2024, 12, 31)) -> DataFrame:
    """Probability that held-out people stay 1, 2, 5 and 10 years from hiring,
    by a model that also learns from those who are still employed."""
    people = settled(spark, data_dir).join(_employment(spark, data_dir).where("hired_on IS NOT NULL"), "EmployeeNumber")
    stays = (people.withColumn("left", _left_by(last_day)).withColumn("observed", F.datediff(F.lit(last_day), "hired_on"))
             .withColumn("stay", F.when(F.col("left"), F.datediff("left_on", "hired_on")).otherwise(F.col("observed")))
             .where("stay >= 0"))
    model = fit_stays(stays.where(split_of() == "train"))
    model.write().save(fresh_folder(spark, "stays"))
    return survival(stays.where(split_of() == "test"), model, "EmployeeNumber", (1, 2, 5, 10))


def absence_before_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct scoring request with the employee's latest absence that
    was already on record when it was made."""
    requests = (read_table(spark, data_dir, "score_requests").select("request_id", "EmployeeNumber", "requested_at")
                .dropDuplicates(["request_id"]))
    found = latest_before(requests, clean_absences(spark, data_dir), key="EmployeeNumber", at="requested_at",
                          history_key="employee_id", history_at="recorded_at",
                          values=["absence_date", "absence_hours", "reason_code"])
    return found.drop("requested_at")


ABSENCE_BEFORE_REQUEST_SQL = f"""WITH {ABSENCE_CLEAN_CTE},
requests AS (SELECT DISTINCT request_id, EmployeeNumber, requested_at FROM score_requests),
known AS (
  SELECT request_id, max({{'recorded_at': recorded_at, 'absence_date': absence_date, 'absence_hours': absence_hours,
                           'reason_code': reason_code}}) AS latest
  FROM requests JOIN absence_clean ON employee_id = EmployeeNumber AND recorded_at < requested_at GROUP BY request_id)
SELECT request_id, EmployeeNumber, latest.recorded_at AS recorded_at, latest.absence_date AS absence_date,
  latest.absence_hours AS absence_hours, latest.reason_code AS reason_code
FROM requests LEFT JOIN known USING (request_id)"""
