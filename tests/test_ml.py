"""Feature transform, forest training, scoring and refitting."""

from __future__ import annotations

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from workforce.ml import training
from workforce.ml.evaluation import curve_areas
from workforce.ml.features import FEATURES, fit_features, slot_fields
from workforce.ml.scoring import score
from workforce.ml.training import labelled, refit_forest, train_forest
from workforce.operators.settled import settled_employees
from workforce.jobs import modeling as model_jobs
from workforce.ml.artifacts import ModelStore
from workforce.plans import modeling, retention
from workforce.schema import SCORING_FORM


@pytest.fixture(scope="module")
def rows(spark, data_root):
    hr = spark.read.parquet(os.path.join(data_root, "sf0.01", "hr_employees.parquet"))
    return labelled(settled_employees(hr)).cache()


def test_transform_reloads_identically_and_needs_no_label(spark, rows, scratch):
    train = rows.where("split = 'train'")
    transform = fit_features(train)
    transform.write().overwrite().save(f"{scratch}/t")
    again = PipelineModel.load(f"{scratch}/t")
    bare = rows.drop("Attrition", "label").limit(50)
    a = transform.transform(bare).select("EmployeeNumber", vector_to_array(FEATURES).alias("v"))
    b = again.transform(bare).select("EmployeeNumber", vector_to_array(FEATURES).alias("v"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_slots_and_unseen_category(spark, rows):
    transform = fit_features(rows.where("split = 'train'"))
    slots = slot_fields(transform)
    assert slots[0] == "Age" and set(slots) == set(SCORING_FORM.fields)
    first = rows.limit(1).withColumn("JobRole", F.lit("Made-up role never seen"))
    vec = transform.transform(first).select(vector_to_array(FEATURES).alias("v")).first().v
    role = [v for v, f in zip(vec, slots) if f == "JobRole"]
    assert role and all(v == 0.0 for v in role)


def test_forest_is_repeatable_and_learns(spark, rows):
    train = rows.where("split = 'train'")
    test = rows.where("split = 'test'")
    m1 = train_forest(train)
    m2 = train_forest(train.repartition(3))
    s1 = score(test, m1.transform, m1.forest, ["EmployeeNumber", "label"])
    s2 = score(test, m2.transform, m2.forest, ["EmployeeNumber", "label"])
    assert sorted(map(tuple, s1.select("EmployeeNumber", "risk").collect())) == \
        sorted(map(tuple, s2.select("EmployeeNumber", "risk").collect()))
    auc = curve_areas(s1, "risk", "label").first().roc_auc
    assert auc >= 0.75
    risks = [r.risk for r in s1.collect()]
    assert all(0.0 <= r <= 1.0 for r in risks)


def test_candidates_share_the_encoded_rows_of_a_fold(spark, monkeypatch):
    fields = {f: F.lit(v).cast(SCORING_FORM.spark_type(f)) for f, v in SCORING_FORM.defaults.items()}
    fields |= {"Age": F.expr("int(20 + id * 7 % 40)"), "OverTime": F.expr("if(id % 7 < 3, 'Yes', 'No')")}
    people = spark.range(600).select(F.col("id").alias("EmployeeNumber"), *[v.alias(f) for f, v in fields.items()],
                                     F.expr("double(id % 7 < 3 and id % 11 > 2 or id % 13 = 0)").alias("label"))
    fitted = []
    monkeypatch.setattr(training, "fit_features", lambda *rows: fitted.append(1) or fit_features(*rows))
    candidates = (training.ForestSettings(num_trees=1, max_depth=1), training.ForestSettings(num_trees=5, max_depth=3))
    means, best = training.cross_validate(people, candidates)
    assert len(fitted) == training.FOLDS
    areas = []
    for fold in range(training.FOLDS):
        model = train_forest(people.where(training.fold_of() != fold), candidates[1])
        scored = score(people.where(training.fold_of() == fold), model.transform, model.forest, ["label"])
        areas.append(curve_areas(scored, "risk", "label").first().roc_auc)
    assert means[1] == pytest.approx(sum(areas) / len(areas)) and best == means.index(max(means))


def test_refit_keeps_settings_and_transform(spark, rows):
    train = rows.where("split = 'train'")
    m = train_forest(train)
    refit = refit_forest(train.limit(400), m.transform, m.forest)
    assert refit.getNumTrees == m.forest.getNumTrees
    assert refit.getOrDefault("maxDepth") == m.forest.getOrDefault("maxDepth")
    assert refit.numFeatures == m.forest.numFeatures


def test_rank_factors_sum_to_one(spark, data_root):
    ranked = modeling.rank_factors(spark, os.path.join(data_root, "sf0.01")).collect()
    assert len(ranked) == 21
    assert sum(r.importance for r in ranked) == pytest.approx(1.0)
    assert [r.rank for r in ranked] == list(range(1, 22))


def test_score_table_matches_single_record(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    table = modeling.score_table(spark, folder)
    one = modeling.score_single_record(spark, folder).first()
    row = table.where(F.col("request_id") == one.request_id).first()
    assert row is not None and row.prediction == one.prediction
    assert table.count() == table.select("request_id").distinct().count()


def test_calibration_deciles_cover_test_employees(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    deciles = modeling.calibration_deciles(spark, folder).orderBy("decile").collect()
    tests = modeling.train_forest(spark, folder).count()
    assert [d.decile for d in deciles] == list(range(1, 11))
    assert sum(d.employees for d in deciles) == tests
    assert deciles[-1].observed_rate > deciles[0].observed_rate


def test_group_errors_add_up_to_the_held_out_predictions(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tests = modeling.train_forest(spark, folder).collect()
    want = (len(tests), sum(r.label == 1.0 for r in tests), sum(r.prediction == "Yes" for r in tests))
    missed = sum(r.label == 1.0 and r.prediction == "No" for r in tests)
    groups = modeling.model_errors_by_group(spark, folder).collect()
    for factor in ("Age", "MaritalStatus"):
        own = [r for r in groups if r.factor == factor]
        assert tuple(sum(r[x] for r in own) for x in ("employees", "leavers", "flagged")) == want
        assert sum(r.miss_rate * r.leavers for r in own if r.leavers) == pytest.approx(missed)


def test_top_risk_never_rises_with_rank(spark, data_root):
    rows = modeling.top_risk_by_department(spark, os.path.join(data_root, "sf0.01")).collect()
    by_dept = {}
    for r in rows:
        by_dept.setdefault(r.Department, []).append((r.rank, r.risk))
    for ranked in by_dept.values():
        ranked.sort()
        assert [k for k, _ in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 20
        risks = [v for _, v in ranked]
        assert risks == sorted(risks, reverse=True)


def test_stream_scoring_equals_batch_scoring(spark, data_root):
    from workforce.plans import streams
    folder = os.path.join(data_root, "sf0.01")
    batch = modeling.score_table(spark, folder)
    stream = streams.score_request_stream(spark, folder)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))


def test_retrain_promotes_only_a_refit_that_is_not_worse(spark, data_root, scratch):
    from workforce.jobs import modeling as jobs
    folder = os.path.join(data_root, "sf0.01")
    hr = spark.read.parquet(os.path.join(folder, "hr_employees.parquet"))
    run = jobs.train_and_save(spark, hr, f"{scratch}/store")
    before = run.store.current()
    batch = spark.read.parquet(os.path.join(folder, "retrain_batch.parquet"))
    result = {r.model: r for r in jobs.retrain(batch, run.store, f"{scratch}/quarantine").collect()}
    assert set(result) == {"current", "refit"}
    assert result["current"].test_rows == result["refit"].test_rows > 0
    after = run.store.current()
    if result["refit"].roc_auc >= result["current"].roc_auc:
        assert after != before
    else:
        assert after == before
    quarantined = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantined.where("valid AND label IS NOT NULL").count() == 0
    assert quarantined.count() > 0


def test_typed_records(spark):
    from workforce.operators.form import as_scoring_records, records_from_values
    values = tuple(SCORING_FORM.defaults[f] for f in SCORING_FORM.fields)
    df = records_from_values(spark, [values])
    assert df.columns == list(SCORING_FORM.fields)
    wide = df.withColumn("request_id", F.lit(7)).withColumn("Age", F.lit("41"))
    typed = as_scoring_records(wide, ["request_id"])
    assert typed.columns[0] == "request_id" and typed.first().Age == 41
    with pytest.raises(ValueError):
        as_scoring_records(df.drop("OverTime"))


def test_weekly_job_writes_exploration_and_current_model(spark, data_root, scratch):
    from workforce.jobs import modeling as jobs
    hr = spark.read.parquet(os.path.join(data_root, "sf0.01", "hr_employees.parquet"))
    run, summary = jobs.weekly(spark, hr, f"{scratch}/weekly")
    assert run.store.current() == run.version
    for name, rows in (("profile_columns", 24), ("label_correlation", 16)):
        assert spark.read.parquet(f"{run.version}/exploration/{name}").count() == rows
    r = summary.first()
    assert r.test_rows > 0 and 0.0 <= r.accuracy <= 1.0 and r.roc_auc >= 0.75


def test_stream_quarantine_holds_the_invalid_requests(spark, data_root, scratch):
    from workforce.operators.form import validate
    from workforce.schema import SCORE_REQUEST_SCHEMA
    from workforce.streaming import scoring as scoring_streams
    from workforce.streaming.runner import file_stream, finish
    folder = os.path.join(data_root, "sf0.01")
    _, store, _ = modeling.trained_model(spark, folder)
    transform, forest = store.load()
    stream = file_stream(spark, folder, SCORE_REQUEST_SCHEMA, pattern="score_requests.parquet")
    for _ in range(2):
        finish(*scoring_streams.score_requests(stream, transform, forest, f"{scratch}/run"))
    quarantined = spark.read.parquet(f"{scratch}/run/quarantine").drop("batch")
    requests = spark.read.parquet(os.path.join(folder, "score_requests.parquet"))
    invalid = validate(requests.dropDuplicates(["request_id"])).where("NOT valid")
    assert quarantined.count() == invalid.count() > 0
    assert quarantined.where("size(violations) = 0").count() == 0
    scored = scoring_streams.read_scored(spark, f"{scratch}/run")
    assert scored.count() + quarantined.count() == requests.select("request_id").distinct().count()


def test_changed_table_gets_a_new_model(spark, data_root, scratch):
    from workforce.plans.modeling import trained_model

    people = spark.read.parquet(f"{data_root}/sf0.001/hr_employees.parquet")
    swapped = people.replace({"Yes": "No", "No": "Yes"}, subset=["Attrition"])
    models = []
    for table in (people, swapped):
        table.write.mode("overwrite").parquet(f"{scratch}/data/hr_employees.parquet")
        model, _, _ = trained_model(spark, f"{scratch}/data")
        assert trained_model(spark, f"{scratch}/data")[0] is model
        models.append(model)
    assert models[0] is not models[1]


def test_selected_model_is_published_and_served_without_training(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    served = sorted(modeling.serve_selected_model(spark, data, f"{scratch}/serving").collect())
    assert served and {x.prediction for x in served} <= {"Yes", "No"}
    requests = spark.read.parquet(f"{data}/score_requests.parquet")
    again = model_jobs.score_requests(requests, ModelStore(spark, f"{scratch}/serving"), f"{scratch}/rejected")
    assert sorted(again.collect()) == served
    areas = modeling.select_best_model(spark, data).collect()
    chosen = [x for x in areas if x.chosen]
    assert len(chosen) == 1 and chosen[0].mean_auc == max(x.mean_auc for x in areas)
    assert {x.candidate for x in served} == {chosen[0].candidate}


def test_levers_change_one_valid_field(spark):
    people = spark.createDataFrame(
        [(1, "Yes", "Travel_Rarely", 0, 5009), (2, "No", "Non-Travel", 3, 19999), (3, None, "Sometimes", None, 5)],
        "EmployeeNumber long, OverTime string, BusinessTravel string, StockOptionLevel int, MonthlyIncome int")
    rest = [F.lit(None).cast(SCORING_FORM.spark_type(f)).alias(f) for f in SCORING_FORM.fields if f not in people.columns]
    found = retention.apply_levers(people.select("*", *rest)).orderBy("EmployeeNumber", "preference")
    assert [(x.EmployeeNumber, x.lever, x.OverTime, x.BusinessTravel, x.StockOptionLevel, x.MonthlyIncome)
            for x in found.collect()] == [
        (1, "overtime", "No", "Travel_Rarely", 0, 5009), (1, "travel", "Yes", "Non-Travel", 0, 5009),
        (1, "stock", "Yes", "Travel_Rarely", 1, 5009), (1, "raise", "Yes", "Travel_Rarely", 0, 5509)]


def test_levers_start_from_the_reported_risk(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    risks = {x.EmployeeNumber: x.risk for x in modeling.risk_scores(spark, data).collect()}
    rows = retention.retention_levers(spark, data).collect()
    assert rows and all(x.risk == risks[x.EmployeeNumber] and x.reduction == x.risk - x.new_risk for x in rows)
    best = {x.EmployeeNumber: x.reduction for x in rows if x.best}
    assert len(best) == sum(x.best for x in rows) == len({x.EmployeeNumber for x in rows})
    assert all(x.reduction <= best[x.EmployeeNumber] for x in rows)
