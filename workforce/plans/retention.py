"""What could keep people: the effect of single changes on the predicted risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.ml.scoring import score
from workforce.operators.form import violations
from workforce.plans.inputs import settled
from workforce.plans.modeling import trained_model
from workforce.schema import SCORING_FIELDS

#: Each lever's field and its new value (NULL where it does not apply), in
#: order of preference between equal effects.
LEVERS = {
    "overtime": ("OverTime", "CASE WHEN OverTime = 'Yes' THEN 'No' END"),
    "travel": ("BusinessTravel", "'Non-Travel'"),
    "stock": ("StockOptionLevel", "StockOptionLevel + 1"),
    "raise": ("MonthlyIncome", "MonthlyIncome + MonthlyIncome div 10"),
}


def apply_levers(people: DataFrame) -> DataFrame:
    """One row per record and lever that applies to it, with the lever's field
    changed, the ``lever`` and its ``preference`` (0 first). A lever applies
    if it changes the value, and the scoring form allows both values."""
    types = dict(people.dtypes)

    def changed(preference: int, lever: str, field: str, value: str):
        new = F.expr(value).cast(types[field])
        fields = [(new if f == field else F.col(f)).alias(f) for f, _ in LEVERS.values()]
        return F.when(F.col(field) != new, F.struct(
            F.lit(preference).alias("preference"), F.lit(lever).alias("lever"), F.lit(field).alias("field"), *fields))

    levers = [changed(i, lever, *change) for i, (lever, change) in enumerate(LEVERS.items())]
    kept = [c for c in people.columns if c not in {f for f, _ in LEVERS.values()}]
    return (people.withColumn("invalid_before", violations())
            .select(*kept, "invalid_before", F.inline(F.array_compact(F.array(*levers))))
            .where(~F.array_contains("invalid_before", F.col("field")) & ~F.array_contains(violations(), F.col("field")))
            .drop("invalid_before", "field"))


def retention_levers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current employee and lever that applies, the predicted risk of
    leaving before and after the change, and which lever lowers it most."""
    model, _, _ = trained_model(spark, data_dir)
    current = settled(spark, data_dir).where(F.col("Attrition") == "No")
    now = score(current, model.transform, model.forest, ["EmployeeNumber", *SCORING_FIELDS])
    changed = apply_levers(now.select("EmployeeNumber", *SCORING_FIELDS, F.col("risk").alias("risk_now")))
    after = score(changed, model.transform, model.forest, ["EmployeeNumber", "lever", "preference", "risk_now"])
    reduction = F.col("risk_now") - F.col("risk")
    order = Window.partitionBy("EmployeeNumber").orderBy(F.desc("reduction"), "preference")
    return (after.withColumn("reduction", reduction)
            .select("EmployeeNumber", "lever", F.col("risk_now").alias("risk"), F.col("risk").alias("new_risk"),
                    "reduction", (F.row_number().over(order) == 1).alias("best")))
