"""How long people stay, learnt from leavers and from those still employed.

A stay is cut into years. A logistic model gives the chance of leaving within
each year for those who reached it, so someone who hasn't left yet still
counts for all years that they have completed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workforce.ml.features import FEATURES, feature_stages
from workforce.schema import SCORING_FIELDS, SCORING_FORM, ScoringForm

YEAR_DAYS = 365
#: Years modelled; later ones aren't predicted.
MOST_YEARS = 10
#: Fields that grow with the stay would give its length away.
GROWING = ("Age", "TotalWorkingYears", "YearsAtCompany", "YearsInCurrentRole", "YearsWithCurrManager")
STAY_FORM = ScoringForm(fields=(*[x for x in SCORING_FIELDS if x not in GROWING], "stay_year"),
                        options={**SCORING_FORM.options, "stay_year": ()})


def stay_years(people: DataFrame) -> DataFrame:
    """A row for each completed year of a stay, and the one someone left in.

    ``people`` has the scoring fields, ``stay`` (days until leaving or the last
    day observed), ``observed`` (days from hiring to that last day, also for
    leavers) and ``left``. A year counts only if it was over by the last day
    observed, for leavers too: else the latest year would show its leavers
    but not those who stay. Adds ``stay_year`` (text) and ``label``, 1.0 in
    the year of leaving.
    """
    last = F.least((F.col("stay") / YEAR_DAYS).cast("int"), (F.col("observed") / YEAR_DAYS).cast("int") - 1, F.lit(MOST_YEARS - 1))
    return (people.where(last >= 0).withColumn("year", F.explode(F.sequence(F.lit(0), last)))
            .withColumn("label", (F.col("left") & (F.col("year") == (F.col("stay") / YEAR_DAYS).cast("int"))).cast("double"))
            .withColumn("stay_year", F.col("year").cast("string")).drop("year"))


def fit_stays(people: DataFrame) -> PipelineModel:
    """Fit the chance of leaving per year of the stay; see :func:`stay_years`."""
    learner = LogisticRegression(featuresCol=FEATURES, labelCol="label", regParam=1e-4, maxIter=50)
    return Pipeline(stages=[*feature_stages(STAY_FORM), learner]).fit(stay_years(people))


def survival(people: DataFrame, model: PipelineModel, key: str, years: tuple[int, ...]) -> DataFrame:
    """``key, year, survival``: the probability that each person's stay lasts
    so many years, from the day of hiring."""
    asked = people.withColumn("stay_year", F.explode(F.array(*[F.lit(str(x)) for x in range(max(years))])))
    leaves = F.get(vector_to_array("probability"), F.lit(1))
    stays = model.transform(asked).select(key, F.col("stay_year").cast("int").alias("year"),
                                          F.log1p(-F.coalesce(leaves, F.lit(0.0))).alias("stays"))
    sums = [F.struct(F.lit(x).alias("year"), F.exp(F.sum(F.when(F.col("year") < x, F.col("stays")))).alias("survival")) for x in years]
    return stays.groupBy(key).agg(F.array(*sums).alias("parts")).select(key, F.inline("parts"))
