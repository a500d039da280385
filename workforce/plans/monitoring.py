"""Monitoring the model's inputs.

The forest learned from settled training employees; scoring requests may
drift away from that population, which is a reason to refit. Each scoring
field is binned the same way on both sides (integers in ten equal-width bins
over the form bounds plus below, above and missing; text as its listed
options plus other and missing) and compared with the population stability
index, PSI = sum over bins of (q - p) * ln(q / p), where p and q are the
training and request shares of a bin, floored at 0.0001.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workforce.operators.columns import col
from workforce.plans.inputs import SETTLED_CTE, settled
from workforce.schema import SCORING_FORM as C
from workforce.sources.tables import read_table

BINS = 10
FLOOR = 0.0001
# Usual reading of the index: below 0.1 no shift, below 0.25 a moderate one.
MODERATE, MAJOR = 0.1, 0.25


def _bin(field: str) -> Column:
    v = col(field)
    if field in C.bounds:
        lo, hi = C.bounds[field]
        inside = F.concat(F.lit("b"), F.floor((v - F.lit(lo)) * F.lit(BINS) / F.lit(hi - lo + 1)).cast("string"))
        return (F.when(v.isNull(), F.lit("missing")).when(v < lo, F.lit("below"))
                .when(v > hi, F.lit("above")).otherwise(inside))
    return (F.when(v.isNull(), F.lit("missing")).when(v.isin(*C.options[field]), v)
            .otherwise(F.lit("other")))


def _binned(df: DataFrame, side: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(f).alias("field"), _bin(f).alias("bin")) for f in C.fields])
    return df.select(F.inline(cells)).groupBy("field", "bin").agg(
        F.count(F.lit(1)).alias(side))


def input_drift(reference: DataFrame, current: DataFrame) -> DataFrame:
    """PSI of each scoring field between two populations of records."""
    joined = _binned(reference, "n_ref").join(_binned(current, "n_cur"), ["field", "bin"], "full_outer") \
        .fillna(0, ["n_ref", "n_cur"])
    # One row per field and bin: a small, bounded table.
    per_field = Window.partitionBy("field")
    p = F.greatest(F.col("n_ref") / F.sum("n_ref").over(per_field), F.lit(FLOOR))
    q = F.greatest(F.col("n_cur") / F.sum("n_cur").over(per_field), F.lit(FLOOR))
    terms = joined.select("field", ((q - p) * F.log(q / p)).alias("term"))
    out = terms.groupBy("field").agg(F.count(F.lit(1)).cast("bigint").alias("bins"),
                                      F.sum("term").alias("psi"))
    return out.withColumn("drift", F.when(F.col("psi") < MODERATE, F.lit("none"))
                          .when(F.col("psi") < MAJOR, F.lit("moderate")).otherwise(F.lit("major")))


def score_request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring field: bins compared, PSI of the scoring requests (each
    request_id once) against the training employees, and a drift level."""
    train = settled(spark, data_dir).where(F.col("EmployeeNumber") % 5 != 0)
    requests = read_table(spark, data_dir, "score_requests").dropDuplicates(["request_id"])
    return input_drift(train, requests)


def _bin_sql(field: str) -> str:
    if field in C.bounds:
        lo, hi = C.bounds[field]
        return (f"CASE WHEN {field} IS NULL THEN 'missing' WHEN {field} < {lo} THEN 'below' "
                f"WHEN {field} > {hi} THEN 'above' "
                f"ELSE 'b' || CAST(floor(({field} - {lo}) * {BINS} / {hi - lo + 1}) AS BIGINT) END")
    opts = ", ".join("'" + o.replace("'", "''") + "'" for o in C.options[field])
    return f"CASE WHEN {field} IS NULL THEN 'missing' WHEN {field} IN ({opts}) THEN {field} ELSE 'other' END"


def _long_sql(source: str) -> str:
    return " UNION ALL ".join(f"SELECT '{f}' AS field, {_bin_sql(f)} AS bin FROM {source}" for f in C.fields)


SCORE_REQUEST_DRIFT_SQL = f"""WITH {SETTLED_CTE},
ref AS (SELECT field, bin, count(*) AS n FROM ({_long_sql("(SELECT * FROM settled WHERE EmployeeNumber % 5 <> 0)")}) a
        GROUP BY ALL),
cur AS (SELECT field, bin, count(*) AS n FROM ({_long_sql(
    "(SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)")}) b
        GROUP BY ALL),
j AS (SELECT coalesce(ref.field, cur.field) AS field, coalesce(ref.n, 0) AS n_ref, coalesce(cur.n, 0) AS n_cur
      FROM ref FULL OUTER JOIN cur ON ref.field = cur.field AND ref.bin = cur.bin),
s AS (SELECT field, greatest(n_ref / sum(n_ref) OVER (PARTITION BY field), {FLOOR}) AS p,
        greatest(n_cur / sum(n_cur) OVER (PARTITION BY field), {FLOOR}) AS q FROM j)
SELECT field, count(*)::BIGINT AS bins, sum((q - p) * ln(q / p)) AS psi,
  CASE WHEN sum((q - p) * ln(q / p)) < {MODERATE} THEN 'none'
       WHEN sum((q - p) * ln(q / p)) < {MAJOR} THEN 'moderate' ELSE 'major' END AS drift
FROM s GROUP BY field"""
