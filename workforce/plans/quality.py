"""Data-quality checks and profiles over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.functions.labels import encode_label as label_of
from workforce.functions.text import loose_key
from workforce.operators import form as domain
from workforce.operators.cleaning import quarantine_incomplete
from workforce.operators.profile import profile_columns as profile
from workforce.operators.quality import conflicting_rows, duplicate_report
from workforce.plans.inputs import hr
from workforce.schema import SCORING_FORM, HR_COLUMNS, HR_SCHEMA, SCORING_FIELDS, TABLE_SCHEMAS
from workforce.session import fresh_folder
from workforce.sources.sinks import write_table
from workforce.sources.tables import read_table

_INT = SCORING_FORM.integer_fields
_TEXT = SCORING_FORM.text_fields


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer fields of each request outside the form's inclusive bounds."""
    checked = domain.check_ranges(_requests(spark, data_dir))
    return checked.select("request_id", "range_violations", "in_range").dropDuplicates(["request_id"])


def _sql_fail_list(fields, test) -> str:
    items = ", ".join(f"CASE WHEN coalesce({test(f)}, false) THEN NULL ELSE '{f}' END" for f in fields)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def _sql_int_ok(f: str) -> str:
    lo, hi = SCORING_FORM.bounds[f]
    return f"{f} BETWEEN {lo} AND {hi}"


def _sql_text_ok(f: str) -> str:
    opts = ", ".join("'" + o.replace("'", "''") + "'" for o in SCORING_FORM.options[f])
    return f"{f} IN ({opts})"


def _sql_ok(f: str) -> str:
    return _sql_int_ok(f) if f in SCORING_FORM.bounds else _sql_text_ok(f)


CHECK_RANGES_SQL = f"""SELECT DISTINCT request_id, {_sql_fail_list(_INT, _sql_int_ok)} AS range_violations,
  len({_sql_fail_list(_INT, _sql_int_ok)}) = 0 AS in_range
FROM score_requests"""


def check_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text fields of each request that are not exactly a listed option."""
    checked = domain.check_categories(_requests(spark, data_dir))
    return checked.select("request_id", "category_violations", "in_domain").dropDuplicates(["request_id"])


CHECK_CATEGORIES_SQL = f"""SELECT DISTINCT request_id, {_sql_fail_list(_TEXT, _sql_text_ok)} AS category_violations,
  len({_sql_fail_list(_TEXT, _sql_text_ok)}) = 0 AS in_domain
FROM score_requests"""


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request with every missing field given the form's default."""
    filled = domain.fill_defaults(_requests(spark, data_dir))
    return filled.select("request_id", *SCORING_FIELDS).dropDuplicates(["request_id"])


def _sql_default(f: str) -> str:
    d = SCORING_FORM.defaults[f]
    return str(d) if isinstance(d, int) else "'" + str(d).replace("'", "''") + "'"


FILL_DEFAULTS_SQL = "SELECT DISTINCT request_id, " + ", ".join(
    f"coalesce({f}, {_sql_default(f)}) AS {f}" for f in SCORING_FIELDS) + " FROM score_requests"


def validate_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing field of each request, in scoring-record order. Invalid
    requests are written whole, with their violations, to a quarantine
    table; valid ones pass on unchanged (see ``operators.form.split_valid``)."""
    requests = _requests(spark, data_dir)
    _, invalid = domain.split_valid(requests.dropDuplicates(["request_id"]))
    write_table(invalid, fresh_folder(spark, "quarantine/score_requests"))
    checked = domain.validate(requests)
    return checked.select("request_id", "violations", "valid").dropDuplicates(["request_id"])


VALIDATE_SCORE_REQUESTS_SQL = f"""SELECT DISTINCT request_id, {_sql_fail_list(SCORING_FIELDS, _sql_ok)} AS violations,
  len({_sql_fail_list(SCORING_FIELDS, _sql_ok)}) = 0 AS valid
FROM score_requests"""


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """HR rows that cleaning would drop, once per distinct row, naming the
    missing columns and how often the row occurs. The rows are written whole
    to a quarantine table, and the result is read back from it."""
    folder = fresh_folder(spark, "quarantine/hr_employees")
    write_table(quarantine_incomplete(hr(spark, data_dir), keep_rows=True), folder)
    return spark.read.parquet(folder).select("EmployeeNumber", "missing_columns", "copies")


QUARANTINE_INCOMPLETE_ROWS_SQL = "SELECT EmployeeNumber, " + _sql_fail_list(
    HR_COLUMNS, lambda c: f"{c} IS NOT NULL") + """ AS missing_columns, n::BIGINT AS copies
FROM (SELECT *, count(*) AS n FROM hr_employees WHERE """ + " OR ".join(
    f"{c} IS NULL" for c in HR_COLUMNS) + " GROUP BY ALL) g"


STAGED_TABLES = ("hr_employees", "absences", "survey_responses", "score_requests", "retrain_batch")


def staging_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staged table: rows, distinct rows, extra copies, complete distinct rows."""
    return duplicate_report({t: read_table(spark, data_dir, t) for t in STAGED_TABLES})


def _dup_sql(table: str, complete: str) -> str:
    return f"""SELECT '{table}' AS table_name, sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_rows,
  (sum(n) - count(*))::BIGINT AS extra_copies, count(*) FILTER (WHERE {complete})::BIGINT AS complete_distinct_rows
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) g"""


def _complete_of(table: str) -> str:
    schema = TABLE_SCHEMAS[table]
    tests = [f"{f.name} IS NOT NULL" for f in schema.fields]
    tests += [f"NOT isnan({f.name})" for f in schema.fields if f.dataType.typeName() == "double"]
    return " AND ".join(tests)


STAGING_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_dup_sql(t, _complete_of(t)) for t in STAGED_TABLES)


def conflicting_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose HR rows disagree, and the columns that differ."""
    return conflicting_rows(hr(spark, data_dir), "EmployeeNumber")


_OTHERS = [c for c in HR_COLUMNS if c != "EmployeeNumber"]
CONFLICTING_EMPLOYEE_ROWS_SQL = """WITH d AS (SELECT DISTINCT * FROM hr_employees),
g AS (SELECT EmployeeNumber, count(*) AS distinct_rows, """ + ", ".join(
    f"(count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*))) AS d_{c}" for c in _OTHERS) + """
  FROM d GROUP BY EmployeeNumber HAVING count(*) > 1)
SELECT EmployeeNumber, distinct_rows::BIGINT AS distinct_rows, list_filter([""" + ", ".join(
    f"CASE WHEN d_{c} THEN '{c}' END" for c in _OTHERS) + """], lambda x: x IS NOT NULL) AS differing_columns
FROM g"""


def validate_retrain_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new labelled batch's label and failing fields, so unusable rows
    can be set aside before refitting."""
    batch = read_table(spark, data_dir, "retrain_batch")
    checked = batch.withColumn("label", label_of("Attrition")).withColumn(
        "violations", F.concat(domain.violations(),
                               F.array_compact(F.array(F.when(F.col("label").isNull(), F.lit("Attrition"))))))
    unusable = checked.dropDuplicates(["EmployeeNumber"]).where(F.size("violations") > 0)
    write_table(unusable, fresh_folder(spark, "quarantine/retrain_batch"))
    return checked.select("EmployeeNumber", "label", "violations",
                          (F.size("violations") == 0).alias("usable")).dropDuplicates(["EmployeeNumber"])


_LABEL_SQL = "CASE WHEN Attrition IN ('Yes', '1') THEN 1.0 WHEN Attrition IN ('No', '0') THEN 0.0 END"
_RETRAIN_FAILS = _sql_fail_list([*SCORING_FIELDS, "Attrition"],
                                lambda f: f"({_LABEL_SQL}) IS NOT NULL" if f == "Attrition" else _sql_ok(f))
VALIDATE_RETRAIN_BATCH_SQL = f"""SELECT DISTINCT EmployeeNumber, CAST({_LABEL_SQL} AS DOUBLE) AS label,
  {_RETRAIN_FAILS} AS violations, len({_RETRAIN_FAILS}) = 0 AS usable
FROM retrain_batch"""


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch row with its numeric label: 1.0 left, 0.0 stayed, else NULL."""
    batch = read_table(spark, data_dir, "retrain_batch")
    return batch.select("EmployeeNumber", "Attrition", label_of("Attrition").alias("label"))


ENCODE_LABEL_SQL = f"SELECT EmployeeNumber, Attrition, CAST({_LABEL_SQL} AS DOUBLE) AS label FROM retrain_batch"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact profile of every HR column."""
    return profile(hr(spark, data_dir), exact=True)


def _profile_sql(table: str, schema) -> str:
    parts = []
    for f in schema.fields:
        numeric = f.dataType.typeName() in ("integer", "long", "double", "short", "byte", "float")
        floating = f.dataType.typeName() in ("double", "float")
        missing = f"({f.name} IS NULL OR isnan({f.name}))" if floating else f"{f.name} IS NULL"
        v = f"CASE WHEN NOT {missing} THEN CAST({f.name} AS DOUBLE) END"
        if numeric:
            stats = (f"min({v}) AS min_value, max({v}) AS max_value, avg({v}) AS mean, "
                     f"stddev_samp({v}) AS stddev")
        else:
            stats = ("NULL::DOUBLE AS min_value, NULL::DOUBLE AS max_value, NULL::DOUBLE AS mean, "
                     "NULL::DOUBLE AS stddev")
        parts.append(
            f"SELECT '{f.name}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {missing})::BIGINT AS null_count, "
            f"count(DISTINCT CASE WHEN NOT {missing} THEN {f.name} END)::BIGINT AS distinct_count, "
            f"{stats} FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql("hr_employees", HR_SCHEMA)


def profile_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass profile of the large absence table, distinct counts approximate."""
    return profile(read_table(spark, data_dir, "absences"), exact=False)


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values of the HR data that are not listed options of their
    field, with how many rows carry each and the listed option they equal
    when compared loosely (white space collapsed, trimmed, lower case); NULL
    when none does. Shows which variants a repair step could map back."""
    rows = hr(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in _TEXT])
    counts = rows.select(F.inline(cells)).where(F.col("value").isNotNull()) \
        .groupBy("field", "value").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    listed = [(f, o, o.lower()) for f in _TEXT for o in SCORING_FORM.options[f]]
    # The option list is fixed by the form (a few dozen rows).
    options = spark.createDataFrame(listed, "field string, option string, option_key string")
    unlisted = counts.join(options, (counts["field"] == options["field"]) & (counts["value"] == options["option"]),
                           "left_anti")
    keyed = unlisted.withColumn("__key", loose_key("value"))
    matched = keyed.join(F.broadcast(options), (keyed["field"] == options["field"])
                         & (keyed["__key"] == options["option_key"]), "left")
    return matched.select(keyed["field"], "value", "rows", F.col("option").alias("loose_match"))


CATEGORY_VARIANTS_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, {f} AS value FROM hr_employees WHERE {f} IS NOT NULL AND NOT ({_sql_text_ok(f)})"
    for f in _TEXT) + """),
options AS (""" + " UNION ALL ".join(
    f"SELECT '{f}' AS field, '{o}' AS option" for f in _TEXT for o in SCORING_FORM.options[f]) + """)
SELECT c.field, c.value, count(*)::BIGINT AS rows, any_value(o.option) AS loose_match
FROM cells c LEFT JOIN options o ON c.field = o.field
  AND lower(trim(regexp_replace(c.value, '[\\s\\pZ\\x{0085}\\x{000B}]+', ' ', 'g'))) = lower(o.option)
GROUP BY c.field, c.value"""
