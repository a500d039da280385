"""The scoring form's value domain, applied to whole tables.

A scoring record's integer fields have inclusive bounds and its text fields
fixed option lists, each with a default for an untouched field. Here those
rules are column predicates over any number of records: each check returns the names of the
failing fields as an array, in a fixed order, so one pass over a table
validates every row and explains every rejection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workforce.operators.columns import col
from workforce.schema import SCORING_FORM, ScoringForm


def _failing(name: str, ok: Column) -> Column:
    # A NULL input fails: coalesce turns the unknown test into a failure.
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))


def _field_ok(name: str, form: ScoringForm) -> Column:
    if name in form.bounds:
        lo, hi = form.bounds[name]
        return col(name).between(F.lit(lo), F.lit(hi))
    return col(name).isin(*form.options[name])


def _names(flags: list[Column]) -> Column:
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def range_violations(form: ScoringForm = SCORING_FORM) -> Column:
    """Integer fields that are NULL or outside their inclusive bounds."""
    return _names([_failing(f, _field_ok(f, form)) for f in form.integer_fields])


def category_violations(form: ScoringForm = SCORING_FORM) -> Column:
    """Text fields that are NULL or not exactly one of their options."""
    return _names([_failing(f, _field_ok(f, form)) for f in form.text_fields])


def violations(form: ScoringForm = SCORING_FORM) -> Column:
    """Every failing field, in scoring-record order."""
    return _names([_failing(f, _field_ok(f, form)) for f in form.fields])


def check_ranges(df: DataFrame, form: ScoringForm = SCORING_FORM) -> DataFrame:
    """Adds ``range_violations`` and ``in_range``."""
    return (df.withColumn("range_violations", range_violations(form))
            .withColumn("in_range", F.size("range_violations") == 0))


def check_categories(df: DataFrame, form: ScoringForm = SCORING_FORM) -> DataFrame:
    """Adds ``category_violations`` and ``in_domain``."""
    return (df.withColumn("category_violations", category_violations(form))
            .withColumn("in_domain", F.size("category_violations") == 0))


def validate(df: DataFrame, form: ScoringForm = SCORING_FORM) -> DataFrame:
    """Adds ``violations`` and ``valid``."""
    return (df.withColumn("violations", violations(form))
            .withColumn("valid", F.size("violations") == 0))


def fill_defaults(df: DataFrame, form: ScoringForm = SCORING_FORM) -> DataFrame:
    """Each NULL field takes the form's default; an absent field is added with
    it. Present values, valid or not, are kept. Other columns pass through
    in place; added fields follow them in record order."""
    present = set(df.columns)
    out = []
    for c in df.columns:
        if c in form.defaults:
            out.append(F.coalesce(col(c), F.lit(form.defaults[c]).cast(form.spark_type(c))).alias(c))
        else:
            out.append(col(c))
    for f in form.fields:
        if f not in present:
            out.append(F.lit(form.defaults[f]).cast(form.spark_type(f)).alias(f))
    return df.select(*out)


def split_valid(df: DataFrame, form: ScoringForm = SCORING_FORM) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with their ``violations``)."""
    checked = validate(df, form)
    good = checked.where(F.col("valid")).drop("violations", "valid")
    bad = checked.where(~F.col("valid")).drop("valid")
    return good, bad


def records_from_values(spark, rows, form: ScoringForm = SCORING_FORM) -> DataFrame:
    """Bind positional value tuples (in record order) to the scoring schema."""
    return spark.createDataFrame(rows, form.record_schema())


def as_scoring_records(df: DataFrame, keys: list[str] | tuple[str, ...] = (),
                       form: ScoringForm = SCORING_FORM) -> DataFrame:
    """``keys`` followed by the scoring fields, matched by name and cast to
    the scoring types; a field missing from ``df`` fails."""
    missing = [f for f in form.fields if f not in df.columns]
    if missing:
        raise ValueError(f"scoring fields missing: {missing}")
    return df.select(*[col(k) for k in keys],
                     *[col(f).cast(form.spark_type(f)).alias(f) for f in form.fields])
