"""The scoring form's domain: bounds, option lists and defaults."""

from __future__ import annotations

import pytest

from workforce.operators.form import check_categories, check_ranges, fill_defaults, validate
from workforce.schema import SCORING_FORM as C


def _record(spark, **changes):
    values = dict(C.defaults)
    values.update(changes)
    row = tuple(values[f] for f in C.fields)
    return spark.createDataFrame([row], C.record_schema())


def test_default_record_is_valid(spark):
    r = validate(_record(spark)).first()
    assert r.violations == [] and r.valid


@pytest.mark.parametrize("field", C.integer_fields)
def test_bounds_are_inclusive(spark, field):
    lo, hi = C.bounds[field]
    for value, ok in ((lo, True), (hi, True), (lo - 1, False), (hi + 1, False)):
        r = check_ranges(_record(spark, **{field: value})).first()
        assert r.in_range is ok
        assert r.range_violations == ([] if ok else [field])


@pytest.mark.parametrize("field", C.text_fields)
def test_options_compare_exactly(spark, field):
    for option in C.options[field]:
        assert check_categories(_record(spark, **{field: option})).first().in_domain
    first = C.options[field][0]
    # Made-up near misses: other case, a trailing space, a no-break space.
    for bad in (first.upper() if first.upper() != first else first.lower(), first + " ",
                first.replace(" ", "\u00a0") if " " in first else " " + first):
        r = check_categories(_record(spark, **{field: bad})).first()
        assert r.category_violations == [field]


def test_null_fails_unless_filled(spark):
    rec = _record(spark, Age=None, JobRole=None)
    assert validate(rec).first().violations == ["Age", "JobRole"]
    filled = fill_defaults(rec)
    assert validate(filled).first().valid
    assert filled.first().Age == 36 and filled.first().JobRole == "Sales Executive"


def test_fill_adds_absent_columns_and_keeps_invalid_values(spark):
    df = spark.createDataFrame([(1, 99)], "request_id bigint, Age int")
    filled = fill_defaults(df)
    assert filled.columns[:2] == ["request_id", "Age"] and len(filled.columns) == 22
    row = filled.first()
    assert row.Age == 99 and row.OverTime == "Yes" and row.MonthlyIncome == 6502
    again = fill_defaults(filled)
    assert again.first() == row


def test_violations_follow_record_order(spark):
    rec = _record(spark, YearsWithCurrManager=99, Age=5, OverTime="maybe", BusinessTravel=None)
    assert validate(rec).first().violations == ["Age", "BusinessTravel", "OverTime", "YearsWithCurrManager"]
