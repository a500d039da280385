"""Column functions on hand-made values."""

from __future__ import annotations

from workforce.functions import age_band, encode_label, income_band, loose_key, tenure_band


def test_loose_key_collapses_unicode_space_and_case(spark):
    # Made-up team names typed with tabs, no-break and ideographic spaces.
    names = ["Data  Platform", " data\tplatform ", "DATA PLATFORM", "data　platform", None]
    df = spark.createDataFrame([(n,) for n in names], "team string")
    keys = [r[0] for r in df.select(loose_key("team")).collect()]
    assert keys == ["data platform"] * 4 + [None]


def test_label_encoding_is_exact(spark):
    values = ["Yes", "1", "No", "0", "yes", " Yes", "NO", "No ", "", "2", "N/A", None]
    df = spark.createDataFrame([(v,) for v in values], "Attrition string")
    got = [r[0] for r in df.select(encode_label("Attrition")).collect()]
    assert got == [1.0, 1.0, 0.0, 0.0] + [None] * 8


def test_bands_include_out_of_range_values(spark):
    df = spark.createDataFrame([(10, 500, -3), (24, 2999, 1), (25, 3000, 2), (61, 25000, 45), (None, None, None)],
                               "Age int, MonthlyIncome int, YearsAtCompany int")
    rows = df.select(age_band(), income_band(), tenure_band()).collect()
    assert [tuple(r) for r in rows] == [
        ("under 25", "under 3000", "under 2"),
        ("under 25", "under 3000", "under 2"),
        ("25-34", "3000-5999", "2-4"),
        ("55 and over", "10000 and over", "20 and over"),
        (None, None, None),
    ]


def test_rule_score_points(spark):
    from workforce.functions import rule_score
    rows = [("Yes", 1, 4000, 25), ("No", 2, 5000, 30), ("Yes", 3, 9000, 40), (None, None, None, None)]
    df = spark.createDataFrame(rows, "OverTime string, JobSatisfaction int, MonthlyIncome int, Age int")
    assert [r[0] for r in df.select(rule_score()).collect()] == [85, 0, 30, 0]
