"""Raw lines of attendance files: good ones are staged, others set aside."""

from __future__ import annotations
from workforce.schema import ABSENCE_SCHEMA
from workforce.sources.lines import parse_lines

HEADER = ";".join(ABSENCE_SCHEMA.fieldNames())
# Made-up lines, some broken on purpose, with the problems each one has.
LINES = {
    "1;30;2;10;23;7.5;2024-10-03;8;2024-10-03T07:12:45Z": [],
    "-1;;;;;;2024-02-29;;2024-02-29T00:00:00Z": [],
    "1;30;2;10;23;7,5;2024-10-03;8.;2024-10-03T07:12:45Z": ["workload_per_day", "absence_hours"],
    "1;30;2;10;23;7.5;2023-02-29;8;2024-10-03T24:00:01Z": ["absence_date", "recorded_at"],
    "1;30;2;10;23;7.5;;8;": ["absence_date", "recorded_at"],
    "99999999999999999999;2147483648; 2;+1;1e3;7.5;2024-10-03;8;2024-10-03T07:12:45Z":
        ["employee_id", "reported_age", "reported_education", "distance_to_work", "reason_code"],
    "1;30;2;10;23;7.5;2024-10-03;8;2024-10-03T07:12:45Z\r": ["recorded_at"],
    "1;30;2;10;23;7.5;2024-10-03;8;2024-10-03T07:12:45Z;": ["fields"],
    HEADER + " ": ["absence_date", "recorded_at"],
    "": ["fields"],
    "note: sent again": ["fields"],
}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_are_split_at_any_separator(spark):
    for sep in ("|", "\t", ".", "::"):
        line = sep.join(["1", "30", "2", "10", "23", "7", "2024-10-03", "8", "2024-10-03T07:12:45Z"])
        [row] = parse_lines(spark.createDataFrame([(line,)], "line string"), ABSENCE_SCHEMA, sep=sep).collect()
        assert row.problems == [] and row.distance_to_work == 10
