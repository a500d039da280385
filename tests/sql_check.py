"""Comparing a query's rows with the SQL of its expected rows, run by DuckDB over the
same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("hr_employees", "absences", "survey_responses", "score_requests", "retrain_batch",
          "absence_reasons", "employment", "attendance_lines")


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if type(v).__name__ == "Decimal":
        return round(float(v), 6)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_rows(df, sql: str, folder: str) -> tuple[bool, str]:
    names, got = spark_rows(df)
    ref_names, want = duckdb_rows(sql, folder)
    if names != ref_names:
        return False, f"columns {names} != {ref_names}"
    a = Counter(tuple(_norm(v) for v in r) for r in got)
    b = Counter(tuple(_norm(v) for v in r) for r in want)
    if a == b:
        return True, f"{len(got)} rows"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, f"{len(got)} vs {len(want)} rows; only query: {only_a}; only SQL: {only_b}"
