"""Every query that carries SQL of its expected rows returns exactly the SQL's rows,
on the sf0.01 tables and on the small tables with NULLs, repeated rows and
repeated keys."""

from __future__ import annotations

import os

import pytest

import sql_check
from workforce.plans import (absence, attrition, etl, evaluation, modeling, monitoring, outlook, quality, streams, survey,
                             turnover)

MODULES = (absence, attrition, etl, evaluation, modeling, monitoring, outlook, quality, streams, survey, turnover)


def _cases():
    out = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                if hasattr(module, query):
                    out.append(pytest.param(module, query, name, id=f"{query}"))
    return out


CASES = _cases()


def test_every_query_with_sql_is_covered():
    assert len(CASES) >= 52


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,query,sql", CASES)
def test_query_matches_sql(spark, data_root, module, query, sql, scale):
    folder = os.path.join(data_root, scale)
    ok, msg = sql_check.same_rows(getattr(module, query)(spark, folder), getattr(module, sql), folder)
    assert ok, msg
