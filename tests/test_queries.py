"""Every query plan with reference SQL, compared with DuckDB on the smallest tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from basketlab.plans import batch, jobs, reference_sql, reference_sql_names


def plan(name):
    """The plan function ``(spark, folder)`` for a query name."""
    for module, attr in ((batch, name), (jobs, f"run_{name}")):
        fn = getattr(module, attr, None)
        if fn is not None:
            return fn
    return None


NAMES = [n for n in reference_sql_names() if plan(n) is not None]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_plan_matches_reference_sql(spark, duck, folder, name):
    want = Counter(tuple(_norm(x) for x in row) for row in duck.execute(reference_sql(name)).fetchall())
    got = Counter(tuple(_norm(x) for x in row) for row in plan(name)(spark, folder).collect())
    assert got == want
