"""Every job that has reference SQL (a `<JOB>_SQL` constant beside the job in cuvee.plans) must return
the same rows as DuckDB running that SQL over the same tables, registered as views under their names."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math
import os
import pkgutil

import duckdb
import pytest

import cuvee.plans


def _jobs_with_sql():
    out = []
    for m in pkgutil.iter_modules(cuvee.plans.__path__):
        mod = importlib.import_module(f"cuvee.plans.{m.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    out.append((attr[: -len("_SQL")].lower(), fn, getattr(mod, attr)))
    return sorted(out, key=lambda x: x[0])


JOBS = _jobs_with_sql()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    base = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(base, f)}')")
    yield base, con
    con.close()


def test_there_are_jobs_with_sql():
    assert len(JOBS) >= 60


@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    base, con = folder
    df = job(spark, base)
    cur = con.execute(sql)
    dcols = [d[0] for d in cur.description]
    assert sorted(df.columns) == sorted(dcols)
    idx = [df.columns.index(c) for c in dcols]
    got = sorted((tuple(_norm(r[i]) for i in idx) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)
    assert len(got) == len(want)
    assert got == want
