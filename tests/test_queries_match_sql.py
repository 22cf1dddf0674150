"""Every job with a SQL statement of its result is compared with DuckDB.

The SQL files live beside the code that implements each query; the job of
the same name in :mod:`starloom.jobs` runs on Spark over the odd-rows copy
of the tables (NULLs, repeated rows and repeated keys).
"""

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

import starloom
from starloom import jobs

SQL_FILES = {p.stem: p for p in Path(os.path.dirname(starloom.__file__)).rglob("*.sql") if "transforms" not in p.parts}


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.0001")))
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    return v


def _bag(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_sql(spark, odd, name):
    folder, con = odd
    job = getattr(jobs, name)
    df = job(spark, folder)
    got = df.collect()
    res = con.execute(SQL_FILES[name].read_text())
    expected = res.fetchall()
    assert df.columns == [d[0] for d in res.description]
    assert _bag(got) == _bag(expected)
