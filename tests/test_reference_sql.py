"""Every job with reference SQL gives the same rows as that SQL run in DuckDB.

Run on the small copy of the tables with nulls, repeated rows and repeated
keys, and on the smallest scale factor.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pytest

from ledgermatch.jobs import JOBS
from ledgermatch.plans.oracles import reference_sql

TABLES = ("account_map", "gl_entries", "swift_lines", "ledger_status", "feed_manifest", "correction_entries")


def _norm(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(round(v, 4))
    if isinstance(v, float):
        return round(v, 4)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    return v


def test_every_reference_has_a_job():
    assert set(reference_sql()) <= set(JOBS)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, tables_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = Counter(tuple(_norm(x) for x in r) for r in con.execute(reference_sql()[name]).fetchall())
    got = Counter(tuple(_norm(x) for x in r) for r in JOBS[name](spark, tables_dir).collect())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
