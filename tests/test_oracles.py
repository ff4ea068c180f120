"""Jobs over the sf0.01 tables compared with independent DuckDB statements
of their results."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from podtally.plans import table_jobs
from podtally.plans.oracles import oracle_queries

TABLES = ["prepared_events", "ua_rules", "access_log", "csv_log", "ip_ranges", "agent_shares", "host_downloads", "prefix_downloads"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf001}/{t}.parquet'")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return str(tuple(_norm(x) for x in v.asDict().values()))
    if isinstance(v, dict):
        return str(tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return str(sorted(_norm(x) for x in v))
    if isinstance(v, float):
        return f"{v:.9g}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return str(v)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_equals_sql(spark, sf001, duck, name):
    cursor = duck.execute(oracle_queries()[name])
    expected = cursor.fetchall()
    columns = [c[0] for c in cursor.description]
    got = getattr(table_jobs, name)(spark, sf001).select(*columns).collect()
    assert sorted(tuple(_norm(v) for v in r) for r in got) == sorted(tuple(_norm(v) for v in r) for r in expected)
