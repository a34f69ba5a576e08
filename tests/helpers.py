"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("establishments", "census_zones", "survey_persons", "carer_survey", "care_users", "care_offers",
          "care_requests", "match_decisions", "care_links", "hour_logs", "link_feedback", "project_ledger")


def duck(source: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    return con.sql(sql).fetchall()


def _norm(v, places):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same(actual: list[tuple], expected: list[tuple], key_len: int = 1, tol: float = 1e-6) -> None:
    """Rows match as sets keyed by their first ``key_len`` values; numbers within ``tol``."""
    a = {tuple(_norm(x, 9) for x in r[:key_len]): r for r in actual}
    e = {tuple(_norm(x, 9) for x in r[:key_len]): r for r in expected}
    assert len(a) == len(actual), "duplicate keys in result"
    assert set(a) == set(e), f"keys differ: only actual {sorted(set(a) - set(e))[:5]}, only expected {sorted(set(e) - set(a))[:5]}"
    for k, ra in a.items():
        re_ = e[k]
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            x, y = _norm(x, 12), _norm(y, 12)
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is None and y is None, (k, ra, re_)
                if x is not None:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (k, ra, re_)
            else:
                assert x == y, (k, ra, re_)
