"""Row-multiset comparison of a Spark result with DuckDB or Python rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("activity_lines", "user_profiles", "age_bands", "region_codes", "greeting_requests")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((v is None, f"{v:.3f}"))
        else:
            out.append((v is None, str(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Both row lists hold the same multiset of rows (floats within ``rel``)."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y), (x, y)
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"rows differ:\n{x}\n{y}"


def assert_matches_sql(df, con, sql: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame equals the SQL result, column names included."""
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = res.fetchall()
    assert df.columns == cols, f"columns differ: {df.columns} != {cols}"
    assert_same_rows(df.collect(), rows, rel)
