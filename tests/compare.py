"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

LANDING_TABLES = ("report_specs", "ad_accounts", "ad_campaigns", "ad_sets", "ads", "extract_requests",
                  "api_failures", "insight_pages", "ad_delivery")


def duck(landing: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        path = Path(landing) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark result equals the reference rows (as multisets); returns the row count."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    rel = con.sql(sql)
    names = rel.columns
    want = [tuple(_norm(row[names.index(c)]) for c in cols) for row in rel.fetchall()]
    assert len(got) == len(want), f"row count {len(got)} != reference {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            raise AssertionError(f"row differs:\n spark     {g}\n reference {w}")
    return len(got)
