"""Date windows and failure classification on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adspark.functions.failures import error_fields, failure_class, wait_seconds
from adspark.plans.extracts import month_windows, week_windows

D = dt.date


def _windows(spark, fn, ranges):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(ranges)], "request_id int, since date, until date")
    out = {}
    for r in fn(df).collect():
        out.setdefault(r.request_id, []).append((r.window_start, r.window_end))
    return {k: sorted(v) for k, v in out.items()}


def test_month_and_week_cases(spark):
    months = _windows(spark, month_windows, [(D(2024, 1, 31), D(2024, 3, 2)), (D(2023, 12, 15), D(2024, 1, 10)),
                                             (D(2024, 1, 7), D(2024, 1, 7)), (D(2024, 1, 20), D(2024, 1, 18))])
    assert months[0] == [(D(2024, 1, 31), D(2024, 1, 31)), (D(2024, 2, 1), D(2024, 2, 29)), (D(2024, 3, 1), D(2024, 3, 2))]
    assert months[1] == [(D(2023, 12, 15), D(2023, 12, 31)), (D(2024, 1, 1), D(2024, 1, 10))]
    assert months[2] == [(D(2024, 1, 7), D(2024, 1, 7))]
    assert 3 not in months
    weeks = _windows(spark, week_windows, [(D(2024, 1, 3), D(2024, 1, 14)), (D(2024, 1, 7), D(2024, 1, 7))])
    assert weeks[0] == [(D(2024, 1, 3), D(2024, 1, 6)), (D(2024, 1, 7), D(2024, 1, 13)), (D(2024, 1, 14), D(2024, 1, 14))]
    assert weeks[1] == [(D(2024, 1, 7), D(2024, 1, 7))]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.dates(D(2020, 1, 1), D(2026, 12, 31)), st.integers(0, 120)), min_size=1, max_size=8))
def test_windows_tile_their_range(spark, spans):
    ranges = [(a, a + dt.timedelta(days=n)) for a, n in spans]
    for fn, same_block in ((month_windows, lambda x, y: (x.year, x.month) == (y.year, y.month)),
                           (week_windows, lambda x, y: (x - dt.timedelta(days=(x.weekday() + 1) % 7))
                            == (y - dt.timedelta(days=(y.weekday() + 1) % 7)))):
        got = _windows(spark, fn, ranges)
        for i, (a, b) in enumerate(ranges):
            days = []
            for s, e in got[i]:
                assert same_block(s, e) and s <= e
                days += [s + dt.timedelta(days=k) for k in range((e - s).days + 1)]
            assert days == [a + dt.timedelta(days=k) for k in range((b - a).days + 1)]


def _body(code=None, transient=None):
    import json
    return json.dumps({"error": {"message": "x", "code": code, "is_transient": transient}})


FAILURE_CASES = [
    (400, _body(190), None, None, 0, "auth", None),
    (401, _body(4), None, None, 0, "auth", None),
    (400, _body(4), None, None, 0, "rate_limit", 60.0),
    (429, None, "5", None, 0, "rate_limit", 5.0),
    (429, None, "0", None, 0, "rate_limit", 60.0),
    (429, None, "Wed, 21 Oct 2015 07:28:00 GMT", None, 0, "rate_limit", 60.0),
    (503, "<html>503</html>", None, None, 0, "transient", 1.0),
    (400, _body(2), None, None, 0, "transient", 1.0),
    (400, _body(2), None, None, 6, "transient", 30.0),
    (400, _body(80007), None, None, 0, "fatal", None),
    (501, None, None, None, 0, "fatal", None),
    (None, None, None, "Connection reset by peer", 0, "transient", 1.0),
    (None, None, None, "Read timed out.", 0, "fatal", None),
]


def test_failure_classes(spark):
    rows = [(i, *c[:5]) for i, c in enumerate(FAILURE_CASES)]
    df = spark.createDataFrame(rows, "i int, status int, body string, retry_after string, err string, attempt int")
    code, transient = error_fields(F.col("body"))
    cls = failure_class(F.col("status"), code, transient, F.col("err"))
    out = df.select("i", cls.alias("c")).select("i", "c", wait_seconds(F.col("c"), F.lit(0), F.lit(None)).alias("w"))
    df2 = df.select("i", cls.alias("c"), "attempt", "retry_after")
    got = {r.i: (r.c, r.w) for r in df2.select("i", "c", wait_seconds(F.col("c"), F.col("attempt"),
                                                                  F.col("retry_after")).alias("w")).collect()}
    assert out.count() == len(FAILURE_CASES)
    for i, c in enumerate(FAILURE_CASES):
        assert got[i] == (c[5], c[6]), c
