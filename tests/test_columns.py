"""Column functions on small hand-built rows: text cleaning, names, account ids."""

from __future__ import annotations

import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from adspark.functions.text import clean_text, clean_text_sql

# Dirty text made up for the test: decomposed accents, controls and exotic spaces.
TEXT_CASES = [
    (" Café\u0000 ", "Café"),
    ("a\tb\r\nc\n", "a\tb\r\nc"),
    (" x　", "x"),
    ("a\u007f\u0085b", "a\u007f\u0085b"),
    ("​x", "​x"),
    ("e\u0000́", "é"),
    (" \u0001 ", ""),
    (None, None),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TEXT_CASES)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", clean_text("s").alias("c")).collect()}
    for i, (_, want) in enumerate(TEXT_CASES):
        assert got[i] == want, (TEXT_CASES[i][0], got[i])


def test_clean_text_as_sql_gives_the_same(spark):
    texts = ["", " ", "a", "a b", " a", "a ", "a\n", "\ta", "a\nb", "a\x00b", "e\u0301", "\u00a0a", "~", "a\x7f", "1-2", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select(clean_text("s").alias("a"), F.expr(clean_text_sql("s")).alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows]


def test_clean_text_options(spark):
    df = spark.createDataFrame([(" ab\r\ncd ",)], "s string")
    row = df.select(clean_text("s", collapse=True).alias("a"), clean_text("s", max_length=3).alias("b")).first()
    assert row.a == "ab  cd"
    assert row.b == "ab\r"


def _python_clean(s: str) -> str:
    s = unicodedata.normalize("NFC", s)
    s = "".join(ch for ch in s if ord(ch) >= 0x20 or ch in "\t\n\r")
    return s.strip()


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aAe \t\r\n\u0000\u0007́ 　​\u0085é")),
                        max_size=12), min_size=1, max_size=20))
def test_clean_text_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: r.c for r in df.select("i", clean_text("s").alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_clean(t)


NAME_CASES = [
    ("adName", "ad_name", "adName", "adName"),
    ("Ad Name", "ad__name", "adName", "Ad_Name"),
    ("adID", "ad_i_d", "adID", "adID"),
    ("a.b-c", "a_b_c", "aBC", "a_b_c"),
    ("_ad__id", "_ad__id", "adId", "_ad__id"),
    ("7d_click", "7d_click", "7dClick", "_7d_click"),
    ("ação", "ação", "ação", "a__o"),
]


ACCOUNT_CASES = [
    ("12345678", "act_12345678"), ("act_12345678", "act_12345678"), ("  act_12345678\t", "act_12345678"),
    ("1" * 17, "act_" + "1" * 17), ("act_" + "1" * 17, None), ("1234567", None), ("act_1234567", None),
    ("ACT_12345678", None), ("", None), (None, None), ("12345678x", None),
]


def test_fill_missing_by_column_type(spark):
    import datetime as dt
    from decimal import Decimal

    from adspark.plans.typing import fill_missing

    df = spark.createDataFrame(
        [(None, None, None, None, None, ["x"]), (2, 1.5, "a", dt.date(2025, 1, 2), Decimal("2.5"), None)],
        "n bigint, d double, s string, day date, m decimal(18,6), arr array<string>")
    out = fill_missing(df, numeric=0, datetime="1970-01-01", text="").collect()
    assert out[0].n == 0 and out[0].d == 0.0 and out[0].s == "" and out[0].day == dt.date(1970, 1, 1)
    assert float(out[0].m) == 0.0 and out[1].arr is None
    assert (out[1].n, out[1].s, out[1].day) == (2, "a", dt.date(2025, 1, 2))
    # Kinds given as None stay untouched.
    assert fill_missing(df, numeric=0).collect()[0].s is None


def test_drop_zero_impressions_reads_numbers_and_text(spark):
    from adspark.plans.typing import drop_zero_impressions

    text = spark.createDataFrame([("0",), (" 0.0 ",), ("12",), (None,), ("n/a",), ("0.5",)], "impressions string")
    assert sorted(str(r.impressions) for r in drop_zero_impressions(text).collect()) == ["0.5", "12", "None", "n/a"]
    nums = spark.createDataFrame([(0,), (3,), (None,)], "impressions bigint")
    assert sorted(str(r.impressions) for r in drop_zero_impressions(nums).collect()) == ["3", "None"]
