"""Scoping operators on small hand-made rows: date range, date presets, account sets, dimension join."""

from __future__ import annotations

import datetime as dt

import pytest

from adspark.operators.scope import filter_accounts, filter_date_preset, filter_time_range, join_dimensions

D = dt.date(2025, 3, 10)


def _days(spark):
    rows = [(i, D - dt.timedelta(days=i)) for i in range(0, 6)] + [(99, None)]
    return spark.createDataFrame(rows, "i int, date_start date")


def test_time_range_is_inclusive(spark):
    got = filter_time_range(_days(spark), "2025-03-06", "2025-03-08").collect()
    assert sorted(r.i for r in got) == [2, 3, 4]


def test_date_presets(spark):
    df = _days(spark)
    # last_3d: the three whole days before as_of, not as_of itself.
    assert sorted(r.i for r in filter_date_preset(df, "last_3d", "2025-03-10").collect()) == [1, 2, 3]
    assert filter_date_preset(df, "maximum", "2025-03-10").count() == df.count()
    assert filter_date_preset(df, None, "2025-03-10").count() == df.count()
    with pytest.raises(ValueError):
        filter_date_preset(df, "yesterday-ish", "2025-03-10")


def test_filter_accounts_matches_any_spelling(spark):
    facts = spark.createDataFrame(
        [("12345678", 1), ("act_12345678", 2), (" act_87654321\t", 3), ("ACT_12345678", 4), (None, 5),
         ("99999999", 6)], "account_id string, n int")
    accounts = spark.createDataFrame([("act_12345678",), ("87654321",), ("bad",), (None,)], "account_id string")
    assert sorted(r.n for r in filter_accounts(facts, accounts).collect()) == [1, 2, 3]


def test_join_dimensions_keeps_fact_rows_and_adds_only_new_columns(spark):
    fact = spark.createDataFrame([("a1", 1.0), ("a2", 2.0), ("a1", 3.0)], "ad_id string, spend double")
    dims = spark.createDataFrame([("a1", "1d_click", 9.0)], "ad_id string, attribution_setting string, spend double")
    out = join_dimensions(fact, dims)
    assert out.columns == ["ad_id", "spend", "attribution_setting"]
    assert sorted((r.ad_id, r.spend, r.attribution_setting) for r in out.collect()) == [
        ("a1", 1.0, "1d_click"), ("a1", 3.0, "1d_click"), ("a2", 2.0, None)]


def test_custom_query_selects_filters_and_orders(spark):
    from adspark.plans.custom import custom_query

    rows = [("a", D, 5.0), ("b", D - dt.timedelta(days=1), 7.0), ("c", D, 9.0), ("d", D, None)]
    spark.createDataFrame(rows, "ad_id string, date_start date, spend double").createOrReplaceTempView("scope_q")
    out = custom_query(spark, "scope_q", select=["ad_id", "spend * 2 AS double_spend"],
                       where="spend IS NOT NULL", order_by=["spend DESC"], date_column="date_start").collect()
    # Ordered by the date column first, then by the user's order.
    assert [(r.ad_id, r.double_spend) for r in out] == [("b", 14.0), ("c", 18.0), ("a", 10.0)]
