"""Budget splits on revenue that follows known curves."""

from __future__ import annotations

import datetime as dt

import pytest

from adspark.plans.budgets import split_budgets

SCHEMA = "account_id string, campaign_id string, campaign_name string, date_start date, spend double, revenue double"


def _days(account, campaign, spends, revenue):
    return [(account, campaign, campaign.upper(), dt.date(2025, 1, 1) + dt.timedelta(days=i), float(s), revenue(s))
            for i, s in enumerate(spends)]


def test_split_earns_the_most_on_known_curves(spark):
    levels = {"a": 6.0, "b": 3.0, "c": 1.0}
    rows = [r for c, level in levels.items() for r in _days("1", c, range(4, 40), lambda s, k=level: k * s ** 0.5)]
    rows += _days("1", "none", [5, 5], lambda s: 0.0) + _days("1", "idle", [0], lambda s: None)
    got = {r.campaign_id: r for r in split_budgets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {*levels, "none"} and {r.elasticity for r in got.values()} == {0.5}
    budget = sum(float(r.daily_spend) for r in got.values())
    split = {c: float(got[c].suggested_spend) for c in levels}
    assert sum(split.values()) == pytest.approx(budget) and got["none"].suggested_spend == 0

    def earned(spend):
        return sum(levels[c] * s ** 0.5 for c, s in spend.items())

    assert float(sum(r.suggested_revenue for r in got.values())) == pytest.approx(earned(split), rel=1e-5)
    for giver in levels:  # moving a little money between any two campaigns earns less
        for taker in set(levels) - {giver}:
            assert earned(split | {giver: split[giver] - 0.5, taker: split[taker] + 0.5}) < earned(split)
    assert [got[c].within_seen for c in "abc"] == [4 <= split[c] <= 39 for c in "abc"]


def test_accounts_without_signal(spark):
    rows = _days("2", "x", [3, 5], lambda s: None) + _days("2", "y", [1], lambda s: 0.0)
    rows += _days("3", "z", [2, 2], lambda s: 9.0)
    got = {r.campaign_id: r for r in split_budgets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(got[c].elasticity, got[c].suggested_spend) for c in "xyz"] == [(None, 4), (None, 1), (0.05, 2)]
    assert split_budgets(spark.createDataFrame([], SCHEMA)).count() == 0
