"""Placement credit on a small click log that is made up for the test."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from adspark.plans.exposure import click_rate_by_exposure, placement_path_attribution

A, B, C = ("facebook", "feed"), ("instagram", "story"), ("messenger", "inbox")


def _log(spark, folder, paths):
    """One person per path; events lie 50 minutes apart, so paths cross hours. Each event arrives twice."""
    rows = []
    for person, path in enumerate(paths):
        for i, place in enumerate(path):
            when = dt.datetime(2025, 1, 1, 10) + dt.timedelta(minutes=50 * i)
            buy = place == "buy"
            rows.append((len(rows), when, when, "1", "1", "1", "1", *(A if buy else place), person,
                         "action" if buy else "click", "omni_purchase" if buy else "link_click", None, None, 0, None))
    spark.createDataFrame(rows * 2, (
        "delivery_id bigint, event_time timestamp, ingested_at timestamp, account_id string, campaign_id string, "
        "adset_id string, ad_id string, publisher_platform string, platform_position string, person_id bigint, "
        "event_type string, action_type string, action_video_type string, conversion_source string, "
        "spend_micros bigint, value_micros bigint")).write.parquet(f"{folder}/ad_delivery.parquet")
    return {(r.publisher_platform, r.platform_position): r for r in placement_path_attribution(spark, str(folder)).collect()}


def test_credit_follows_lost_purchases(spark, tmp_path):
    # Paths: A-B-buy, then B (stops); A-buy; buy alone (no path); C (stops).
    out = _log(spark, tmp_path, [[A, B, "buy", "buy", B], [A, "buy"], ["buy"], [C]])
    assert {k: r.clicks for k, r in out.items()} == {A: 2, B: 2, C: 1}
    # Start: A 2/4, B 1/4, C 1/4. A goes to B or buys (1/2 each); B buys or stops (1/2 each).
    total = 2 / 4 * 3 / 4 + 1 / 4 * 1 / 2
    without_a, without_b = 1 / 4 * 1 / 2, 2 / 4 * 1 / 2
    assert out[A].removal_effect == pytest.approx(1 - without_a / total)
    assert out[B].removal_effect == pytest.approx(1 - without_b / total)
    assert out[C].removal_effect == pytest.approx(0)
    assert sum(r.credit for r in out.values()) == pytest.approx(2)


def test_no_purchase_gives_no_credit(spark, tmp_path):
    out = _log(spark, tmp_path, [[A, A, B]])
    assert {k: (r.clicks, r.removal_effect, r.credit) for k, r in out.items()} == {A: (2, 0, 0), B: (1, 0, 0)}


def test_empty_log(spark, tmp_path):
    assert _log(spark, tmp_path, []) == {}


def test_numbered_events_are_not_grouped_again(spark, landing, capsys):
    """Hardly two events of a person share a number, so a hash table of them would hold the whole log."""
    click_rate_by_exposure(spark, landing).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and not re.search(r"keys=\[campaign_id#\d+, person_id#\d+L, hour#\d+L, n#", plan)
