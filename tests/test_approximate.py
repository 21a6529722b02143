"""Approximate delivery metrics checked against exact values computed by DuckDB."""

from __future__ import annotations

import math

from adspark.plans import delivery

from .compare import duck


def test_approx_reach_within_five_percent(spark, landing):
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(landing).sql("""
        WITH ev AS (SELECT DISTINCT ON (delivery_id) * FROM ad_delivery ORDER BY delivery_id)
        SELECT campaign_id, CAST(timezone('UTC', event_time) AS DATE), count(DISTINCT person_id), count(*)
        FROM ev WHERE event_type = 'impression' AND person_id IS NOT NULL GROUP BY ALL""").fetchall()}
    got = delivery.approx_campaign_reach(spark, landing).collect()
    assert len(got) == len(exact)
    for r in got:
        reach, impressions = exact[(r.campaign_id, r.day)]
        assert r.impressions == impressions
        assert abs(r.reach - reach) <= 0.05 * reach


def test_a_campaign_day_of_few_people_needs_little_memory(spark, landing, capsys):
    """People are counted in one column that grows with them, not in thousands of fixed counters per campaign and day."""
    delivery.approx_campaign_reach(spark, landing).explain()
    plan = capsys.readouterr().out
    assert "hll_sketch_agg" in plan and "more fields" not in plan


def test_approx_percentiles_rank_within_one_percent(spark, landing):
    con = duck(landing)
    values = {}
    for acct, v in con.sql("""
        WITH ev AS (SELECT DISTINCT ON (delivery_id) * FROM ad_delivery ORDER BY delivery_id)
        SELECT account_id, list(spend_micros ORDER BY spend_micros) FROM ev
        WHERE event_type = 'impression' GROUP BY ALL""").fetchall():
        values[acct] = v
    for r in delivery.approx_spend_percentiles(spark, landing).collect():
        vals = values[r.account_id]
        n = len(vals)
        assert r.n == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks, f"{got} is not a value of account {r.account_id}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1
