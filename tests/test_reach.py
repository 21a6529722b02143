"""Reach from daily sketches against exact counts."""

from __future__ import annotations

import datetime as dt

from adspark.plans import reach
from adspark.plans.reference_sql import EVENTS_CTE

from .compare import duck

EXACT_SQL = f"""
WITH {EVENTS_CTE},
seen AS (
  SELECT unnest([{{'level': 'account', 'id': account_id}}, {{'level': 'campaign', 'id': campaign_id}},
                 {{'level': 'adset', 'id': adset_id}}, {{'level': 'ad', 'id': ad_id}}], recursive := true), day, person_id,
         day - CAST(dayofweek(day) AS INTEGER) AS week_start
  FROM ev WHERE event_type = 'impression' AND person_id IS NOT NULL
),
weeks AS (SELECT level, id, week_start, count(DISTINCT person_id) AS week_reach, count(*) AS impressions FROM seen GROUP BY ALL)
SELECT w.*, (SELECT count(DISTINCT person_id) FROM seen s
             WHERE s.level = w.level AND s.id = w.id AND s.week_start <= w.week_start) AS total_reach
FROM weeks w
"""


def test_weekly_reach_is_close_to_exact(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    exact = {(r[0], r[1], r[2]): r[3:] for r in duck(folder).sql(EXACT_SQL).fetchall()}
    rows = reach.weekly_reach(spark, folder).collect()
    assert len(rows) == len(exact) and exact
    for r in rows:
        week, impressions, total = exact[r.level, r.id, r.week_start]
        assert r.impressions == impressions
        assert abs(r.week_reach - week) <= 0.05 * week and abs(r.total_reach - total) <= 0.05 * total


def test_any_range_comes_from_the_daily_table(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    since, until = dt.date(2025, 1, 10), dt.date(2025, 2, 3)
    got = {(r.level, r.id): r for r in reach.reach_between(reach.build_daily_reach(spark, folder), since, until).collect()}
    exact = duck(folder).sql(f"""WITH {EVENTS_CTE} SELECT account_id, count(DISTINCT person_id), count(*) FROM ev
        WHERE event_type = 'impression' AND person_id IS NOT NULL AND day BETWEEN '{since}' AND '{until}' GROUP BY ALL""").fetchall()
    assert exact
    for account, people, impressions in exact:
        row = got["account", account]
        assert row.impressions == impressions and abs(row.reach - people) <= 0.05 * people
