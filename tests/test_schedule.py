"""Planned extract windows against a day-by-day check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from adspark.plans import custom, reports, schedule
from adspark.session import warehouse_for

DAY = dt.timedelta(days=1)


def _plain(requests, done, since, as_of):
    out = []
    for account in sorted({r.account_id for r in requests}):
        covered = {r.since + i * DAY for r in done if r.account_id == account and r.since for i in range((r.until - r.since).days + 1)}
        run = []
        day = since
        while day <= as_of:
            needed = day < as_of and (day not in covered or day >= as_of - 3 * DAY)
            if run and (not needed or day.day == 1):
                out.append((account, run[0], run[-1], sum(d not in covered for d in run)))
                run = []
            run += [day] * needed
            day += DAY
    return out


def test_windows_equal_plain_check(spark, landing):
    requests = schedule._requests(spark, landing).collect()
    done = schedule.completed(spark, landing, schedule._requests(spark, landing)).collect()
    since, as_of = min(r.since for r in requests if r.since), max(r.requested_on for r in requests)
    got = sorted(tuple(r) for r in schedule.plan_next_extracts(spark, landing).collect())
    assert 0 < len(done) < len(requests) and got == _plain(requests, done, since, as_of)

    schedule.plan_next_extracts(spark, landing)
    assert spark.read.parquet(f"{warehouse_for(spark, landing)}/planned_requests").count() == len(got)


def test_finished_run_leaves_only_revised_days(spark):
    requests = spark.createDataFrame([("act_1",), ("act_2",)], "account_id string")
    done = requests.select("account_id", F.lit(dt.date(2025, 1, 1)).alias("since"), F.lit(dt.date(2025, 3, 1)).alias("until"))
    rows = schedule.needed_windows(requests, done, dt.date(2025, 1, 5), dt.date(2025, 2, 2)).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(dt.date(2025, 1, 30), dt.date(2025, 1, 31), 0)] * 2 + [(dt.date(2025, 2, 1), dt.date(2025, 2, 1), 0)] * 2


def test_report_of_one_account_and_range(spark, landing):
    facts = reports.ad_insights(spark, landing, columns=("spend",))
    account = facts.groupBy("account_id").count().orderBy(F.desc("count")).first().account_id
    since, until = dt.date(2025, 1, 10), dt.date(2025, 2, 5)
    mine = facts.where((F.col("account_id") == account) & F.col("date_start").between(since, until))
    got = custom.account_insights(spark, landing, account, since, until)
    assert 0 < got.count() == mine.count()
    week = custom.account_insights(spark, landing, f"act_{account}", date_preset="last_7d", as_of=dt.date(2025, 2, 1))
    assert week.agg(F.min("date_start"), F.max("date_start")).first() == (dt.date(2025, 1, 25), dt.date(2025, 1, 31))
