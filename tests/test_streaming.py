"""Streaming jobs: exactly-once landing across restarts, hourly totals and spend alerts."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adspark.streaming import delivery as streams

T0 = dt.datetime(2025, 1, 1, 10, 0, tzinfo=dt.timezone.utc)


def _events(rows):
    cols = ["delivery_id", "event_time", "ingested_at", "account_id", "campaign_id", "adset_id", "ad_id",
            "publisher_platform", "platform_position", "person_id", "event_type", "action_type",
            "action_video_type", "conversion_source", "spend_micros", "value_micros"]
    full = []
    for d, ev_min, ing_min, acct, etype, spend in rows:
        full.append((d, T0 + dt.timedelta(minutes=ev_min), T0 + dt.timedelta(minutes=ing_min), acct, "c1", "s1",
                     f"ad{d % 2}", "facebook", "feed", d % 3, etype, None, None, None, spend, None))
    df = pd.DataFrame(full, columns=cols)
    schema = pa.schema([("delivery_id", pa.int64()), ("event_time", pa.timestamp("us", tz="UTC")),
                        ("ingested_at", pa.timestamp("us", tz="UTC")), ("account_id", pa.string()),
                        ("campaign_id", pa.string()), ("adset_id", pa.string()), ("ad_id", pa.string()),
                        ("publisher_platform", pa.string()), ("platform_position", pa.string()),
                        ("person_id", pa.int64()), ("event_type", pa.string()), ("action_type", pa.string()),
                        ("action_video_type", pa.string()), ("conversion_source", pa.string()),
                        ("spend_micros", pa.int64()), ("value_micros", pa.int64())])
    return pa.Table.from_pandas(df, schema=schema, preserve_index=False)


# Made-up delivery events: (delivery_id, event minute, ingest minute, account, type, spend_micros).
FIRST = [(1, 0, 1, "a", "impression", 400_000), (2, 5, 6, "a", "impression", 400_000),
         (2, 5, 6, "a", "impression", 400_000), (3, 70, 71, "b", "click", 0),
         (4, 10, 3000, "a", "impression", 300_000)]
SECOND = [(5, 80, 81, "a", "impression", 500_000), (3, 70, 71, "b", "click", 0),
          (6, 90, 95, "b", "action", 0), (7, 15, 4000, "a", "impression", 200_000)]


@pytest.fixture()
def landing_dir():
    return tempfile.mkdtemp(prefix="adspark-stream-")


def test_dedup_is_exactly_once_across_restarts(spark, landing_dir):
    folder = f"{landing_dir}/ad_delivery.parquet"
    import os
    os.makedirs(folder)
    pq.write_table(_events(FIRST), f"{folder}/part-0.parquet")
    first = streams.delivery_stream_dedup(spark, landing_dir)
    assert sorted(r.delivery_id for r in first.collect()) == [1, 2, 3, 4]
    # A restart with a new file: only new events land, the redelivered id 3 is dropped.
    pq.write_table(_events(SECOND), f"{folder}/part-1.parquet")
    second = streams.delivery_stream_dedup(spark, landing_dir)
    assert sorted(r.delivery_id for r in second.collect()) == [1, 2, 3, 4, 5, 6, 7]
    # A rerun with nothing new changes nothing.
    again = streams.delivery_stream_dedup(spark, landing_dir)
    assert again.count() == 7

    hourly = {(r.ad_id, r.hour.replace(tzinfo=None)): r for r in streams.delivery_stream_hourly(spark, landing_dir).collect()}
    batch = spark.read.parquet(folder).dropDuplicates(["delivery_id"]).groupBy(
        "ad_id", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count_if(F.col("event_type") == "impression").alias("i"), F.sum("spend_micros").alias("s"))
    for r in batch.collect():
        h = hourly[(r.ad_id, r.hour.replace(tzinfo=None))]
        assert h.impressions == r.i and h.spend == Decimal(r.s) / Decimal(1_000_000)
    assert len(hourly) == batch.count()

    alerts = streams.stream_spend_alerts(spark, landing_dir, threshold=1.0).collect()
    # Account a on 2025-01-01 in ingest order: 0.4 (id 1), 0.8 (id 2), 1.3 (id 5) -> alert at id 5.
    assert [(a.account_id, a.trigger_delivery_id, float(a.spend_at_trigger)) for a in alerts] == [("a", 5, 1.3)]
    assert len(streams.stream_spend_alerts(spark, landing_dir, threshold=1.0).collect()) == 1


def test_spend_alert_carries_spend_across_batches(spark, landing_dir):
    import os

    folder = f"{landing_dir}/ad_delivery.parquet"
    os.makedirs(folder)
    pq.write_table(_events(FIRST), f"{folder}/part-0.parquet")
    # Account a after the first file: 0.4 + 0.4 + 0.3 = 1.1, below 1.2.
    assert streams.stream_spend_alerts(spark, landing_dir, threshold=1.2).count() == 0
    pq.write_table(_events(SECOND), f"{folder}/part-1.parquet")
    alerts = streams.stream_spend_alerts(spark, landing_dir, threshold=1.2).collect()
    # The second batch's first event of a in stream order (id 5, +0.5) takes it to 1.6.
    assert [(a.account_id, a.trigger_delivery_id, a.spend_at_trigger) for a in alerts] == [
        ("a", 5, Decimal("1.600000"))]
    # A rerun with nothing new emits nothing again.
    assert streams.stream_spend_alerts(spark, landing_dir, threshold=1.2).count() == 1
