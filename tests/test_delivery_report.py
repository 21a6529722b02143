"""Insights built from the delivery log go through the pivot like records of the API."""

from __future__ import annotations

from adspark.plans import delivery_report
from adspark.plans.reference_sql import EVENTS_CTE
from adspark.session import warehouse_for

from .compare import assert_same, duck

KEY = "ad_id, day, publisher_platform, platform_position"
FLAT_SQL = f"""
WITH {EVENTS_CTE},
sums AS (
  SELECT {KEY}, action_type, action_video_type, count(*) AS n, sum(value_micros) / 1e6 AS value
  FROM ev WHERE event_type IN ('click', 'action') AND action_type IS NOT NULL GROUP BY ALL
),
days AS (SELECT {KEY}, sum(spend_micros) / 1e6 AS spend, count(*) FILTER (WHERE event_type = 'impression') AS impressions
         FROM ev GROUP BY ALL),
-- Of several entries of a type, the pivot keeps the last: the greatest video type.
wide AS (
  SELECT {KEY}, max(n) FILTER (WHERE action_type = 'link_click') AS link_click,
         arg_max(n, coalesce(action_video_type, '')) FILTER (WHERE action_type = 'video_view') AS video_view,
         max(n) FILTER (WHERE action_type = 'omni_purchase') AS omni_purchase,
         sum(value) FILTER (WHERE action_type = 'omni_purchase') AS value_omni_purchase
  FROM sums GROUP BY ALL
)
SELECT ad_id, day AS date_start, publisher_platform, platform_position, spend, impressions, link_click, video_view, omni_purchase,
       value_omni_purchase, CASE WHEN spend <> 0 THEN round(value_omni_purchase / spend, 6) END AS roas_omni_purchase
FROM days LEFT JOIN wide USING ({KEY})
"""


def test_flattened_columns_equal_direct_counts(spark, landing):
    nested = delivery_report.build_insights_from_delivery(spark, landing)
    flat = spark.read.parquet(f"{warehouse_for(spark, landing)}/ad_insights_from_delivery")
    con = duck(landing)
    columns = [c for c in con.sql(FLAT_SQL).columns]
    assert assert_same(flat.select(*columns), con, FLAT_SQL) == nested.count()


def test_lists_are_ordered_and_never_empty(spark, landing):
    order = lambda e: (e.action_type, e.action_video_type is not None, e.action_video_type or "")
    for row in delivery_report.insights_from_delivery(spark, landing).select("actions", "action_values", "purchase_roas").collect():
        for entries in row:
            assert entries is None or (entries and list(entries) == sorted(entries, key=order))
