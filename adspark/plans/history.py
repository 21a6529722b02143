"""Insights with the attributes that their entities had on the day itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import join_as_of
from ..sources import landing as src
from ..specs import INSIGHT_KEY
from . import reports
from .reference_sql import INSIGHT_FACTS_CTE, duck_clean
from .typing import convert

ATTRIBUTES = {
    ("ads", "ad_id"): {"ad_status": ("string", "status")},
    ("ad_sets", "adset_id"): {"adset_status": ("string", "status"), "adset_daily_budget": ("money", "daily_budget")},
    ("ad_campaigns", "campaign_id"): {"campaign_status": ("string", "status"), "campaign_daily_budget": ("money", "daily_budget"),
                                      "campaign_bid_strategy": ("string", "bid_strategy")},
}
"""Snapshot table and insights column of its id: attribute -> kind and snapshot column."""


def insights_as_of_day(spark: SparkSession, landing: str) -> DataFrame:
    """Spend with the status and budget that the ad, ad set and campaign had at the end of that day."""
    rows = reports.ad_insights(spark, landing, columns=("spend", "adset_id", "campaign_id"))
    for (table, id_col), attributes in ATTRIBUTES.items():
        versions = src.snapshots(spark, landing, table).withColumn("since", convert("time", F.col("updated_time")))
        columns = {name: convert(kind, F.col(c)) for name, (kind, c) in attributes.items()}
        rows = join_as_of(rows, versions, id_col, "date_start", "since", "extracted_at", columns)
    return rows.select(*INSIGHT_KEY, "spend", *[name for attributes in ATTRIBUTES.values() for name in attributes])


def _as_of_sql(table: str, column: str, id_col: str) -> str:
    return (f"(SELECT {column} FROM {table} s WHERE s.id = f.{id_col} AND TRY_CAST(s.updated_time AS TIMESTAMPTZ) < "
            f"CAST(f.date_start + 1 AS TIMESTAMPTZ) ORDER BY TRY_CAST(s.updated_time AS TIMESTAMPTZ) DESC, extracted_at DESC LIMIT 1)")


INSIGHTS_AS_OF_DAY_SQL = f"""
WITH {INSIGHT_FACTS_CTE}
SELECT account_id, ad_id, date_start, publisher_platform, platform_position, spend,
       {_as_of_sql("ads", duck_clean("status"), "ad_id")} AS ad_status,
       {_as_of_sql("ad_sets", duck_clean("status"), "adset_id")} AS adset_status,
       {_as_of_sql("ad_sets", "TRY_CAST(daily_budget AS BIGINT)", "adset_id")} AS adset_daily_budget,
       {_as_of_sql("ad_campaigns", duck_clean("status"), "campaign_id")} AS campaign_status,
       {_as_of_sql("ad_campaigns", "TRY_CAST(daily_budget AS BIGINT)", "campaign_id")} AS campaign_daily_budget,
       {_as_of_sql("ad_campaigns", duck_clean("bid_strategy"), "campaign_id")} AS campaign_bid_strategy
FROM facts f
"""
