"""The insights report built from an advertiser's own delivery log instead of the API."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import DECIMAL
from ..session import warehouse_for, write_table
from . import delivery, reports

NAMES = ("account_name", "campaign_name", "adset_name", "ad_name")


def _action_lists(spark: SparkSession, landing: str) -> DataFrame:
    """Per ad, day and placement, the action entries in order of type and video type."""
    counted = delivery.aggregate_delivery_actions(spark, landing).where("action_type is not null")
    entry = F.struct("action_type", "action_video_type", F.col("actions").cast(DECIMAL).alias("actions"), "value")
    return counted.groupBy(*delivery.PLACEMENT_KEY).agg(F.sort_array(F.collect_list(entry)).alias("entries"))


def _entries(keep: str) -> Column:
    """The entries whose figure ``keep`` is known, as an action list; none gives NULL."""
    kept = F.filter("entries", lambda e: e[keep].isNotNull())
    made = F.transform(kept, lambda e: F.struct(
        e["action_type"].alias("action_type"), e["action_video_type"].alias("action_video_type"), e[keep].alias("value")))
    return F.when(F.size(made) > 0, made)


def _purchase_roas() -> Column:
    """Value of all purchases over spend, as the list of one entry that the API returns."""
    values = F.filter("entries", lambda e: (e["action_type"] == "omni_purchase") & e["value"].isNotNull())
    total = F.aggregate(values, F.lit(0).cast("decimal(28,6)"), lambda t, e: (t + e["value"]).cast("decimal(28,6)"))
    roas = F.round(total.cast(DECIMAL) / F.col("spend"), 6).cast(DECIMAL)
    entry = F.struct(F.lit("omni_purchase").alias("action_type"), F.lit(None).cast("string").alias("action_video_type"),
                     roas.alias("value"))
    return F.when((F.size(values) > 0) & (F.col("spend") != 0), F.array(entry))


def insights_from_delivery(spark: SparkSession, landing: str) -> DataFrame:
    """Insight records with nested action lists, one per ad, day and placement of the delivery log.

    Names, buying type and objective are the newest ones of each entity.
    Fields that the log can't give are left out.
    """
    daily = delivery.delivery_daily(spark, landing)
    rows = daily.join(_action_lists(spark, landing), delivery.PLACEMENT_KEY, "left")
    entities = (
        (reports.accounts_report(spark, landing).select("account_id", F.col("name").alias("account_name")), "account_id"),
        (reports.campaigns_report(spark, landing).select(
            F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"), "buying_type", "objective"), "campaign_id"),
        (reports.adsets_report(spark, landing).select(F.col("id").alias("adset_id"), F.col("name").alias("adset_name")), "adset_id"),
        (reports.ad_summary_report(spark, landing).select(F.col("id").alias("ad_id"), F.col("name").alias("ad_name")), "ad_id"),
    )
    for entity, key in entities:
        rows = rows.join(entity, key, "left")
    return rows.select(
        "account_id", "campaign_id", "adset_id", "ad_id", *NAMES, "buying_type", "objective", "spend", "impressions",
        "clicks", "reach", "frequency", _entries("actions").alias("actions"), _entries("value").alias("action_values"),
        _purchase_roas().alias("purchase_roas"), F.col("day").alias("date_start"), F.col("day").alias("date_stop"),
        "publisher_platform", "platform_position")


def build_insights_from_delivery(spark: SparkSession, landing: str) -> DataFrame:
    """Write the records nested and, in the columns of the insights table, flattened.

    The flattened table ``ad_insights_from_delivery`` comes from the same
    pivot as records of the API.
    """
    folder = warehouse_for(spark, landing)
    nested = write_table(insights_from_delivery(spark, landing), f"{folder}/insight_records_from_delivery", ["date_start"])
    flat = reports.flatten_insights(nested.select(F.to_variant_object(F.struct("*")).alias("v")),
                                    reports.insights_spec(spark, landing))
    write_table(flat, f"{folder}/ad_insights_from_delivery", ["date_start"])
    return nested
