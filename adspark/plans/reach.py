"""People reached at any level and over any period, from mergeable daily sketches.

Reach can't be summed: the same person counts once, however many days or ads
reached them. A HyperLogLog sketch per day can be merged instead. The daily
table is built from the events once; every later question reads only sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import week_start
from ..session import warehouse_for, write_table
from . import delivery

LEVELS = {"account": "account_id", "campaign": "campaign_id", "adset": "adset_id", "ad": "ad_id"}
PRECISION = 14
"""Sketches of 2^14 registers: a standard error of 0.8 %, at most 16 kB each."""


def daily_reach(spark: SparkSession, landing: str) -> DataFrame:
    """Impressions and a sketch of the people reached, per account, campaign, ad set and ad, and day."""
    seen = delivery.impressions_with_person(spark, landing, list(LEVELS.values()))
    ads = seen.groupBy(*LEVELS.values(), "day").agg(
        F.hll_sketch_agg("person_id", PRECISION).alias("people"), F.count("*").alias("impressions"))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(c).alias("id")) for level, c in LEVELS.items()])
    return ads.select(F.inline(levels), "day", "people", "impressions").groupBy("level", "id", "day").agg(
        F.hll_union_agg("people").alias("people"), F.sum("impressions").alias("impressions"))


def build_daily_reach(spark: SparkSession, landing: str) -> DataFrame:
    """Write table ``reach_daily``, partitioned by day."""
    return write_table(daily_reach(spark, landing), f"{warehouse_for(spark, landing)}/reach_daily", ["day"])


def reach_between(daily: DataFrame, since: str, until: str) -> DataFrame:
    """People reached from ``since`` to ``until``, both included, for every id of every level."""
    days = daily.where(F.col("day").between(F.lit(since).cast("date"), F.lit(until).cast("date")))
    return days.groupBy("level", "id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("people")).cast("double").alias("reach"),
        F.sum("impressions").alias("impressions"))


def weekly_reach(spark: SparkSession, landing: str) -> DataFrame:
    """People reached per week (Sunday to Saturday) and up to its end, from the daily sketches."""
    weeks = build_daily_reach(spark, landing).groupBy("level", "id", week_start(F.col("day")).alias("week_start")).agg(
        F.hll_union_agg("people").alias("people"), F.sum("impressions").alias("impressions"))
    so_far = Window.partitionBy("level", "id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return weeks.select(
        "level", "id", "week_start", F.hll_sketch_estimate("people").cast("double").alias("week_reach"),
        F.hll_sketch_estimate(F.hll_union_agg("people").over(so_far)).cast("double").alias("total_reach"), "impressions")
