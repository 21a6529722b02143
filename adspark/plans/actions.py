"""The action detail table: every action entry of the newest insight records, with its video type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..operators.flatten import action_entries
from ..session import warehouse_for, write_table
from ..specs import ACTION_FAMILIES, INSIGHT_KEY
from . import reports
from .typing import DECIMAL

NEWEST = ("fetched_at", "page_id", "position")


def _entries_of(family: str) -> Column:
    """The entries of one family with their place in its list; empty when it is not a list."""

    def entry(e: Column, i: Column) -> Column:
        return F.struct(F.lit(family).alias("family"), e["action_type"].alias("action_type"),
                        e["action_video_type"].alias("action_video_type"), i.alias("entry_no"),
                        e["value"].try_cast(DECIMAL).alias("value"))

    listed = F.transform(action_entries(F.col("v"), family), entry)
    empty = f"array<struct<family: string, action_type: string, action_video_type: string, entry_no: int, value: {DECIMAL}>>"
    return F.coalesce(listed, F.array().cast(empty))


def ad_actions(spark: SparkSession, landing: str) -> DataFrame:
    """One row per insights key, family, action type and video type.

    Types stay as written. Of repeated entries the last counts, also when it
    has no value; nothing is summed, as lists hold totals beside their parts.
    Only the newest record of a key contributes.
    """
    records = reports.keyed_records(spark, landing)
    per_family = [_entries_of(family) for family, _ in ACTION_FAMILIES]
    lists = records.select(*INSIGHT_KEY, *NEWEST, F.concat(*per_family).alias("entries"))
    newest = latest_per_key(lists, list(INSIGHT_KEY), list(NEWEST))
    entries = newest.select(*INSIGHT_KEY, F.explode("entries").alias("e")).select(*INSIGHT_KEY, "e.*")
    # The rows are already grouped by the insights key, so this grouping adds no shuffle.
    kept = entries.groupBy(*INSIGHT_KEY, "family", "action_type", "action_video_type").agg(
        F.max_by(F.struct("value"), "entry_no").alias("last"))
    return kept.select(*kept.columns[:-1], F.col("last.value").alias("value"))


def build_ad_actions(spark: SparkSession, landing: str) -> DataFrame:
    """Build and write table ``ad_actions``, partitioned by date_start."""
    return write_table(ad_actions(spark, landing), f"{warehouse_for(spark, landing)}/ad_actions", ["date_start"])
