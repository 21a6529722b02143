"""Scanning the API's answers and merging them into the stored insights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, warehouse_for, write_table
from ..sources.pages import page_records
from ..sources.recorded import scan_recorded
from ..specs import INSIGHT_KEY, INSIGHTS_REPORTS, INSIGHTS_SPEC, ReportSpec
from . import extracts, reports

FIGURES = ("spend", "impressions", "clicks")


def scannable_requests(spark: SparkSession, landing: str) -> DataFrame:
    """Valid extract requests; the accounts report is asked of ``me``."""
    return extracts.validated_requests(spark, landing).where("valid").select(
        "request_id", "report_name", F.coalesce("account_id", F.lit("me")).alias("account_id"), "since", "until")


def scan_report_api(spark: SparkSession, landing: str) -> DataFrame:
    """Every page of every valid extract request, or why it did not arrive."""
    return scan_recorded(spark, landing, scannable_requests(spark, landing))


def scanned_insights(spark: SparkSession, landing: str) -> DataFrame:
    """The insights table as the scan returns it: per key the record answered last."""
    requests = scannable_requests(spark, landing).where(F.col("report_name").isin(*INSIGHTS_REPORTS))
    pages = scan_recorded(spark, landing, requests).where("ok").withColumnRenamed("response_id", "page_id")
    return reports.ad_insights(spark, landing, INSIGHTS_SPEC, records=page_records(pages))


def insights_from_api(rows: DataFrame, spec: ReportSpec = INSIGHTS_SPEC) -> DataFrame:
    """The daily insights report of the rows that ``sources.api_table`` reads, as ``reports.ad_insights`` builds it."""
    place = F.shiftleft(F.col("page_no").cast("bigint"), 32) + F.col("position")
    pages = rows.select(place.alias("page_id"), F.lit(0).alias("request_id"), F.lit(spec.report_name).alias("report_name"),
                        "account_id", "fetched_at", "page_no", F.array("record").alias("data"))
    return reports.ad_insights(rows.sparkSession, "", spec, records=page_records(pages))


def sync_ad_insights(spark: SparkSession, landing: str) -> DataFrame:
    """Merge the scanned insights into table ``ad_insights_synced`` and report each key's change.

    A scanned record replaces the stored one, whatever their times. The
    merged table is written whole from the landed pages and the scan, so
    loading the same responses again leaves it unchanged.
    """
    checkpoint_dir(spark)
    old = reports.ad_insights(spark, landing, INSIGHTS_SPEC).alias("old")
    new = scanned_insights(spark, landing).alias("new")
    same = F.lit(True)
    for k in INSIGHT_KEY:
        same = same & F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}"))
    both = old.withColumn("stored", F.lit(True)).alias("old").join(
        new.withColumn("scanned", F.lit(True)).alias("new"), same, "full")
    stays = [F.when(F.col("scanned"), F.col(f"new.`{c}`")).otherwise(F.col(f"old.`{c}`")).alias(c) for c in new.columns]
    change = F.when(F.col("scanned").isNull(), "kept").when(F.col("stored").isNull(), "inserted").otherwise("updated")
    merged = both.select(*stays, change.alias("change"), F.col("old.spend").alias("old_spend")).checkpoint()
    write_table(merged.drop("change", "old_spend"), f"{warehouse_for(spark, landing)}/ad_insights_synced", ["date_start"])
    return merged.select(*INSIGHT_KEY, "change", "old_spend", *FIGURES)
