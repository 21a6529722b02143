"""Re-requesting failed extracts until they complete or are given up."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.failures import is_retryable
from ..session import checkpoint_dir
from ..sources import landing as src
from ..sources.api import MAX_ATTEMPTS
from ..sources.recorded import scan_recorded
from . import extracts
from .sync import scannable_requests

PAGE_COLUMNS = ("request_id", "report_name", "account_id", "fetched_at", "page_no", "data", "paging", "summary")


def rerun_failed_extracts(spark: SparkSession, landing: str, scan: Callable[[DataFrame, int], DataFrame],
                          max_rounds: int = MAX_ATTEMPTS) -> DataFrame:
    """Re-request the extracts of the re-run plan and merge their pages with the landed ones.

    ``scan(requests, round)`` returns pages as ``scan_report_api`` does.
    Round 1 takes the requests that the retry plan marks for a re-run. A
    request whose pages all arrived is completed; one that failed with a
    retryable error goes into the next round; anything else is given up.
    Each round's pages are checkpointed, so lineage stays one round deep.

    ``outcome`` tells the rows apart: pages that were ``landed`` before, new
    pages of ``completed`` requests, which replace the landed ones, and one
    row with the error for each request ``given_up``.
    """
    checkpoint_dir(spark)
    plan = extracts.retry_candidates(spark, landing).where("rerun").select("request_id")
    pending = reqs = scannable_requests(spark, landing).join(plan, "request_id", "left_semi").checkpoint()
    fresh = None
    for rnd in range(1, max_rounds + 1):
        pages = scan(pending, rnd).withColumn("round", F.lit(rnd)).checkpoint()
        failed = pages.where(~F.col("ok"))
        again = failed.where(is_retryable(F.col("failure_class"))) if rnd < max_rounds else failed.limit(0)
        done = pages.join(failed, "request_id", "left_anti").withColumn("outcome", F.lit("completed"))
        lost = failed.join(again.select("request_id"), "request_id", "left_anti").withColumn("outcome", F.lit("given_up"))
        part = done.unionByName(lost).select(*PAGE_COLUMNS, "round", "outcome", "error")
        fresh = part if fresh is None else fresh.unionByName(part)
        pending = reqs.join(again, "request_id", "left_semi")
        if pending.isEmpty():
            break
    landed = src.insight_pages(spark, landing).join(fresh.where("outcome = 'completed'"), "request_id", "left_anti")
    return landed.select(*PAGE_COLUMNS, F.lit(0).alias("round"), F.lit("landed").alias("outcome"),
                         F.lit(None).cast("string").alias("error")).unionByName(fresh)


def rerun_recorded_extracts(spark: SparkSession, landing: str) -> DataFrame:
    """Re-run the failed extracts against the recorded responses; each round tries further recorded calls."""
    return rerun_failed_extracts(
        spark, landing, lambda requests, rnd: scan_recorded(spark, landing, requests, MAX_ATTEMPTS * rnd))
