"""Planning the next extract run from what the earlier ones brought in."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.upsert import upsert
from ..session import checkpoint_dir, warehouse_for
from ..sources import landing as src
from ..sources.recorded import scan_recorded
from ..specs import INSIGHTS_REPORTS
from . import extracts

REVISED_DAYS = 3
"""The platform still revises the figures of this many days."""


def _requests(spark: SparkSession, landing: str) -> DataFrame:
    """Valid insights requests with the day on which they were made."""
    made = src.extract_requests(spark, landing).select("request_id", F.to_date("requested_at").alias("requested_on"))
    valid = extracts.validated_requests(spark, landing).where(F.col("valid") & F.col("report_name").isin(*INSIGHTS_REPORTS))
    return valid.select("request_id", "report_name", "account_id", "since", "until").join(made, "request_id")


def completed(spark: SparkSession, landing: str, requests: DataFrame) -> DataFrame:
    """The requests whose pages all arrived."""
    pages = scan_recorded(spark, landing, requests.select("request_id", "report_name", "account_id"))
    failed = pages.where(~F.col("ok")).select("request_id").distinct()
    return requests.join(failed, "request_id", "left_anti")


def needed_windows(requests: DataFrame, done: DataFrame, since: dt.date, as_of: dt.date) -> DataFrame:
    """Date windows to request per account: days that no ``done`` request covers, and days still being revised.

    ``requests`` names the accounts; windows lie between ``since`` and the day
    before ``as_of`` and never cross the end of a month.
    """
    last = F.lit(as_of) - F.expr("interval 1 day")
    period = F.explode(F.sequence(F.lit(since), last.cast("date")))
    days = requests.select("account_id").distinct().select("account_id", period.alias("day"))
    ranges = done.select("account_id", F.greatest("since", F.lit(since)).alias("first"), F.least("until", last.cast("date")).alias("last"))
    covered = ranges.where("first <= last").distinct().select("account_id", F.explode(F.sequence("first", "last")).alias("day")).distinct()
    marked = days.join(covered.withColumn("covered", F.lit(True)), ["account_id", "day"], "left")
    needed = marked.where(F.col("covered").isNull() | (F.col("day") >= F.date_sub(F.lit(as_of), REVISED_DAYS)))
    # Days of one run have the same distance from their number in the month.
    month = Window.partitionBy("account_id", F.trunc("day", "month")).orderBy("day")
    runs = needed.withColumn("run", F.date_sub("day", F.row_number().over(month)))
    return runs.groupBy("account_id", F.trunc("day", "month").alias("month"), "run").agg(
        F.min("day").alias("since"), F.max("day").alias("until"), F.count_if(F.col("covered").isNull()).cast("int").alias("missing_days")
    ).select("account_id", "since", "until", "missing_days")


def plan_next_extracts(spark: SparkSession, landing: str, as_of: dt.date | None = None) -> DataFrame:
    """The windows that the next run must request, also written as requests to table ``planned_requests``.

    ``as_of`` is by default the day of the newest request. A window's request
    id follows from its account, dates and ``as_of``, so planning the same run
    again replaces its requests and never repeats or skips one.
    """
    checkpoint_dir(spark)
    requests = _requests(spark, landing).checkpoint()
    since, newest = requests.agg(F.min("since"), F.max("requested_on")).first()
    as_of = as_of or newest
    if since is None or since >= as_of:
        return spark.createDataFrame([], "account_id string, since date, until date, missing_days int")
    windows = needed_windows(requests, completed(spark, landing, requests), since, as_of).checkpoint()
    planned = windows.select(
        F.xxhash64("account_id", "since", "until", F.lit(as_of)).alias("request_id"), F.lit(INSIGHTS_REPORTS[0]).alias("report_name"),
        "account_id", "since", "until", F.lit(None).cast("string").alias("date_preset"), F.lit(as_of).alias("planned_for"))
    upsert(planned, f"{warehouse_for(spark, landing)}/planned_requests", ["request_id"], ["planned_for"])
    return windows
