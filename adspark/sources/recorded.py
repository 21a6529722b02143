"""Scanning reports from recorded API responses instead of the API.

``api_responses`` holds what the API answered, call by call. The scan gives
the pages that a live one would have given: each page's calls are tried in
recorded order up to the attempt limit, rate limits and transient errors are
retried, any other failure ends the request, and ``paging.next`` leads on.

Which call answers a page is decided per URL. Following the links needs only
a hash of each URL, so a request's pages are never held together; their
bodies are joined back afterwards.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.failures import error_fields, failure_class, is_retryable
from ..session import checkpoint_dir, read_landing
from .api import MAX_ATTEMPTS
from .pages import ensure_session

LINK_SCHEMA = "request_id bigint, response_id bigint, page_no int, lost string"


def answered_calls(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per request and URL the call that settles the page: its first success, final failure or last attempt."""
    body = F.when(F.col("body").rlike("^[ \\t\\n\\r]*\\{"), F.try_parse_json("body"))
    code, transient = error_fields(F.col("body"))
    calls = responses.withColumn("json", body).withColumn(
        "ok", F.coalesce((F.col("status_code") == 200)
                         & F.try_variant_get("json", "$.data", "array<variant>").isNotNull(), F.lit(False)))
    failed = F.when(F.col("status_code") == 200, F.lit("fatal")).otherwise(
        failure_class(F.col("status_code"), code, transient, F.col("transport_error")))
    calls = calls.withColumn("failure_class", F.when(~F.col("ok"), failed))
    # Only these small columns are sorted; the bodies are joined back by response_id.
    settled = F.col("ok") | ~is_retryable(F.col("failure_class"))
    small = calls.select("request_id", "url", "response_id", "ok", "failure_class", settled.alias("settled"),
                         F.try_variant_get("json", "$.paging.next", "string").alias("next"))
    order = Window.partitionBy("request_id", "url").orderBy("response_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    tried = small.withColumn("attempts", F.row_number().over(order)).withColumn(
        "over", F.coalesce(F.bool_or("settled").over(before), F.lit(False)))
    tried = tried.where(~F.col("over") & (F.col("attempts") <= max_attempts))
    return tried.groupBy("request_id", "url").agg(
        F.max_by(F.struct("response_id", "ok", "failure_class", "attempts", "next"), "attempts").alias("call"),
        F.min("response_id").alias("first")).select("request_id", "url", "first", "call.*")


def _follow(key: tuple, pages: pd.DataFrame) -> pd.DataFrame:
    """Number the pages of one request along their links, from the first URL called."""
    links = {p.url: p for p in pages.itertuples(index=False)}
    at = pages.loc[pages["first"].idxmin(), "url"]
    rows = []
    while at in links:
        page = links.pop(at)  # a link back to an earlier page finds no further call
        rows.append((key[0], page.response_id, len(rows) + 1, None))
        at = page.next if page.ok else 0
    if at:
        rows.append((key[0], None, len(rows) + 1, "no response was recorded for the next page"))
    return pd.DataFrame(rows, columns=["request_id", "response_id", "page_no", "lost"]).astype(
        {"response_id": "Int64", "lost": object})


def scan_recorded(spark: SparkSession, landing: str, requests: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Pages of ``requests`` (request_id, report_name, account_id) from the recorded responses.

    One row per page, with the failure on the row of a page that did not
    arrive; a request without any response has one such row.
    """
    ensure_session(spark)
    checkpoint_dir(spark)
    responses = read_landing(spark, landing, "api_responses").join(
        requests.select("request_id"), "request_id", "left_semi")
    calls = answered_calls(responses, max_attempts).checkpoint()
    # Zero stands for "no next page".
    hashed = calls.select("request_id", "first", "response_id", "ok", F.xxhash64("url").alias("url"),
                          F.when(F.col("next").isNotNull(), F.xxhash64("next")).otherwise(F.lit(0)).alias("next"))
    pages = hashed.groupBy("request_id").applyInPandas(_follow, LINK_SCHEMA)
    bodies = responses.select("response_id", "responded_at", F.col("transport_error"), F.col("body"))
    found = requests.select("request_id", "report_name", "account_id").join(pages, "request_id", "left").join(
        calls.select("response_id", "ok", "failure_class", "attempts"), "response_id", "left").join(
        bodies, "response_id", "left")
    json = F.when(F.col("ok"), F.try_parse_json("body"))
    ok = F.coalesce("ok", F.lit(False))
    return found.select(
        "request_id", "report_name", "account_id", F.coalesce("page_no", F.lit(1)).alias("page_no"),
        F.col("responded_at").alias("fetched_at"), "response_id",
        F.transform(F.try_variant_get(json, "$.data", "array<variant>"), lambda r: F.to_json(r)).alias("data"),
        F.when(ok, F.struct(F.try_variant_get(json, "$.paging.next", "string").alias("next"))).alias("paging"),
        F.when(ok, F.struct(F.try_variant_get(json, "$.summary.total_count", "bigint").alias("total_count")))
        .alias("summary"),
        ok.alias("ok"), F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.when(~ok, F.coalesce("failure_class", F.lit("fatal"))).alias("failure_class"),
        F.when(~ok, F.coalesce("transport_error", "body", "lost", F.lit("no response was recorded"))).alias("error"))
