"""Extract bookkeeping: request validation, date windows, page completeness,
coverage gaps, failure classification and the re-run plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.accounts import normalize_account_id
from ..functions.failures import error_fields, failure_class, is_retryable, wait_seconds
from ..functions.metrics import week_start
from ..operators.dedup import latest_per_key
from ..session import warehouse_for, write_table
from ..sources import landing as src
from ..sources.pages import ensure_session
from ..specs import INSIGHTS_REPORTS

ACCOUNTS_REPORT = "ad_accounts_report"


def validated_requests(spark: SparkSession, landing: str) -> DataFrame:
    """Every extract request with its normalized account id, validity and reject reason.

    Reasons, first that applies: ``bad_account_id``; ``reversed_range``
    (until before since); ``missing_date`` (an insights request with exactly
    one date). The accounts report is not scoped to an account, and entity
    reports ignore dates.
    """
    ensure_session(spark)
    req = src.extract_requests(spark, landing)
    is_accounts = F.col("report_name") == ACCOUNTS_REPORT
    is_insights = F.col("report_name").isin(*INSIGHTS_REPORTS)
    norm = normalize_account_id(F.col("account_id"))
    reason = (
        F.when(~is_accounts & norm.isNull(), "bad_account_id")
        .when(is_insights & (F.col("until") < F.col("since")), "reversed_range")
        .when(is_insights & (F.col("since").isNull() != F.col("until").isNull()), "missing_date")
    )
    return req.select(
        "request_id", "report_name", F.col("account_id").alias("account_raw"),
        F.when(~is_accounts, norm).alias("account_id"), "since", "until",
        reason.isNull().alias("valid"), reason.alias("reject_reason"),
    )


def validate_extract_requests(spark: SparkSession, landing: str) -> DataFrame:
    """Validate every request and write the rejected ones, with reasons, to ``request_rejects``."""
    checked = validated_requests(spark, landing)
    write_table(checked.where(~F.col("valid")), f"{warehouse_for(spark, landing)}/request_rejects")
    return checked


def _insight_ranges(spark: SparkSession, landing: str) -> DataFrame:
    return validated_requests(spark, landing).where(
        F.col("valid") & F.col("report_name").isin(*INSIGHTS_REPORTS)
        & F.col("since").isNotNull() & F.col("until").isNotNull())


def month_windows(ranges: DataFrame, key: str = "request_id") -> DataFrame:
    """Split each inclusive ``since``..``until`` range into calendar months clipped to it.

    Reversed ranges give no rows (the month sequence would otherwise run
    backwards inside one month).
    """
    r = ranges.where(F.col("since") <= F.col("until"))
    m = r.select(key, "since", "until",
                 F.explode(F.sequence(F.trunc("since", "month"), F.col("until"), F.expr("interval 1 month")))
                 .alias("m"))
    return m.select(key, F.greatest("m", "since").alias("window_start"),
                    F.least(F.last_day("m"), F.col("until")).alias("window_end"))


def week_windows(ranges: DataFrame, key: str = "request_id") -> DataFrame:
    """Split each inclusive ``since``..``until`` range into Sunday-to-Saturday weeks clipped to it."""
    r = ranges.where(F.col("since") <= F.col("until"))
    w = r.select(key, "since", "until",
                 F.explode(F.sequence(week_start(F.col("since")), F.col("until"), F.expr("interval 7 days")))
                 .alias("w"))
    return w.select(key, F.greatest("w", "since").alias("window_start"),
                    F.least(F.date_add("w", 6), F.col("until")).alias("window_end"))


def split_months(spark: SparkSession, landing: str) -> DataFrame:
    """Each valid insights range split into calendar months, clipped to the range."""
    return month_windows(_insight_ranges(spark, landing))


def split_weeks(spark: SparkSession, landing: str) -> DataFrame:
    """Each valid insights range split into Sunday-to-Saturday weeks, clipped to the range."""
    return week_windows(_insight_ranges(spark, landing))


def page_completeness(spark: SparkSession, landing: str) -> DataFrame:
    """Per insights request: did every page land, and does the record count match the API's total?"""
    ensure_session(spark)
    req = src.extract_requests(spark, landing).where(F.col("report_name").isin(*INSIGHTS_REPORTS)).select(
        "request_id")
    pages = src.insight_pages(spark, landing).select(
        "request_id", "page_id", "page_no", "fetched_at", F.size("data").alias("n"),
        F.col("paging.next").alias("next"), F.col("summary.total_count").alias("total"))
    per_page = latest_per_key(pages.select("request_id", "page_no", "fetched_at", "page_id", "n"),
                              ["request_id", "page_no"], ["fetched_at", "page_id"])
    records = per_page.groupBy("request_id").agg(F.sum("n").alias("records"))
    stats = pages.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("pages_landed"),
        F.count_distinct("page_no").cast("int").alias("distinct_pages"),
        F.max("page_no").cast("int").alias("max_page"),
        F.bool_or(F.col("next").isNull()).alias("has_last"),
        F.max_by("total", F.when(F.col("total").isNotNull(), F.struct("fetched_at", "page_id"))).alias("total_count"),
    )
    j = req.join(stats, "request_id", "left").join(records, "request_id", "left")
    out = j.select(
        "request_id", F.coalesce("pages_landed", F.lit(0)).alias("pages_landed"),
        F.coalesce("distinct_pages", F.lit(0)).alias("distinct_pages"),
        F.coalesce("max_page", F.lit(0)).alias("max_page"),
        F.coalesce("has_last", F.lit(False)).alias("has_last"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "total_count",
    )
    complete = (F.col("has_last") & (F.col("distinct_pages") == F.col("max_page"))
                & (F.col("total_count").isNull() | (F.col("records") == F.col("total_count"))))
    return out.withColumn("complete", complete & (F.col("pages_landed") > 0))


def coverage_gaps(spark: SparkSession, landing: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Account-days in ``start``..``end`` (inclusive) that no complete insights extract covered.

    Accounts are those of valid insights requests. Without explicit dates the
    period is the span of those requests. ``incomplete_requests`` counts the
    account's incomplete requests whose range contains the day.
    """
    ranges = _insight_ranges(spark, landing).join(
        page_completeness(spark, landing).select("request_id", "complete"), "request_id", "left")
    if start is None or end is None:
        bounds = ranges.agg(F.min("since").alias("lo"), F.max("until").alias("hi")).first()
        start = start or bounds["lo"]
        end = end or bounds["hi"]
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    accounts = validated_requests(spark, landing).where(
        F.col("valid") & F.col("report_name").isin(*INSIGHTS_REPORTS)).select("account_id").distinct()
    days = accounts.select("account_id", F.explode(F.sequence(lo, hi)).alias("day"))
    covered = ranges.where((F.col("until") >= lo) & (F.col("since") <= hi)).select(
        "account_id", F.coalesce("complete", F.lit(False)).alias("complete"),
        F.explode(F.sequence(F.greatest("since", lo), F.least("until", hi))).alias("day"))
    per_day = covered.groupBy("account_id", "day").agg(
        F.bool_or("complete").alias("covered"), F.count_if(~F.col("complete")).alias("incomplete"))
    j = days.join(per_day, ["account_id", "day"], "left")
    return j.where(~F.coalesce("covered", F.lit(False))).select(
        "account_id", "day", F.coalesce("incomplete", F.lit(0)).cast("int").alias("incomplete_requests"))


def classified_failures(spark: SparkSession, landing: str) -> DataFrame:
    ensure_session(spark)
    f = src.api_failures(spark, landing)
    code, transient = error_fields(F.col("body"))
    f = f.withColumn("error_code", code).withColumn("is_transient", transient)
    cls = failure_class(F.col("status_code"), F.col("error_code"), F.col("is_transient"), F.col("transport_error"))
    f = f.withColumn("class", cls)
    return f.withColumn("retryable", is_retryable(F.col("class"))).withColumn(
        "wait_seconds", wait_seconds(F.col("class"), F.col("attempt"), F.col("retry_after")))


def classify_failures(spark: SparkSession, landing: str) -> DataFrame:
    """Each failed attempt labelled auth / rate_limit / transient / fatal, with the wait before a retry."""
    return classified_failures(spark, landing).select(
        "failure_id", "request_id", "error_code", "class", "retryable", "wait_seconds")


def failures_by_class_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Daily failed attempts per report and class, for monitoring the extract runs."""
    f = classified_failures(spark, landing)
    return f.groupBy(F.to_date("failed_at").alias("day"), "report_name", "class").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("request_id").alias("requests"),
        F.count_if("retryable").alias("retryable"))


MAX_ATTEMPTS = 3


def retry_candidates(spark: SparkSession, landing: str) -> DataFrame:
    """Per failed request: attempts, last failure class and whether to re-run or give up."""
    f = classified_failures(spark, landing)
    last = f.groupBy("request_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.max_by(F.struct("class", "report_name", "failed_at"), F.struct("failed_at", "failure_id")).alias("last"))
    pages = src.insight_pages(spark, landing).where(F.col("paging.next").isNull()).select(
        "request_id", "fetched_at")
    done = last.join(pages, "request_id", "left").groupBy("request_id").agg(
        F.bool_or(F.coalesce(F.col("fetched_at") > F.col("last.failed_at"), F.lit(False))).alias("completed"))
    j = last.join(done, "request_id")
    rerun = ~F.col("completed") & F.col("last.class").isin("rate_limit", "transient") & (
        F.col("attempts") < MAX_ATTEMPTS)
    return j.select(
        "request_id", F.col("last.report_name").alias("report_name"), "attempts",
        F.col("last.class").alias("last_class"), "completed", rerun.alias("rerun"),
        (~F.col("completed") & ~rerun).alias("give_up"))


def retry_plan(spark: SparkSession, landing: str) -> DataFrame:
    """Build the re-run plan and write the requests to re-run to table ``rerun_requests``."""
    plan = retry_candidates(spark, landing)
    write_table(plan.where("rerun"), f"{warehouse_for(spark, landing)}/rerun_requests")
    return plan


# --- reference SQL (DuckDB) restating what the jobs above return -----------------------
_TRIMMED = "regexp_replace(account_id, '^[\\t\\n\\r \\x{85}\\x{A0}\\x{3000}]+|[\\t\\n\\r \\x{85}\\x{A0}\\x{3000}]+$', '', 'g')"

VALIDATE_REQUESTS_SQL = f"""
WITH n AS (
  SELECT *, {_TRIMMED} AS t,
         report_name IN ('ad_insights_report', 'ad_performance_report') AS ins FROM extract_requests),
m AS (
  SELECT *, CASE WHEN report_name = 'ad_accounts_report' THEN NULL
                 WHEN regexp_full_match(t, 'act_[0-9]{{8,16}}') THEN t
                 WHEN regexp_full_match(t, '[0-9]{{8,}}') THEN 'act_' || t END AS norm FROM n),
r AS (
  SELECT *, CASE WHEN report_name <> 'ad_accounts_report' AND norm IS NULL THEN 'bad_account_id'
                 WHEN ins AND until < since THEN 'reversed_range'
                 WHEN ins AND ((since IS NULL) <> (until IS NULL)) THEN 'missing_date' END AS reason FROM m)
SELECT request_id, report_name, account_id AS account_raw, norm AS account_id, since, until,
       reason IS NULL AS valid, reason AS reject_reason FROM r
"""

SPLIT_MONTHS_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
r AS (SELECT request_id, since, until FROM v WHERE valid AND since IS NOT NULL AND until IS NOT NULL
        AND report_name IN ('ad_insights_report', 'ad_performance_report')),
m AS (SELECT request_id, since, until,
             unnest(generate_series(date_trunc('month', since), until, INTERVAL 1 MONTH)) AS m FROM r)
SELECT request_id, CAST(greatest(m, since) AS DATE) AS window_start,
       CAST(least(last_day(m), until) AS DATE) AS window_end FROM m
"""

SPLIT_WEEKS_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
r AS (SELECT request_id, since, until FROM v WHERE valid AND since IS NOT NULL AND until IS NOT NULL
        AND report_name IN ('ad_insights_report', 'ad_performance_report')),
w AS (SELECT request_id, since, until,
             unnest(generate_series(since - CAST(dayofweek(since) AS INTEGER), until, INTERVAL 7 DAY)) AS w FROM r)
SELECT request_id, CAST(greatest(w, since) AS DATE) AS window_start,
       CAST(least(w + INTERVAL 6 DAY, until) AS DATE) AS window_end FROM w
"""

_FAILURE_CLASSES = """
f AS (
  SELECT *, CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
                 THEN TRY_CAST(json_extract(body, '$.error.code') AS INTEGER) END AS error_code,
            CASE WHEN (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
                 THEN TRY_CAST(json_extract(body, '$.error.is_transient') AS BOOLEAN) END AS is_transient
  FROM api_failures),
c AS (
  SELECT *, CASE
    WHEN status_code = 401 OR error_code IN (10, 102, 190, 200, 2500) THEN 'auth'
    WHEN status_code = 429 OR error_code IN (4, 17, 32, 613, 80000, 80001, 80002, 80003, 80004, 80005, 80006,
                                              80008, 80009, 80014) THEN 'rate_limit'
    WHEN coalesce(is_transient, false) OR status_code IN (500, 502, 503, 504) OR error_code IN (1, 2) THEN 'transient'
    WHEN status_code IS NULL AND regexp_matches(lower(transport_error),
      'internal error|rate exceeded|quota exceeded|timeout|temporary failure|service unavailable|connection aborted|connection reset|connection refused|connection error|temporarily unavailable|too many requests')
      THEN 'transient'
    ELSE 'fatal' END AS class
  FROM f)"""

CLASSIFY_FAILURES_SQL = f"""
WITH {_FAILURE_CLASSES}
SELECT failure_id, request_id, error_code, class, class IN ('rate_limit', 'transient') AS retryable,
       CASE WHEN class IN ('rate_limit', 'transient') THEN
         CASE WHEN regexp_full_match(trim(retry_after), '[0-9]+([.][0-9]+)?') AND TRY_CAST(trim(retry_after) AS DOUBLE) > 0 THEN TRY_CAST(trim(retry_after) AS DOUBLE)
              WHEN class = 'rate_limit' THEN 60.0
              ELSE least(pow(2, attempt), 30) END END AS wait_seconds
FROM c
"""

FAILURES_BY_CLASS_DAILY_SQL = f"""
WITH {_FAILURE_CLASSES}
SELECT CAST(timezone('UTC', failed_at) AS DATE) AS day, report_name, class, count(*) AS failures,
       count(DISTINCT request_id) AS requests,
       count(*) FILTER (WHERE class IN ('rate_limit', 'transient')) AS retryable
FROM c GROUP BY ALL
"""

PAGE_COMPLETENESS_SQL = """
WITH req AS (SELECT request_id FROM extract_requests
             WHERE report_name IN ('ad_insights_report', 'ad_performance_report')),
p AS (SELECT request_id, page_id, page_no, fetched_at, len(data) AS n, paging."next" AS nxt,
             summary.total_count AS total FROM insight_pages),
latest AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY request_id, page_no
                                                       ORDER BY fetched_at DESC, page_id DESC) = 1),
s AS (SELECT request_id, count(*) AS pages_landed, count(DISTINCT page_no) AS distinct_pages,
             max(page_no) AS max_page, bool_or(nxt IS NULL) AS has_last,
             arg_max(total, (fetched_at, page_id)) FILTER (WHERE total IS NOT NULL) AS total_count
      FROM p GROUP BY request_id),
r AS (SELECT request_id, sum(n) AS records FROM latest GROUP BY request_id),
o AS (SELECT req.request_id, CAST(coalesce(pages_landed, 0) AS INTEGER) AS pages_landed,
             CAST(coalesce(distinct_pages, 0) AS INTEGER) AS distinct_pages,
             CAST(coalesce(max_page, 0) AS INTEGER) AS max_page, coalesce(has_last, false) AS has_last,
             CAST(coalesce(records, 0) AS BIGINT) AS records, total_count
      FROM req LEFT JOIN s USING (request_id) LEFT JOIN r USING (request_id))
SELECT *, has_last AND distinct_pages = max_page AND (total_count IS NULL OR records = total_count) AS complete
FROM o
"""

RETRY_PLAN_SQL = f"""
WITH {_FAILURE_CLASSES},
l AS (SELECT request_id, CAST(count(*) AS INTEGER) AS attempts,
             arg_max(class, (failed_at, failure_id)) AS last_class,
             arg_max(report_name, (failed_at, failure_id)) AS report_name, max(failed_at) AS last_failed
      FROM c GROUP BY request_id),
d AS (SELECT l.request_id, bool_or(coalesce(p.fetched_at > l.last_failed, false)) AS completed
      FROM l LEFT JOIN insight_pages p ON p.request_id = l.request_id AND p.paging."next" IS NULL
      GROUP BY l.request_id),
r AS (SELECT l.*, d.completed,
             NOT d.completed AND last_class IN ('rate_limit', 'transient') AND attempts < 3 AS rerun
      FROM l JOIN d USING (request_id))
SELECT request_id, report_name, attempts, last_class, completed, rerun, NOT completed AND NOT rerun AS give_up FROM r
"""

COVERAGE_GAPS_SQL = f"""
WITH v AS ({VALIDATE_REQUESTS_SQL}),
pc AS ({PAGE_COMPLETENESS_SQL}),
ins AS (SELECT * FROM v WHERE valid AND report_name IN ('ad_insights_report', 'ad_performance_report')),
rng AS (SELECT ins.request_id, account_id, since, until, coalesce(pc.complete, false) AS complete
        FROM ins LEFT JOIN pc USING (request_id) WHERE since IS NOT NULL AND until IS NOT NULL),
bounds AS (SELECT min(since) AS lo, max(until) AS hi FROM rng),
days AS (SELECT a.account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM (SELECT DISTINCT account_id FROM ins) a, bounds),
cov AS (SELECT d.account_id, d.day, bool_or(r.complete) AS covered, count(*) FILTER (WHERE NOT r.complete) AS incomplete
        FROM days d JOIN rng r ON r.account_id = d.account_id AND d.day BETWEEN r.since AND r.until GROUP BY ALL)
SELECT d.account_id, d.day, CAST(coalesce(cov.incomplete, 0) AS INTEGER) AS incomplete_requests
FROM days d LEFT JOIN cov USING (account_id, day) WHERE NOT coalesce(cov.covered, false)
"""
