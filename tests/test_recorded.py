"""Scanning recorded API responses and merging them into stored insights; all responses are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from adspark.plans.sync import sync_ad_insights
from adspark.sources.recorded import scan_recorded
from adspark.sources.schemas import EXTRACT_REQUESTS_DDL, INSIGHT_PAGES_DDL

T0 = dt.datetime(2025, 1, 2)
RESPONSES = ("response_id bigint, request_id bigint, url string, status_code int, retry_after string, body string, "
             "transport_error string, responded_at timestamp")


def _record(ad: str, spend: str) -> dict:
    return {"account_id": "10000001", "ad_id": ad, "date_start": "2025-01-01", "publisher_platform": "p",
            "platform_position": "q", "spend": spend}


def _body(records: list, following: str | None = None) -> str:
    return json.dumps({"data": records, "paging": {"next": following} if following else {}})


def _write(spark, folder, calls) -> str:
    rows = [(i, rid, url, status, None, body, None, T0 + dt.timedelta(seconds=i))
            for i, (rid, url, status, body) in enumerate(calls)]
    spark.createDataFrame(rows, RESPONSES).write.parquet(f"{folder}/api_responses.parquet")
    return str(folder)


def test_pages_follow_links_and_retries(spark, tmp_path):
    landing = _write(spark, tmp_path, [
        (1, "a", 503, "busy"), (1, "a", 200, _body([], "b")), (1, "b", 200, _body([_record("1", "1")], "a")),
        (2, "c", 503, ""), (2, "c", 503, ""), (2, "c", 503, ""), (2, "c", 200, _body([])),
        (3, "d", 401, "no"), (3, "d", 200, _body([])), (4, "e", 200, _body([], "f")), (5, "g", 200, '{"data": [')])
    requests = spark.createDataFrame([(i, "ad_insights_report", "act_1") for i in range(1, 7)],
                                     "request_id bigint, report_name string, account_id string")
    out = scan_recorded(spark, landing, requests).collect()
    got = {(r.request_id, r.page_no): (r.ok, r.attempts, r.failure_class) for r in out}
    assert got == {
        (1, 1): (True, 2, None), (1, 2): (True, 1, None), (1, 3): (False, 0, "fatal"),
        (2, 1): (False, 3, "transient"), (3, 1): (False, 1, "auth"),
        (4, 1): (True, 1, None), (4, 2): (False, 0, "fatal"), (5, 1): (False, 1, "fatal"), (6, 1): (False, 0, "fatal")}
    assert len(out) == len(got) and all(r.ok or r.error is not None for r in out)


def test_scanned_records_replace_stored_ones(spark, tmp_path):
    landing = _write(spark, tmp_path, [(1, "a", 200, _body([_record("1", "5"), _record("2", "6"), _record("2", "x")]))])
    spark.createDataFrame([(1, "ad_insights_report", "10000001", T0.date(), T0.date(), None, T0)],
                          EXTRACT_REQUESTS_DDL).write.parquet(f"{landing}/extract_requests.parquet")
    later = T0 + dt.timedelta(days=9)
    spark.createDataFrame([(1, 1, "ad_insights_report", "act_10000001", later, 1,
                            [json.dumps(_record("1", "1")), json.dumps(_record("3", "3"))], None, None)],
                          INSIGHT_PAGES_DDL).write.parquet(f"{landing}/insight_pages.parquet")
    for _ in range(2):  # loading the same responses again changes nothing
        got = {(r.ad_id, r.change, r.old_spend, r.spend) for r in sync_ad_insights(spark, landing).collect()}
        assert got == {("1", "updated", 1, 5), ("2", "inserted", None, None), ("3", "kept", 3, 3)}
