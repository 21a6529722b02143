"""The API as a filterable table: which requests a query makes (all responses are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import uuid
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from adspark.plans.sync import insights_from_api
from adspark.sources.api import Response
from adspark.sources.api_table import month_windows, register_report_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "https://api.example.invalid"
DAYS = [dt.date(2025, 1, 30) + dt.timedelta(days=i) for i in range(5)]


class Api:
    """Has one record per account and day of DAYS and notes each call in a file of its own."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __call__(self, request, url):
        asked = parse_qs(urlparse(url).query)
        account = urlparse(url).path.split("/")[2]
        span = json.loads(asked["time_range"][0]) if "time_range" in asked else {}
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            json.dump([account, span.get("since"), span.get("until")], f)
        if account == "act_404":
            return Response(400, json.dumps({"error": {"code": 190}}))
        days = [str(d) for d in DAYS if span.get("since", "") <= str(d) <= span.get("until", "9")]
        return Response(200, json.dumps({"data": [
            {"account_id": account[4:], "ad_id": "7", "date_start": d, "publisher_platform": "p", "platform_position": "q",
             "spend": "1.5", "actions": [{"action_type": "link_click", "value": "2"}]} for d in days]}))

    def calls(self):
        return sorted(json.load(open(os.path.join(self.folder, f))) for f in os.listdir(self.folder))


def test_filters_become_request_parameters(spark, tmp_path):
    api = Api(tmp_path)
    register_report_table(spark, api, BASE)
    table = spark.read.format("ad_report").option("accounts", "11,12,13").load()
    rows = table.where(F.col("account_id").isin("11", "12", "99") & (F.col("date_start") > "2025-01-30")
                       & (F.col("date_start") <= "2025-02-02"))
    assert sorted((r.account_id, str(r.date_start)) for r in rows.collect()) == [
        (a, d) for a in ("11", "12") for d in ("2025-01-31", "2025-02-01", "2025-02-02")]
    assert api.calls() == [[f"act_{a}", *span] for a in (11, 12) for span in (
        ("2025-01-31", "2025-01-31"), ("2025-02-01", "2025-02-02"))]


def test_nothing_is_requested_for_contradicting_filters(spark, tmp_path):
    api = Api(tmp_path)
    register_report_table(spark, api, BASE)
    table = spark.read.format("ad_report").option("accounts", "11").load()
    assert table.where("account_id = '12'").count() == 0
    assert table.where("date_start > '2025-02-01' and date_start < '2025-02-01'").count() == 0
    assert api.calls() == []
    with pytest.raises(Exception, match="name the accounts"):
        spark.read.format("ad_report").load().count()
    with pytest.raises(Exception, match="404, page 1: auth"):
        spark.read.format("ad_report").load().where("account_id = '404'").count()


def test_rows_become_the_insights_report(spark, tmp_path):
    register_report_table(spark, Api(tmp_path), BASE)
    out = insights_from_api(spark.read.format("ad_report").load().where("account_id = '11'"))
    assert len(out.columns) == 97
    got = sorted((r.date_start, r.spend, r.link_click) for r in out.collect())
    assert got == [(d, 1.5, 2) for d in DAYS]


def test_months_cover_the_range():
    assert list(month_windows(dt.date(2024, 12, 30), dt.date(2025, 2, 1))) == [
        (dt.date(2024, 12, 30), dt.date(2024, 12, 31)), (dt.date(2025, 1, 1), dt.date(2025, 1, 31)),
        (dt.date(2025, 2, 1), dt.date(2025, 2, 1))]
