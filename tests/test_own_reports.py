"""Action details, nested reports and entity specs on small landing tables that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from adspark.plans import reports
from adspark.plans.actions import ad_actions
from adspark.plans.custom import run_entity_spec, run_spec
from adspark.plans.nested import clean_nested
from adspark.session import warehouse_for
from adspark.sources.schemas import INSIGHT_PAGES_DDL
from adspark.specs import ReportSpec

KEY = {"account_id": "1", "ad_id": "7", "date_start": "2025-01-01", "publisher_platform": "p", "platform_position": "q"}
DAY = dt.datetime(2025, 1, 2)


def test_last_entry_per_video_type_of_the_newest_record(spark, tmp_path):
    old = {**KEY, "actions": [{"action_type": "gone", "value": "9"}]}
    new = {**KEY, "purchase_roas": "[]", "action_values": None, "actions": [
        {"action_type": "view", "value": "1"}, {"action_type": "view", "value": "2", "action_video_type": "total"},
        {"action_type": "view", "value": "3"}, {"action_type": " View", "value": "x"}, "odd", {"value": "4"},
        {"action_type": "late", "value": "5"}, {"action_type": "late"}]}
    rows = [(i, 1, "ad_insights_report", "act_1", DAY + dt.timedelta(hours=i), 1, [json.dumps(r), "{cut"], None, None)
            for i, r in enumerate([old, new])]
    spark.createDataFrame(rows, INSIGHT_PAGES_DDL).write.parquet(f"{tmp_path}/insight_pages.parquet")
    got = {(r.family, r.action_type, r.action_video_type, r.value) for r in ad_actions(spark, str(tmp_path)).collect()}
    assert got == {("actions", "view", None, Decimal(3)), ("actions", "view", "total", Decimal(2)),
                   ("actions", " View", None, None), ("actions", "late", None, None)}


def _land(spark, folder, records) -> str:
    rows = [(1, 1, "ad_insights_report", "act_1", DAY, 1, [json.dumps(r) for r in records], None, None)]
    spark.createDataFrame(rows, INSIGHT_PAGES_DDL).write.parquet(f"{folder}/insight_pages.parquet")
    return str(folder)


def test_spec_without_allow_list_keeps_thousands_of_types_and_its_params_apply(spark, tmp_path):
    many = [{"action_type": f"t{i}", "value": str(i)} for i in range(2500)] + [{"action_type": "t0", "value": "7"}]
    landing = _land(spark, tmp_path, [
        {**KEY, "account_id": "10000001", "spend": "2", "actions": many},
        {**KEY, "account_id": "10000001", "spend": "1", "ad_id": "8"}, {**KEY, "account_id": "10000002", "spend": "9"},
        {**KEY, "account_id": "10000001", "spend": "9", "date_start": "2025-01-09"}])
    spec = ReportSpec("own", ("ad_id", "spend", "actions"), params={
        "account_ids": ["act_10000001"], "date_preset": "last_3d", "as_of": "2025-01-03",
        "filtering": [{"field": "spend", "operator": "GREATER_THAN", "value": 1}]})
    [row] = run_spec(spark, landing, spec).collect()
    assert row.ad_id == "7" and len(row.actions) == 2500
    assert (row.actions["t0"], row.actions["t2499"]) == (7, 2499)


def test_edited_allow_list_and_table_name_apply(spark, tmp_path, data_dir):
    record = {**KEY, "actions": [{"action_type": "own_type", "value": "4"}, {"action_type": "omni_purchase", "value": "1"}]}
    landing = _land(spark, tmp_path, [record])
    specs = spark.read.parquet(f"{data_dir}/sf0.001/report_specs.parquet")
    specs.withColumn("action_types", F.array(F.lit("own_type"))).withColumn(
        "table_name", F.concat(F.lit("my_"), "table_name")).write.parquet(f"{landing}/report_specs.parquet")
    reports.build_ad_insights(spark, landing)
    [row] = spark.read.parquet(f"{warehouse_for(spark, landing)}/my_ad_insights").collect()
    assert row.own_type == 4 and "omni_purchase" not in row
    assert reports.ad_insights(spark, landing, columns=("omni_purchase",)).first().omni_purchase is None


def test_strings_are_cleaned_at_every_depth():
    value = {" k ": ["　é\x00 ", {"a": " x\ny ", "b": None, "n": 1.5}], "cut": "\ud83d"}
    assert clean_nested(value) == {" k ": ["é", {"a": "x\ny", "b": None, "n": 1.5}], "cut": "�"}


def test_entity_spec_filters_the_newest_snapshot(spark, tmp_path):
    rows = [("1", " A ", "ACTIVE", "20", DAY), ("1", "A2", "DELETED", "30", DAY + dt.timedelta(1)),
            ("2", " B ", "ACTIVE", "20", DAY), ("10", "C", "PAUSED", "20", DAY), ("3", "D", "ACTIVE", None, DAY),
            ("4", "E", "active", "50", DAY), ("5", "F", "ACTIVE", "100", DAY)]
    spark.createDataFrame(rows, "id string, name string, status string, daily_budget string, extracted_at timestamp"
                          ).write.parquet(f"{tmp_path}/ad_campaigns.parquet")
    out = run_entity_spec(
        spark, str(tmp_path), "campaigns", ["id", "name"], sort=["daily_budget_descending"],
        filtering=[{"field": "status", "operator": "IN", "value": ["ACTIVE", "PAUSED"]},
                   {"field": "daily_budget", "operator": "GREATER_THAN", "value": 10}])
    assert sorted(map(tuple, out.collect())) == [(1, "5", "F"), (2, "10", "C"), (3, "2", "B")]


def test_entity_spec_lifts_learning_keys_and_reads_accounts(spark, tmp_path):
    info = json.dumps({"status": "LEARNING", "attribution_windows": ["7d_click"]})
    spark.createDataFrame([("1", info, DAY)], "id string, learning_stage_info string, extracted_at timestamp"
                          ).write.parquet(f"{tmp_path}/ad_sets.parquet")
    spark.createDataFrame([("act_1", "1", " Shop ", DAY)], "id string, account_id string, name string, extracted_at timestamp"
                          ).write.parquet(f"{tmp_path}/ad_accounts.parquet")
    [row] = run_entity_spec(spark, str(tmp_path), "adsets", ["id", "learning_stage_info"]).collect()
    assert (row.row_no, row.id, row.learning_stage_info_status) == (1, "1", '"LEARNING"')
    [row] = run_entity_spec(spark, str(tmp_path), "accounts", ["account_id", "name"]).collect()
    assert tuple(row) == (1, "1", "Shop")
