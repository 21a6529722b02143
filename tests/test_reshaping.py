"""The action pivot, video metrics and the nested-key search on small records."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from adspark.operators.flatten import latest_by_slot_sql, long_form_entries, pivot_declared
from adspark.specs import ACTION_FAMILIES, DEFAULT_ACTION_TYPES, INSIGHTS_SPEC
from adspark.plans.reports import flatten_insights

ALL_FAMILIES = tuple(f for f, _ in ACTION_FAMILIES)


def _records(spark, docs):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    rows = [(i, d if isinstance(d, str) else json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "i int, record string").select("i", F.try_parse_json("record").alias("v"))


def _a(t, v=None):
    e = {"action_type": t}
    if v is not None:
        e["value"] = v
    return e


def _observed(spark, docs):
    """Long-form pivot without allow-list: {record: {column: value}} by last-wins rules."""
    long = long_form_entries(_records(spark, docs), "v", ["i"])
    win = long.groupBy("i", "column_name").agg(F.max_by("value", F.struct("family_no", "entry_no")).alias("value"))
    out = {}
    for r in win.collect():
        out.setdefault(r.i, {})[r.column_name] = r.value
    return out


def test_last_entry_wins_and_malformed_entries(spark):
    docs = [
        {"actions": [_a("a", "1"), _a("a", "2")]},
        {"actions": [_a("a", "1"), _a("a")]},
        {"actions": [7, {"value": "3"}, _a("a", "1")]},
        {"actions": []}, {"actions": None}, {"actions": "oops"},
        {"actions": [_a("a.b", "1"), _a("a_b", "2")]},
        {"actions": [_a("7d", "1")], "action_values": [_a("7d", "2")]},
        {"conversions": [_a("value_x", "1")], "conversion_values": [_a("x", "2")]},
    ]
    got = _observed(spark, docs)
    assert got[0] == {"a": "2"}
    assert got[1] == {"a": None}
    assert got[2] == {"a": "1"}
    assert 3 not in got and 4 not in got and 5 not in got
    assert got[6] == {"a_b": "2"}
    assert got[7] == {"_7d": "1", "value_7d": "2"}
    assert got[8]["conversion_value_x"] == "2"


def test_declared_pivot_allow_list_and_base_override(spark):
    docs = [
        {"actions": [_a("a.b", "1"), _a("a_b", "2")]},
        {"clicks": "9", "actions": [_a("clicks", "1")]},
        {"clicks": "9"},
    ]
    df = _records(spark, docs)
    out, names = pivot_declared(df, "v", ("actions",), ("a.b",))
    assert names == ["a_b"]
    assert {r.i: r.a_b for r in out.collect()}[0] == "1"
    base = df.select("i", "v", F.try_variant_get("v", "$.clicks", "string").alias("clicks"))
    out, _ = pivot_declared(base, "v", ("actions",), ("clicks",), ("clicks",))
    got = {r.i: r.clicks for r in out.collect()}
    assert got[1] == "1" and got[2] == "9"


def test_records_without_a_list_get_no_slots(spark):
    entries = "CAST({} AS array<struct<action_type: string, value: string, action_video_type: string>>)"
    listed, missing = (latest_by_slot_sql(entries.format(e), [["a"], ["b"]])
                       for e in ("array(named_struct('t', 'b', 'v', '1', 'k', NULL))", "NULL"))
    row = spark.range(1).selectExpr(f"{listed} AS listed", f"{missing} AS missing").first()
    assert row.listed[0] is None and row.listed[1].value == "1" and row.missing is None


def test_insights_record_flattening(spark):
    # A made-up insights record with decomposed text, repeated video types and a pixel purchase.
    rec = {"account_id": "10000001", "ad_id": "400001", "ad_name": " Café\u0000 ",
           "date_start": "2024-01-05", "date_stop": "2024-01-05",
           "publisher_platform": "instagram", "platform_position": "feed", "spend": "438.538508",
           "actions": [_a("omni_purchase", "3"), _a("offsite_conversion.fb_pixel_purchase", "2"),
                       {"action_type": "video_view", "action_video_type": "total", "value": "40"},
                       {"action_type": "video_view", "action_video_type": "click_to_play", "value": "7"}],
           "action_values": [_a("omni_purchase", "3651.30")],
           "purchase_roas": [_a("omni_purchase", "8.326065")],
           "video_play_actions": [_a("video_view", "90"), _a("video_view", "5")],
           "video_p25_watched_actions": []}
    row = flatten_insights(_records(spark, [rec]), INSIGHTS_SPEC).first()
    assert len(row) == 97
    assert row.ad_name == "Café"
    assert float(row.omni_purchase) == 3 and float(row.video_view) == 7
    assert float(row.value_omni_purchase) == 3651.30 and float(row.roas_omni_purchase) == 8.326065
    assert row.video_play == 90 and row.video_p25_watched is None
    assert row.link_click is None and row.clicks is None
    assert "offsite_conversion_fb_pixel_purchase" not in row.asDict()
    assert set(DEFAULT_ACTION_TYPES) <= set(row.asDict())


KEY_CASES = [
    ({"age_min": 18, "geo_locations": {"countries": ["BR"]}}, {"age_min": "18", "countries": '["BR"]'}),
    ({"z": {"countries": ["BR"]}, "a": {"countries": ["US"]}}, {"countries": '[["BR"],["US"]]'}),
    ({"flexible_spec": [{"interests": [{"id": "1"}]}, {"interests": [{"id": "2"}]}]},
     {"interests": '[[{"id":"1"}],[{"id":"2"}]]'}),
    ({"places": {"places": 1}}, {"places": '[{"places":1},1]'}),
    ({"age_min": None}, {}),
    ({"age_min": None, "x": {"age_min": 21}}, {"age_min": "[null,21]"}),
    ({"genders": [], "user_age_unknown": False, "other": 1}, {"genders": "[]", "user_age_unknown": "false"}),
]
KEYS = ("age_min", "countries", "interests", "places", "genders", "user_age_unknown")
