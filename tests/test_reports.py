"""Entity reports, the spend forecast and user filters checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from adspark.plans import custom, performance, reports
from adspark.specs import LEARNING_STAGE_KEYS, TARGETING_KEYS


def _lifted(con, text, key):
    """DuckDB's recursive search: the value of a single match, the list of several, None without any."""
    if text is None or not con.execute("SELECT json_valid(?)", [text]).fetchall()[0][0]:
        return None
    found = [json.loads(v) for v in con.execute("SELECT json_extract(?::JSON, ?)", [text, f"$..{key}"]).fetchall()[0][0]]
    return found[0] if len(found) == 1 else found or None


def _same(text, value):
    """Equal values; several matches may come in another order (the order has a test of its own)."""
    own = None if text is None else json.loads(text)
    if isinstance(own, list) and isinstance(value, list):
        return sorted(map(json.dumps, own)) == sorted(map(json.dumps, value))
    return own == value


def _newest(path):
    """Newest snapshot per id (ties on extracted_at are exact copies)."""
    best = {}
    for r in pq.read_table(path).to_pylist():
        cur = best.get(r["id"])
        if cur is None or r["extracted_at"] > cur["extracted_at"]:
            best[r["id"]] = r
    return best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,build,columns,learning", [
    ("ad_sets", reports.adsets_report, 42, True),
    ("ads", reports.ad_summary_report, 36, False),
])
def test_entity_report_lifts_keys_like_a_recursive_search(spark, data_dir, folder, table, build, columns, learning):
    landing = str(data_dir / folder)
    got, con = build(spark, landing).collect(), duckdb.connect()
    newest = {k.strip(): v for k, v in _newest(f"{landing}/{table}.parquet").items()}
    assert len(got[0]) == columns
    assert sorted(r["id"] for r in got) == sorted(newest)
    for r in got:
        src = newest[r["id"]]
        for k in TARGETING_KEYS:
            assert _same(r[k], _lifted(con, src["targeting"], k)), (r["id"], k)
        if learning:
            for k in LEARNING_STAGE_KEYS:
                assert _same(r["learning_stage_info_" + k], _lifted(con, src["learning_stage_info"], k)), (r["id"], k)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_spend_forecast_matches_least_squares(spark, data_dir, folder):
    landing = str(data_dir / folder)
    daily = defaultdict(float)
    for r in reports.ad_insights(spark, landing).select("campaign_id", "date_start", "spend").collect():
        if r.date_start is not None:
            daily[(r.campaign_id, r.date_start)] += float(r.spend or 0)
    days_of = defaultdict(list)
    for c, d in daily:
        days_of[c].append(d)
    want = {}
    for c, ds in days_of.items():
        last, first = max(ds), min(ds)
        start = max(first, last - dt.timedelta(days=27))
        t = np.arange((start - last).days, 1, dtype=float)
        y = np.array([daily.get((c, last + dt.timedelta(days=int(x))), 0.0) for x in t])
        if len(t) > 1:
            slope, intercept = np.polyfit(t, y, 1)
        else:
            slope, intercept = None, None
        for h in range(1, 15):
            pred = intercept + slope * h if slope is not None else y.mean()
            want[(c, last + dt.timedelta(days=h))] = (max(pred, 0.0), len(t))
    got = performance.spend_forecast(spark, landing).collect()
    assert len(got) == len(want)
    for r in got:
        value, used = want[(r.campaign_id, r.date)]
        assert r.history_days == used
        assert math.isclose(float(r.forecast_spend), value, rel_tol=1e-6, abs_tol=1e-5), (r.campaign_id, r.date)


def test_filter_fields_matches_python_predicates(spark, landing):
    facts = reports.ad_insights(spark, landing)
    rows = facts.select("ad_id", "date_start", "publisher_platform", "platform_position", "spend",
                        "impressions").collect()
    cases = [
        ([{"field": "spend", "operator": "GREATER_THAN", "value": 5}],
         lambda r: r.spend is not None and r.spend > 5),
        ([{"field": "publisher_platform", "operator": "NOT_IN", "value": ["facebook"]},
          {"field": "impressions", "operator": "IN_RANGE", "value": [10, 500]}],
         lambda r: r.publisher_platform is not None and r.publisher_platform != "facebook"
         and r.impressions is not None and 10 <= r.impressions <= 500),
        ([{"field": "platform_position", "operator": "CONTAIN", "value": "feed"}, "spend <= 20"],
         lambda r: r.platform_position is not None and "feed" in r.platform_position
         and r.spend is not None and r.spend <= 20),
    ]
    key = ("ad_id", "date_start", "publisher_platform", "platform_position")
    for filters, pred in cases:
        got = sorted(tuple(str(x[k]) for k in key)
                     for x in custom.filter_fields(facts, filters).select(*key).collect())
        want = sorted(tuple(str(x[k]) for k in key) for x in rows if pred(x))
        assert got == want, filters


def test_insights_with_dimensions_adds_the_ad_attributes(spark, landing):
    facts = reports.ad_insights(spark, landing)
    joined = reports.insights_with_dimensions(spark, landing)
    assert joined.count() == facts.count()
    assert set(joined.columns) - set(facts.columns) == {"attribution_setting"}
    dims = {r.ad_id: r.attribution_setting for r in reports.ad_dimensions(spark, landing).collect()}
    for r in joined.select("ad_id", "attribution_setting").where(F.col("ad_id").isNotNull()).collect():
        assert r.attribution_setting == dims.get(r.ad_id)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_columns_subset_equals_the_full_table(spark, data_dir, folder):
    landing = str(data_dir / folder)
    full = reports.ad_insights(spark, landing)
    key = ["account_id", "ad_id", "date_start", "publisher_platform", "platform_position"]
    for cols in [(), ("spend",), ("campaign_id", "spend", "omni_purchase", "video_p25_watched")]:
        part = reports.ad_insights(spark, landing, columns=cols)
        assert part.columns == [c for c in full.columns if c in set(key) | set(cols)]
        want = sorted(map(repr, full.select(*part.columns).collect()))
        assert sorted(map(repr, part.collect())) == want, cols
    with pytest.raises(ValueError):
        reports.ad_insights(spark, landing, columns=("no_such_column",))


def test_run_spec_flattened_and_nested(spark, landing):
    spec = custom.EXAMPLE_SPEC
    key = ["account_id", "ad_id", "date_start", "publisher_platform", "platform_position"]
    facts = reports.ad_insights(spark, landing).where("impressions > 0")  # as the spec's filtering asks
    flat = custom.run_spec(spark, landing, spec)
    assert flat.count() == facts.count()
    # Without an allow-list every action type is an entry of the map.
    got = {tuple(r[k] for k in key): r.actions.get("omni_purchase") for r in flat.select(*key, "actions").collect()}
    want = {tuple(r[k] for k in key): r.omni_purchase for r in facts.select(*key, "omni_purchase").collect()}
    assert got == want
    nested = custom.run_spec(spark, landing, spec, flatten=False)
    assert nested.columns == list(spec.fields) + [b for b in spec.breakdowns if b not in spec.fields]
    assert nested.count() == facts.count()
    row = nested.where(F.col("actions").startswith("[{")).first()  # the first rows may hold an empty list
    assert json.loads(row.actions)[0]["action_type"]
