"""Jobs compared with independent reference SQL (DuckDB) over the sf0.01 landing tables."""

from __future__ import annotations

import pytest

from adspark.plans import (
    comparisons, delivery, entities, exposure, extracts, history, performance, quality, reports, targeting,
)
from adspark.streaming import delivery as streams

from .compare import assert_same, duck

CASES = {
    "delivery_daily": (delivery.delivery_daily, delivery.DELIVERY_DAILY_SQL),
    "aggregate_delivery_actions": (delivery.aggregate_delivery_actions, delivery.DELIVERY_ACTIONS_SQL),
    "campaign_reach": (delivery.campaign_reach, delivery.CAMPAIGN_REACH_SQL),
    "frequency_distribution": (delivery.frequency_distribution, delivery.FREQUENCY_DISTRIBUTION_SQL),
    "top_persons_by_impressions": (delivery.top_persons_by_impressions, delivery.TOP_PERSONS_SQL),
    "action_funnel": (delivery.action_funnel, delivery.ACTION_FUNNEL_SQL),
    "late_events_report": (delivery.late_events_report, delivery.LATE_EVENTS_SQL),
    "last_touch_attribution": (delivery.last_touch_attribution, delivery.LAST_TOUCH_SQL),
    "campaign_audience_overlap": (delivery.campaign_audience_overlap, delivery.AUDIENCE_OVERLAP_SQL),
    "click_rate_by_exposure": (exposure.click_rate_by_exposure, exposure.CLICK_RATE_BY_EXPOSURE_SQL),
    "ad_split_test": (comparisons.ad_split_test, comparisons.AD_SPLIT_TEST_SQL),
    "insights_as_of_day": (history.insights_as_of_day, history.INSIGHTS_AS_OF_DAY_SQL),
    "validate_extract_requests": (extracts.validated_requests, extracts.VALIDATE_REQUESTS_SQL),
    "split_months": (extracts.split_months, extracts.SPLIT_MONTHS_SQL),
    "split_weeks": (extracts.split_weeks, extracts.SPLIT_WEEKS_SQL),
    "classify_failures": (extracts.classify_failures, extracts.CLASSIFY_FAILURES_SQL),
    "failures_by_class_daily": (extracts.failures_by_class_daily, extracts.FAILURES_BY_CLASS_DAILY_SQL),
    "page_completeness": (extracts.page_completeness, extracts.PAGE_COMPLETENESS_SQL),
    "account_daily_kpis": (performance.account_daily_kpis, performance.ACCOUNT_DAILY_KPIS_SQL),
    "derive_roas": (performance.derive_roas, performance.DERIVE_ROAS_SQL),
    "weekly_account_performance": (performance.weekly_account_performance,
                                   performance.WEEKLY_ACCOUNT_PERFORMANCE_SQL),
    "monthly_campaign_performance": (performance.monthly_campaign_performance,
                                     performance.MONTHLY_CAMPAIGN_PERFORMANCE_SQL),
    "placement_mix": (performance.placement_mix, performance.PLACEMENT_MIX_SQL),
    "top_ads_by_roas": (performance.top_ads_by_roas, performance.TOP_ADS_BY_ROAS_SQL),
    "trailing_7d_spend": (performance.trailing_7d_spend, performance.TRAILING_7D_SPEND_SQL),
    "budget_pacing": (performance.budget_pacing, performance.BUDGET_PACING_SQL),
    "cost_per_action": (performance.cost_per_action, performance.COST_PER_ACTION_SQL),
    "video_completion_rates": (performance.video_completion_rates, performance.VIDEO_COMPLETION_RATES_SQL),
    "pixel_coverage_gap": (performance.pixel_coverage_gap, performance.PIXEL_COVERAGE_GAP_SQL),
    "sort_report": (performance.sort_report, performance.SORT_REPORT_SQL),
    "build_campaigns_report": (reports.campaigns_report, entities.CAMPAIGNS_REPORT_SQL),
    "account_status_summary": (entities.account_status_summary, entities.ACCOUNT_STATUS_SUMMARY_SQL),
    "entity_status_history": (entities.status_history, entities.ENTITY_STATUS_HISTORY_SQL),
    "recommendation_digest": (entities.recommendation_digest, entities.RECOMMENDATION_DIGEST_SQL),
    "clean_entity_names": (entities.clean_entity_names, entities.CLEAN_ENTITY_NAMES_SQL),
    "audit_insight_keys": (quality.audit_insight_keys, quality.AUDIT_INSIGHT_KEYS_SQL),
    "rename_snake_case": (quality.rename_snake_case, quality.RENAME_SNAKE_CASE_SQL),
    "sanitize_action_columns": (quality.sanitize_action_columns, quality.SANITIZE_ACTION_COLUMNS_SQL),
    "pivot_actions": (quality.pivot_actions, quality.PIVOT_ACTIONS_SQL),
    "insight_restatements": (quality.insight_restatements, quality.INSIGHT_RESTATEMENTS_SQL),
    "ad_name_drift": (quality.ad_name_drift, quality.AD_NAME_DRIFT_SQL),
    "profile_record_keys": (quality.profile_record_keys, quality.PROFILE_RECORD_KEYS_SQL),
    "ingest_insight_pages": (__import__("adspark.sources.pages", fromlist=["x"]).ingest_insight_pages,
                             quality.INGEST_INSIGHT_PAGES_SQL),
    "build_ad_dimensions": (reports.ad_dimensions, quality.AD_DIMENSIONS_SQL),
    "retry_plan": (extracts.retry_candidates, extracts.RETRY_PLAN_SQL),
    "coverage_gaps": (extracts.coverage_gaps, extracts.COVERAGE_GAPS_SQL),
    "currency_spend_daily": (performance.currency_spend_daily, performance.CURRENCY_SPEND_DAILY_SQL),
    "spend_anomalies": (performance.spend_anomalies, performance.SPEND_ANOMALIES_SQL),
    "build_accounts_report": (reports.accounts_report, entities.ACCOUNTS_REPORT_SQL),
    "union_entity_snapshots": (entities.union_entity_snapshots, entities.UNION_ENTITY_SNAPSHOTS_SQL),
    "distinct_record_keys": (quality.distinct_record_keys, quality.DISTINCT_RECORD_KEYS_SQL),
    "rename_camel_case": (quality.rename_camel_case, quality.RENAME_CAMEL_CASE_SQL),
    "learning_stage_summary": (entities.learning_stage_summary, entities.LEARNING_STAGE_SUMMARY_SQL),
    "hierarchy_integrity": (entities.hierarchy_integrity, entities.HIERARCHY_INTEGRITY_SQL),
    "country_targeting_spend": (targeting.country_targeting_spend, targeting.COUNTRY_TARGETING_SPEND_SQL),
    "interest_targeting_summary": (targeting.interest_targeting_summary, targeting.INTEREST_TARGETING_SUMMARY_SQL),
    "reconcile_insights_delivery": (delivery.reconcile_insights_delivery, delivery.RECONCILE_INSIGHTS_DELIVERY_SQL),
    "delivery_stream_dedup": (streams.delivery_stream_dedup, streams.DELIVERY_STREAM_DEDUP_SQL),
    "delivery_stream_hourly": (streams.delivery_stream_hourly, streams.DELIVERY_STREAM_HOURLY_SQL),
    "stream_spend_alerts": (streams.stream_spend_alerts, streams.STREAM_SPEND_ALERTS_SQL),
}


@pytest.fixture(scope="module")
def con(landing):
    return duck(landing)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(name, spark, landing, con):
    job, sql = CASES[name]
    assert_same(job(spark, landing), con, sql)
