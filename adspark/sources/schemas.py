"""Declared schemas of the landing tables.

Reading with a declared schema means a changed or partially written landing
file fails loudly or yields NULLs, instead of silently changing column types.
"""

INSIGHT_PAGES_DDL = (
    "page_id bigint, request_id bigint, report_name string, account_id string, "
    "fetched_at timestamp, page_no int, data array<string>, "
    "paging struct<next: string>, summary struct<total_count: bigint>"
)

AD_DELIVERY_DDL = (
    "delivery_id bigint, event_time timestamp, ingested_at timestamp, account_id string, "
    "campaign_id string, adset_id string, ad_id string, publisher_platform string, "
    "platform_position string, person_id bigint, event_type string, action_type string, "
    "action_video_type string, conversion_source string, spend_micros bigint, value_micros bigint"
)

EXTRACT_REQUESTS_DDL = (
    "request_id bigint, report_name string, account_id string, since date, until date, "
    "date_preset string, requested_at timestamp"
)

API_FAILURES_DDL = (
    "failure_id bigint, request_id bigint, report_name string, account_id string, since date, "
    "until date, attempt int, status_code int, body string, retry_after string, "
    "transport_error string, failed_at timestamp"
)
