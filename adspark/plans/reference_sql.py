"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare jobs with.

The reference statements read the landing tables registered as views under
their own names and restate, independently of the Spark code, what a job
returns. They are test oracles, not part of any job.
"""

# Unicode white space trimmed by text cleaning (after control removal).
_TRIM_SET = r"[\t\n\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def duck_clean(expr: str) -> str:
    """DuckDB form of text cleaning: NFC, low controls removed, Unicode trim."""
    no_ctl = f"regexp_replace(nfc_normalize({expr}), '[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]', '', 'g')"
    return f"regexp_replace({no_ctl}, '^{_TRIM_SET}+|{_TRIM_SET}+$', '', 'g')"


def duck_trim(expr: str) -> str:
    """DuckDB form of trimming Unicode white space at both ends."""
    return f"regexp_replace({expr}, '^{_TRIM_SET}+|{_TRIM_SET}+$', '', 'g')"


def duck_latest(table: str) -> str:
    """Newest snapshot per id of an entity table (exact copies collapse)."""
    return (f"(SELECT * FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1)")


def duck_last_action(record: str, family: str, action_type: str) -> str:
    """Value of the last well-formed entry of ``action_type`` in one action family."""
    entries = (f"list_filter(CAST(json_extract({record}, '$.{family}') AS JSON[]), "
               f"lambda x: json_type(x) = 'OBJECT' AND json_type(x, '$.action_type') = 'VARCHAR' "
               f"AND (x ->> '$.action_type') = '{action_type}')")
    hit = f"CASE WHEN json_type({record}, '$.{family}') = 'ARRAY' THEN {entries}[-1] END"
    return f"TRY_CAST(({hit}) ->> '$.value' AS DECIMAL(18,6))"


def duck_first_video(record: str, field: str) -> str:
    """Value of the first entry of a video list, as a count."""
    first = f"CASE WHEN json_type({record}, '$.{field}') = 'ARRAY' THEN json_extract({record}, '$.{field}[0]') END"
    return f"TRY_CAST(TRY_CAST(({first}) ->> '$.value' AS DECIMAL(38,6)) AS BIGINT)"


# Action types kept by the insights report (the default allow-list).
_ALLOWED = ("omni_purchase", "omni_add_to_cart", "omni_initiated_checkout", "omni_view_content", "omni_search",
            "omni_add_to_wishlist", "add_payment_info", "link_click", "landing_page_view", "page_engagement",
            "post_engagement", "post_reaction", "post", "comment", "like", "post_interaction_gross",
            "post_interaction_net", "video_view")
_ACTION_COLUMNS = ",\n         ".join(f"{duck_last_action('record', 'actions', t)} AS \"{t}\"" for t in _ALLOWED)
_VIDEO_COLUMNS = ",\n         ".join(
    f"{duck_first_video('record', f + '_actions')} AS {f}"
    for f in ("video_play", "video_p25_watched", "video_p50_watched", "video_p75_watched", "video_p100_watched"))
ALLOWED_ACTION_TYPES = _ALLOWED


def _key(name: str) -> str:
    return duck_clean(f"(record ->> '$.{name}')")


# Valid insight records, newest per key, with the metrics the roll-ups use.
INSIGHT_FACTS_CTE = f"""
recs AS (
  SELECT page_id, request_id, report_name, fetched_at,
         unnest(data) AS record, generate_subscripts(data, 1) AS position
  FROM insight_pages
),
valid AS (
  SELECT * FROM recs
  WHERE report_name IN ('ad_insights_report', 'ad_performance_report')
    AND (CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END)
    AND coalesce(json_type(record, '$.ad_id'), 'NULL') <> 'NULL'
    AND coalesce(json_type(record, '$.date_start'), 'NULL') <> 'NULL'
    AND coalesce(json_type(record, '$.publisher_platform'), 'NULL') <> 'NULL'
    AND coalesce(json_type(record, '$.platform_position'), 'NULL') <> 'NULL'
),
keyed AS (
  SELECT {_key('account_id')} AS account_id, {_key('ad_id')} AS ad_id,
         TRY_CAST({_key('date_start')} AS DATE) AS date_start,
         {_key('publisher_platform')} AS publisher_platform, {_key('platform_position')} AS platform_position,
         {_key('campaign_id')} AS campaign_id, {_key('adset_id')} AS adset_id,
         fetched_at, page_id, position, record
  FROM valid
),
facts AS (
  SELECT account_id, ad_id, date_start, publisher_platform, platform_position, campaign_id, adset_id,
         {duck_clean("(record ->> '$.objective')")} AS objective,
         TRY_CAST(record ->> '$.spend' AS DECIMAL(18,6)) AS spend,
         TRY_CAST(record ->> '$.impressions' AS BIGINT) AS impressions,
         TRY_CAST(record ->> '$.clicks' AS BIGINT) AS clicks,
         {_ACTION_COLUMNS},
         {duck_last_action('record', 'actions', 'offsite_conversion.fb_pixel_purchase')} AS pixel_purchase,
         {duck_last_action('record', 'action_values', 'omni_purchase')} AS value_omni_purchase,
         {duck_last_action('record', 'purchase_roas', 'omni_purchase')} AS roas_omni_purchase,
         {_VIDEO_COLUMNS}
  FROM keyed
  QUALIFY row_number() OVER (
    PARTITION BY account_id, ad_id, date_start, publisher_platform, platform_position
    ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
)"""

# Delivery events with repeated delivery_id collapsed, and the UTC day.
EVENTS_CTE = """
ev AS (
  SELECT DISTINCT ON (delivery_id) *, CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM ad_delivery ORDER BY delivery_id
)"""
