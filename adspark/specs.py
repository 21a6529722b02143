"""Report specifications and the fixed vocabularies of the advertising API.

A report spec says which fields an extract asks for, which action types it
keeps, how it is keyed and which table it loads. Specs are plain data; the
landed ``report_specs`` table holds the same information as rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Action-list families of an insights record and the prefix each one gives its
# pivoted columns, in the order they are applied (a later family wins a name clash).
ACTION_FAMILIES: tuple[tuple[str, str], ...] = (
    ("actions", ""),
    ("action_values", "value_"),
    ("conversions", "conversion_"),
    ("conversion_values", "conversion_value_"),
    ("converted_product_quantity", "converted_product_quantity_"),
    ("converted_product_value", "converted_product_value_"),
    ("purchase_roas", "roas_"),
    ("website_purchase_roas", "website_roas_"),
    ("cost_per_action_type", "cost_per_"),
)
FAMILY_PREFIX = dict(ACTION_FAMILIES)

# Video metric lists: source field and output column (first entry's value).
VIDEO_FIELDS: tuple[tuple[str, str], ...] = (
    ("video_play_actions", "video_play"),
    ("video_p25_watched_actions", "video_p25_watched"),
    ("video_p50_watched_actions", "video_p50_watched"),
    ("video_p75_watched_actions", "video_p75_watched"),
    ("video_p100_watched_actions", "video_p100_watched"),
)

# Default allow-list of action types for the insights report.
DEFAULT_ACTION_TYPES: tuple[str, ...] = (
    "omni_purchase", "omni_add_to_cart", "omni_initiated_checkout", "omni_view_content",
    "omni_search", "omni_add_to_wishlist", "add_payment_info", "link_click",
    "landing_page_view", "page_engagement", "post_engagement", "post_reaction", "post",
    "comment", "like", "post_interaction_gross", "post_interaction_net", "video_view",
)

# Keys lifted out of the targeting object, in column order.
TARGETING_KEYS: tuple[str, ...] = (
    "genders", "age_max", "age_min", "location_types", "countries", "regions", "cities",
    "subcities", "neighborhoods", "places", "custom_locations", "device_platforms",
    "publisher_platforms", "instagram_positions", "facebook_positions", "messenger_positions",
    "threads_positions", "whatsapp_positions", "user_age_unknown", "user_device", "user_os",
    "custom_audiences", "interests", "behaviors",
)

# Keys lifted out of learning_stage_info, each as learning_stage_info_<key>.
LEARNING_STAGE_KEYS: tuple[str, ...] = ("attribution_windows", "conversions", "last_sig_edit_ts", "status")

INSIGHTS_REPORTS: tuple[str, ...] = ("ad_insights_report", "ad_performance_report")
INSIGHT_KEY: tuple[str, ...] = ("account_id", "ad_id", "date_start", "publisher_platform", "platform_position")
# Record fields that must be present and non-null for an insight record to be usable.
RECORD_REQUIRED: tuple[str, ...] = ("ad_id", "date_start", "publisher_platform", "platform_position")

INSIGHT_FIELDS: tuple[str, ...] = (
    "account_id", "campaign_id", "adset_id", "ad_id", "account_name", "campaign_name",
    "adset_name", "ad_name", "buying_type", "objective", "optimization_goal", "spend",
    "impressions", "clicks", "reach", "frequency", "actions", "action_values",
    "conversion_values", "purchase_roas", "video_play_actions", "video_p25_watched_actions",
    "video_p50_watched_actions", "video_p75_watched_actions", "video_p100_watched_actions",
    "date_start", "date_stop",
)


@dataclass(frozen=True)
class ReportSpec:
    """One report model: requested fields, action allow-list and load metadata.

    ``action_types`` of ``None`` keeps every action type (column set then
    comes from the data); an empty tuple also keeps all, as the API does.
    """

    report_name: str
    fields: tuple[str, ...]
    action_types: tuple[str, ...] | None = None
    breakdowns: tuple[str, ...] = ()
    table_name: str | None = None
    key_columns: tuple[str, ...] = ()
    sort: tuple[str, ...] = ()
    date_column: str | None = None
    uses_time_range: bool = False
    params: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def families(self) -> tuple[str, ...]:
        return tuple(f for f, _ in ACTION_FAMILIES if f in self.fields)

    @property
    def video_fields(self) -> tuple[str, ...]:
        return tuple(f for f, _ in VIDEO_FIELDS if f in self.fields)

    @property
    def scalar_fields(self) -> tuple[str, ...]:
        nested = set(self.families) | set(self.video_fields)
        return tuple(f for f in self.fields if f not in nested)


INSIGHTS_SPEC = ReportSpec(
    report_name="ad_insights_report",
    fields=INSIGHT_FIELDS,
    action_types=DEFAULT_ACTION_TYPES,
    breakdowns=("publisher_platform", "platform_position"),
    table_name="ad_insights",
    key_columns=INSIGHT_KEY,
    sort=("date_start", "ad_id"),
    date_column="date_start",
    uses_time_range=True,
)


def spec_from_row(row) -> ReportSpec:
    """Build a ReportSpec from one row of the ``report_specs`` table."""
    d = row.asDict()
    return ReportSpec(
        report_name=d["report_name"],
        fields=tuple(d["fields"] or ()),
        action_types=None if d.get("action_types") is None else tuple(d["action_types"]),
        breakdowns=tuple(d.get("breakdowns") or ()),
        table_name=d.get("table_name"),
        key_columns=tuple(d.get("key_columns") or ()),
        sort=tuple(d.get("sort") or ()),
        date_column=d.get("date_column"),
        uses_time_range=d["report_name"] in INSIGHTS_REPORTS,
        params={k: d.get(k) for k in ("endpoint", "level", "time_increment", "date_preset", "action_breakdowns")},
    )


def load_specs(spark, landing: str) -> dict[str, ReportSpec]:
    """Read the (small, fixed-size) ``report_specs`` table into specs by name.

    The table is configuration with one row per report model, so bringing it
    to the driver is bounded by the number of models.
    """
    from .session import read_landing

    rows = read_landing(spark, landing, "report_specs").collect()
    return {r["report_name"]: spec_from_row(r) for r in rows}
