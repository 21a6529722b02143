"""User-defined reports: own specs, own queries and API-style row filters."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keysearch import search_column
from ..functions.names import sanitize_name
from ..functions.text import clean_text_sql
from ..operators.dedup import latest_per_key
from ..operators.flatten import action_entries, sql_ident, sql_str
from ..operators.ranking import global_row_number
from ..operators.scope import filter_accounts, filter_date_preset, filter_time_range
from ..sources.pages import json_path
from ..specs import (
    FAMILY_PREFIX, INSIGHT_KEY, INSIGHTS_REPORTS, LEARNING_STAGE_KEYS, TARGETING_KEYS, ReportSpec,
)
from . import extracts, reports
from .typing import DECIMAL, convert


def scope_records(records: DataFrame, params: dict) -> DataFrame:
    """Records of the accounts and days that a spec's params ask for.

    ``account_ids`` lists accounts, ``since`` and ``until`` bound the days,
    and ``date_preset`` counts days back from ``as_of`` (today if absent).
    """
    if params.get("account_ids"):
        wanted = records.sparkSession.createDataFrame([(a,) for a in params["account_ids"]], "account_id string")
        records = filter_accounts(records, wanted)
    if params.get("since") and params.get("until"):
        return filter_time_range(records, params["since"], params["until"])
    return filter_date_preset(records, params.get("date_preset"), params.get("as_of") or dt.date.today())


def action_map(families: tuple[str, ...]) -> Column:
    """All action values of a record by column name; as in the pivot, a later entry or family wins."""

    def named(family: str) -> Column:
        listed = F.transform(action_entries(F.col("v"), family), lambda e: F.struct(
            sanitize_name(F.concat(F.lit(FAMILY_PREFIX[family]), e["action_type"])).alias("name"),
            e["value"].try_cast(DECIMAL).alias("value")))
        return F.coalesce(listed, F.array().cast(f"array<struct<name: string, value: {DECIMAL}>>"))

    entries = F.concat(*[named(f) for f in families])
    names = F.array_distinct(F.transform(entries, lambda e: e["name"]))
    return F.map_from_arrays(names, F.transform(
        names, lambda n: F.element_at(F.filter(entries, lambda e: e["name"] == n), -1)["value"]))


def run_spec(spark: SparkSession, landing: str, spec: ReportSpec, flatten: bool = True) -> DataFrame:
    """Run a user spec over the landed insight records, honouring its params and sort.

    Flattened: the usual reshaping, with one column per action type of the
    spec's allow-list. Without an allow-list every action type is kept, in
    one map column ``actions``, so the columns do not depend on the data.
    Nested: the requested fields as they came (lists as JSON text), only
    cleaned. Of each insights key the newest record counts. The
    ``filtering`` of the params sees the finished columns.
    """
    recs = scope_records(reports.insight_records(spark, landing), spec.params)
    newest = latest_per_key(recs, list(INSIGHT_KEY), ["fetched_at", "page_id", "position"])
    if not flatten:
        cols = [f"{clean_text_sql(f'try_variant_get(v, {_path(f)}, {chr(39)}string{chr(39)})')} AS {sql_ident(f)}"
                for f in spec.fields]
        out = newest.selectExpr(*cols, *[sql_ident(b) for b in spec.breakdowns if b not in spec.fields])
    elif spec.action_types or not spec.families:
        out = reports.flatten_insights(newest, spec)
    else:
        plain = replace(spec, fields=tuple(f for f in spec.fields if f not in spec.families))
        out = reports.flatten_insights(newest.select("v", action_map(spec.families).alias("actions")), plain,
                                       carry=("actions",))
    out = filter_fields(out, spec.params.get("filtering") or [])
    return out.orderBy(*spec.sort) if spec.sort else out


def _path(field: str) -> str:
    return sql_str(json_path(field))


# An example of a user spec: spend and every action type of the ad-days that were seen, in date order.
EXAMPLE_SPEC = ReportSpec(
    report_name="spend_and_actions",
    fields=("account_id", "campaign_id", "ad_id", "date_start", "spend", "impressions", "actions", "action_values"),
    action_types=None,
    breakdowns=("publisher_platform", "platform_position"),
    sort=("date_start", "ad_id"),
    params={"date_preset": "maximum", "filtering": [{"field": "impressions", "operator": "GREATER_THAN", "value": 0}]},
)


def custom_spec_report(spark: SparkSession, landing: str) -> DataFrame:
    """The example spec (own fields, no allow-list, flattened) run through the reshaping."""
    return run_spec(spark, landing, EXAMPLE_SPEC, flatten=True)


def account_insights(spark: SparkSession, landing: str, account_id: str, since: dt.date | None = None,
                     until: dt.date | None = None, date_preset: str | None = None, as_of: dt.date | None = None) -> DataFrame:
    """The standard insights report of one account, for a date range or a preset such as ``last_7d``."""
    spec = reports.insights_spec(spark, landing)
    params = {"account_ids": [account_id], "since": since, "until": until, "date_preset": date_preset, "as_of": as_of}
    return run_spec(spark, landing, replace(spec, params=params))


def newest_account_insights(spark: SparkSession, landing: str) -> DataFrame:
    """The insights report that the newest valid request with a date range asks for."""
    requests = extracts.validated_requests(spark, landing).where(
        F.col("valid") & F.col("report_name").isin(*INSIGHTS_REPORTS) & F.col("since").isNotNull())
    newest = requests.orderBy(F.desc("request_id")).select("account_id", "since", "until").first()
    if newest is None:
        raise ValueError("no valid insights request has a date range")
    return account_insights(spark, landing, newest.account_id, newest.since, newest.until)


def custom_query(spark: SparkSession, table: str, select: list[str], where: str | None = None,
                 order_by: list[str] | None = None, date_column: str | None = None) -> DataFrame:
    """Select, filter and order a named table with user-given SQL clauses.

    The clauses go to Spark as they are; rows are ordered by ``date_column``
    first when one is given, then by ``order_by``.
    """
    sql = f"SELECT {', '.join(select)} FROM {table}"
    if where:
        sql += f" WHERE {where}"
    order = ([sql_ident(date_column)] if date_column else []) + list(order_by or [])
    if order:
        sql += f" ORDER BY {', '.join(order)}"
    return spark.sql(sql)


def custom_query_example(spark: SparkSession, landing: str) -> DataFrame:
    """Example: purchasing ad-days of the insights table, ordered by date and then spend."""
    cols = ("spend", "omni_purchase", "value_omni_purchase")
    reports.ad_insights(spark, landing, columns=cols).createOrReplaceTempView("ad_insights")
    return custom_query(
        spark, "ad_insights",
        select=["account_id", "ad_id", "date_start", "publisher_platform", "platform_position", "spend",
                "omni_purchase", "value_omni_purchase"],
        where="omni_purchase > 0", order_by=["spend DESC", "ad_id", "publisher_platform", "platform_position"],
        date_column="date_start")


# Operators of the API's row filtering and their Spark predicates.
def _filter_op(op: str, c: Column, value) -> Column:
    op = op.upper()
    if op == "EQUAL":
        return c == F.lit(value)
    if op == "NOT_EQUAL":
        return c != F.lit(value)
    if op == "GREATER_THAN":
        return c > F.lit(value)
    if op == "GREATER_THAN_OR_EQUAL":
        return c >= F.lit(value)
    if op == "LESS_THAN":
        return c < F.lit(value)
    if op == "LESS_THAN_OR_EQUAL":
        return c <= F.lit(value)
    if op == "IN_RANGE":
        return c.between(F.lit(value[0]), F.lit(value[1]))
    if op == "NOT_IN_RANGE":
        return ~c.between(F.lit(value[0]), F.lit(value[1]))
    if op == "IN":
        return c.isin(*value)
    if op == "NOT_IN":
        return ~c.isin(*value)
    if op == "CONTAIN":
        return F.contains(c.cast("string"), F.lit(str(value)))
    if op == "NOT_CONTAIN":
        return ~F.contains(c.cast("string"), F.lit(str(value)))
    raise ValueError(f"unknown filtering operator {op!r}")


def filter_fields(df: DataFrame, filters: list) -> DataFrame:
    """Keep rows matching every filter, as the API's ``filtering`` parameter would.

    A filter is ``{"field", "operator", "value"}`` or a Spark SQL predicate.
    All filters are AND-ed into one ``where``, so Catalyst can push them
    down to the scan.
    """
    cond = F.lit(True)
    for f in filters:
        if isinstance(f, str):
            cond = cond & F.expr(f)
        else:
            c, value = F.col(f["field"]), f["value"]
            if isinstance(value, (int, float)) and df.schema[f["field"]].dataType.simpleString() == "string":
                c = c.try_cast("decimal(38,6)")  # text that is no number passes no numeric filter
            cond = cond & _filter_op(f["operator"], c, value)
    return df.where(cond)


def filter_fields_example(spark: SparkSession, landing: str) -> DataFrame:
    """Example: insights rows of facebook and instagram placements that spent more than 5."""
    return filter_fields(reports.ad_insights(spark, landing), [
        {"field": "spend", "operator": "GREATER_THAN", "value": 5},
        {"field": "publisher_platform", "operator": "IN", "value": ["facebook", "instagram"]},
    ])


# Endpoint of the entity reports: its snapshot table and its column kinds.
ENTITY_ENDPOINTS = {
    "accounts": ("ad_accounts", reports.ACCOUNT_COLUMNS),
    "campaigns": ("ad_campaigns", reports.CAMPAIGN_COLUMNS),
    "adsets": ("ad_sets", reports.ADSET_COLUMNS),
    "ads": ("ads", reports.AD_COLUMNS),
}


def run_entity_spec(spark: SparkSession, landing: str, endpoint: str, fields: list[str], filtering: list = (),
                    sort: list[str] = (), targeting_prefix: str = "") -> DataFrame:
    """Run a user's spec on the newest snapshots of accounts, campaigns, ad sets or ads.

    ``filtering`` sees cleaned, typed values of any column and drops nulls.
    ``sort`` names columns, each optionally followed by ``_descending``;
    ``row_no`` is the position in that order, ties by id. ``targeting`` is
    replaced by the keys found in it, named with ``targeting_prefix``, and
    ``learning_stage_info`` by its keys, named after it.
    """
    table, kinds = ENTITY_ENDPOINTS[endpoint]
    snaps = reports.latest_snapshots(spark, landing, table)
    # Text columns without a kind (JSON such as targeting) stay as they came, to be searched for their keys.
    typed = snaps.select(*[convert(kinds[c], F.col(c)).alias(c) if c in kinds else F.col(c) for c in snaps.columns],
                         *[F.lit(None).cast("string").alias(f) for f in fields if f not in snaps.columns])
    rows = filter_fields(typed, list(filtering))
    order = [F.col(s.removesuffix("_descending")).desc() if s.endswith("_descending") else F.col(s).asc() for s in sort]
    needed = dict.fromkeys([*fields, *[s.removesuffix("_descending") for s in sort], "id"])
    numbered = global_row_number(rows.select(*needed), [*order, F.col("id").asc()])
    searched = {"targeting": (TARGETING_KEYS, targeting_prefix),
                "learning_stage_info": (LEARNING_STAGE_KEYS, "learning_stage_info_")}
    searched = {f: how for f, how in searched.items() if f in fields}
    found = numbered.withColumns({f: search_column(numbered, f, *how) for f, how in searched.items()})
    return found.select("row_no", *[f for f in fields if f not in searched], *[f"{f}.*" for f in searched])


def entity_spec_report(spark: SparkSession, landing: str) -> DataFrame:
    """Example: running and paused ad sets with a daily budget above 10000, largest first."""
    return run_entity_spec(
        spark, landing, "adsets", ["id", "campaign_id", "name", "status", "daily_budget", "targeting"],
        filtering=[{"field": "status", "operator": "IN", "value": ["ACTIVE", "PAUSED"]},
                   {"field": "daily_budget", "operator": "GREATER_THAN", "value": 10000}],
        sort=["daily_budget_descending"], targeting_prefix="targeting_")
