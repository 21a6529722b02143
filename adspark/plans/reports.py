"""The six report tables, built from landed data.

* accounts, campaigns, ad sets and ads come from entity snapshot logs: the
  newest snapshot per id is kept, strings are cleaned and API text is typed;
* ad dimensions and ad insights come from insight pages: records are parsed,
  validated, de-duplicated by key (newest extract wins) and flattened.

``*_report`` functions return the table as a DataFrame without writing it;
``build_*`` jobs also load it into the warehouse table its spec names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keysearch import search_column
from ..functions.text import clean_text, clean_text_sql
from ..operators.dedup import latest_per_key
from ..operators.flatten import pivot_declared, pivot_plan, sql_ident, sql_str
from ..operators.upsert import upsert
from ..session import warehouse_for, write_table
from ..sources import landing as src
from ..sources.pages import ensure_session, field, json_path, struct_fields, valid_records
from ..specs import (
    INSIGHT_KEY, INSIGHTS_REPORTS, INSIGHTS_SPEC, LEARNING_STAGE_KEYS,
    TARGETING_KEYS, VIDEO_FIELDS, ReportSpec, load_specs,
)
from .typing import DECIMAL, SQL_TYPE, convert, convert_sql

# Column kinds of the entity reports, in spec order. "string" columns are
# cleaned; "money" is minor units as bigint; "time" is API time text.
ACCOUNT_COLUMNS = {
    "id": "string", "account_id": "string", "name": "string", "business": "string", "tax_id": "string",
    "account_status": "int", "age": "double", "disable_reason": "int", "created_time": "time",
    "timezone_id": "int", "timezone_name": "string", "currency": "string", "is_prepay_account": "boolean",
    "spend_cap": "money", "balance": "money", "amount_spent": "money",
    "min_campaign_group_spend_cap": "money", "capabilities": "string_list",
}
CAMPAIGN_COLUMNS = {
    "account_id": "string", "account_name": "string", "id": "string", "name": "string",
    "buying_type": "string", "objective": "string", "configured_status": "string",
    "effective_status": "string", "status": "string", "bid_strategy": "string", "daily_budget": "money",
    "budget_remaining": "money", "lifetime_budget": "money", "spend_cap": "money", "start_time": "time",
    "stop_time": "time", "created_time": "time", "updated_time": "time", "boosted_object_id": "string",
}
ADSET_COLUMNS = {
    "account_id": "string", "campaign_id": "string", "id": "string", "name": "string", "status": "string",
    "billing_event": "string", "daily_budget": "money", "budget_remaining": "money",
    "lifetime_budget": "money", "start_time": "time", "end_time": "time", "created_time": "time",
    "updated_time": "time", "recommendations": "string",
}
AD_COLUMNS = {
    "account_id": "string", "campaign_id": "string", "adset_id": "string", "id": "string", "name": "string",
    "bid_type": "string", "configured_status": "string", "effective_status": "string", "status": "string",
    "created_time": "time", "updated_time": "time", "recommendations": "string",
}
DIMENSION_COLUMNS = (
    "ad_id", "adset_id", "campaign_id", "account_id", "ad_name", "adset_name", "campaign_name",
    "account_name", "buying_type", "attribution_setting", "objective", "optimization_goal",
)
# Kinds of the insights scalars that are not plain cleaned strings.
INSIGHT_KINDS = {
    "spend": "decimal", "impressions": "count", "clicks": "count", "reach": "count",
    "frequency": "decimal", "date_start": "date", "date_stop": "date",
}


def latest_snapshots(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Newest snapshot per entity id; exact duplicate rows collapse."""
    ensure_session(spark)
    return latest_per_key(src.snapshots(spark, landing, table), ["id"], ["extracted_at"])


def _typed_select(df: DataFrame, kinds: dict[str, str]) -> list:
    cols = []
    for name, kind in kinds.items():
        if name in df.columns:
            cols.append(convert(kind, F.col(name)).alias(name))
        else:
            cols.append(F.lit(None).cast(SQL_TYPE[kind]).alias(name))
    return cols


def accounts_report(spark: SparkSession, landing: str) -> DataFrame:
    """Account metadata: newest snapshot per account, cleaned and typed (18 columns)."""
    snaps = latest_snapshots(spark, landing, "ad_accounts")
    return snaps.select(*_typed_select(snaps, ACCOUNT_COLUMNS))


def campaigns_report(spark: SparkSession, landing: str) -> DataFrame:
    """Campaign setup: the 19 requested fields; fields the API never returns are typed NULLs."""
    snaps = latest_snapshots(spark, landing, "ad_campaigns")
    return snaps.select(*_typed_select(snaps, CAMPAIGN_COLUMNS))


def _lift(df: DataFrame, source: str, keys: tuple[str, ...], prefix: str) -> tuple[DataFrame, list[str]]:
    """Lift ``keys`` found anywhere in column ``source`` (JSON text or nested values) into columns."""
    tmp = f"__lift_{source}"
    out = df.withColumn(tmp, search_column(df, source, keys, prefix))
    names = [prefix + k for k in keys]
    return out, [f"{tmp}.`{n}`" for n in names]


def _entity_with_targeting(snaps: DataFrame, kinds: dict[str, str], learning: bool) -> DataFrame:
    df, target_cols = _lift(snaps, "targeting", TARGETING_KEYS, "")
    lifted_names = list(TARGETING_KEYS)
    lifted_refs = list(target_cols)
    if learning:
        df, learn_cols = _lift(df, "learning_stage_info", LEARNING_STAGE_KEYS, "learning_stage_info_")
        lifted_names += ["learning_stage_info_" + k for k in LEARNING_STAGE_KEYS]
        lifted_refs += learn_cols
    lifted = [F.col(c).alias(n) for c, n in zip(lifted_refs, lifted_names)]
    # A lifted value replaces a top-level column of the same name.
    keep = [c for c, n in zip(_typed_select(df, kinds), kinds) if n not in set(lifted_names)]
    return df.select(*keep, *lifted)


def adsets_report(spark: SparkSession, landing: str) -> DataFrame:
    """Ad sets with targeting and learning-stage keys lifted into columns (42 columns)."""
    snaps = latest_snapshots(spark, landing, "ad_sets")
    return _entity_with_targeting(snaps, ADSET_COLUMNS, learning=True)


def ad_summary_report(spark: SparkSession, landing: str) -> DataFrame:
    """Ads with targeting keys lifted into columns (36 columns)."""
    snaps = latest_snapshots(spark, landing, "ads")
    return _entity_with_targeting(snaps, AD_COLUMNS, learning=False)


def _string_field(name: str):
    return clean_text(field("v", name, "string"))


KEY_FIELDS = {k: "string" for k in INSIGHT_KEY}


def keyed_records(spark: SparkSession, landing: str) -> DataFrame:
    """Valid insight records of all landed pages, with their cleaned key."""
    keyed = valid_records(spark, landing).select(
        "report_name", "fetched_at", "page_id", "position", "request_id", "record", "v",
        struct_fields("v", KEY_FIELDS).alias("__k"))
    return keyed.select(
        clean_text(F.col("__k.account_id")).alias("account_id"),
        clean_text(F.col("__k.ad_id")).alias("ad_id"),
        clean_text(F.col("__k.date_start")).try_cast("date").alias("date_start"),
        clean_text(F.col("__k.publisher_platform")).alias("publisher_platform"),
        clean_text(F.col("__k.platform_position")).alias("platform_position"),
        "report_name", "fetched_at", "page_id", "position", "request_id", "record", "v",
    )


def insight_records(spark: SparkSession, landing: str) -> DataFrame:
    """The keyed records of both insights report names."""
    return keyed_records(spark, landing).where(F.col("report_name").isin(*INSIGHTS_REPORTS)).drop(
        "report_name", "record")


def flatten_insights(recs: DataFrame, spec: ReportSpec = INSIGHTS_SPEC, action_types=None,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, flattened insight rows from parsed records (column ``v``).

    Built as SQL text, one expression per output column, so that the
    hundred-column projection costs one call per column to assemble.
    Columns named in ``carry`` pass through unchanged after the report's own.
    """
    families = spec.families
    if action_types is None:
        action_types = spec.action_types or ()
    scalars = [f for f in spec.scalar_fields if f not in spec.breakdowns] + list(spec.breakdowns)
    names = dict(VIDEO_FIELDS)
    scalar_struct = "struct<" + ", ".join(f"{sql_ident(f)}: string" for f in scalars) + ">"
    video_struct = "struct<" + ", ".join(f"{sql_ident(f)}: array<variant>" for f in spec.video_fields) + ">"
    kept = [sql_ident(c) for c in carry]

    def typed(f: str) -> str:
        kind = INSIGHT_KINDS.get(f, "string")
        expr = "__s." + sql_ident(f)
        # Dates are cleaned before the cast, as the de-duplication key is.
        return convert_sql(kind, clean_text_sql(expr) if kind == "date" else expr)

    base = recs.selectExpr(
        "v", *kept, f"try_variant_get(v, '$', '{scalar_struct}') AS __s",
        f"try_variant_get(v, '$', '{video_struct}') AS __video" if spec.video_fields else "NULL AS __video",
    ).selectExpr("v", "__video", *kept, *[f"{typed(f)} AS {sql_ident(f)}" for f in scalars])
    pivoted, action_names = pivot_declared(base, "v", families, action_types, tuple(scalars))

    def first_value(f: str) -> str:
        return f"try_variant_get(try_element_at(__video.{sql_ident(f)}, 1), '$.value', 'string')"

    return pivoted.selectExpr(
        *[sql_ident(c) for c in scalars if c not in action_names],
        *[f"try_cast({sql_ident(n)} AS {DECIMAL}) AS {sql_ident(n)}" if n not in scalars else sql_ident(n)
          for n in action_names],
        *[f"{convert_sql('count', first_value(f))} AS {sql_ident(names[f])}" for f in spec.video_fields],
        *kept,
    )


def usable_insight_records(spark: SparkSession, landing: str, records: DataFrame | None = None) -> DataFrame:
    """Valid records of both insights report names.

    ``records`` is an already parsed copy of the landed pages (as
    ``page_records`` returns them); without it the pages are read and parsed.
    """
    if records is None:
        recs = valid_records(spark, landing)
    else:
        ensure_session(spark)
        recs = records.where("valid")
    return recs.where(F.col("report_name").isin(*INSIGHTS_REPORTS))


def insights_spec(spark: SparkSession, landing: str) -> ReportSpec:
    """The insights report as the landed ``report_specs`` table declares it."""
    return load_specs(spark, landing)["ad_insights_report"]


def ad_insights(spark: SparkSession, landing: str, spec: ReportSpec | None = None,
                columns: tuple[str, ...] | list[str] | None = None, records: DataFrame | None = None) -> DataFrame:
    """The daily insights fact table (97 columns with the default allow-list).

    One row per (account_id, ad_id, date_start, publisher_platform,
    platform_position): when a key was extracted more than once (a retried
    request landing its pages again, a trailing re-pull with revised
    figures) the record fetched last wins, then the higher page_id, then
    the later position. Actions are pivoted over the spec's allow-list,
    video metrics take the first entry, strings are cleaned and numbers typed.

    Each record is typed where it is read; the de-duplication then moves
    typed values, not whole records. ``columns`` names the fact columns a
    caller needs (the key always comes along): only those are computed and
    carried through the shuffle, which matters when a roll-up uses a few of
    the hundred columns. A named action column whose type is not on the
    spec's allow-list is NULL. Without ``spec`` the landed one applies.
    """
    spec = spec or insights_spec(spark, landing)
    order = ("fetched_at", "page_id", "position")
    recs = usable_insight_records(spark, landing, records)
    flat = flatten_insights(recs.select(*order, "v"), spec, carry=order)
    facts = [c for c in flat.columns if c not in order]
    if columns is not None:
        plan = pivot_plan(INSIGHTS_SPEC.families, INSIGHTS_SPEC.action_types)
        unlisted = [c for c in columns if c not in facts and any(c in names for names in plan.values())]
        flat = flat.select("*", *[F.lit(None).cast(DECIMAL).alias(c) for c in unlisted])
        facts += unlisted
        unknown = set(columns) - set(facts)
        if unknown:
            raise ValueError(f"not columns of the insights table: {sorted(unknown)}")
        wanted = set(columns) | set(INSIGHT_KEY)
        facts = [c for c in facts if c in wanted]
    newest = latest_per_key(flat.select(*facts, *order), list(INSIGHT_KEY), list(order))
    return newest.select(*facts)


def _field_sql(name: str) -> str:
    """SQL for one record field as text."""
    return f"try_variant_get(v, {sql_str(json_path(name))}, 'string')"


def ad_dimensions(spark: SparkSession, landing: str, records: DataFrame | None = None) -> DataFrame:
    """One row per ad with its newest attributes and its account's reported date span.

    One pass over the records: an aggregation per (ad, account) keeps the
    newest attributes and the first and last day; the per-ad choice and the
    per-account span are then taken from that much smaller table.
    """
    recs = usable_insight_records(spark, landing, records)
    attrs = recs.selectExpr(
        *[f"{clean_text_sql(_field_sql(c))} AS {sql_ident(c)}" for c in DIMENSION_COLUMNS],
        f"try_cast({clean_text_sql(_field_sql('date_start'))} AS date) AS day",
        "fetched_at", "page_id", "position",
    )
    order = F.struct("day", "fetched_at", "page_id", "position")
    payload = [c for c in DIMENSION_COLUMNS if c not in ("ad_id", "account_id")]
    per_pair = attrs.groupBy("ad_id", "account_id").agg(
        F.max_by(F.struct(*payload), order).alias("attrs"), F.max(order).alias("newest"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    newest = per_pair.groupBy("ad_id").agg(
        F.max_by(F.struct("account_id", "attrs"), F.col("newest")).alias("w"))
    span = per_pair.groupBy("account_id").agg(F.min("first_day").alias("date_start"),
                                              F.max("last_day").alias("date_stop"))
    chosen = newest.select("ad_id", F.col("w.account_id").alias("account_id"), "w.attrs.*")
    joined = chosen.join(span, chosen["account_id"].eqNullSafe(span["account_id"]), "left")
    return joined.select(*[chosen[c] for c in DIMENSION_COLUMNS], span["date_start"], span["date_stop"])


# --- jobs that load the tables ---------------------------------------------------------

def _load(df: DataFrame, spark: SparkSession, landing: str, report: str, keys: list[str],
          partition_by: list[str] | None = None, merge: bool = False) -> DataFrame:
    """Load ``df`` into the table that the landed spec of ``report`` names."""
    path = f"{warehouse_for(spark, landing)}/{load_specs(spark, landing)[report].table_name}"
    if merge:
        upsert(df, path, keys, partition_by)
        # The stored table is returned, so reading the result does not rebuild it.
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
    return write_table(df, path, partition_by)


def build_accounts_report(spark: SparkSession, landing: str) -> DataFrame:
    """Build and write table ``ad_accounts`` (keyed by account_id)."""
    return _load(accounts_report(spark, landing), spark, landing, "ad_accounts_report", ["account_id"])


def build_campaigns_report(spark: SparkSession, landing: str) -> DataFrame:
    """Build the campaigns report and upsert it into table ``campaigns`` on (account_id, id)."""
    return _load(campaigns_report(spark, landing), spark, landing, "campaigns_report", ["account_id", "id"], merge=True)


def build_adsets_report(spark: SparkSession, landing: str) -> DataFrame:
    """Build and write table ``adsets`` (keyed by id)."""
    return _load(adsets_report(spark, landing), spark, landing, "adsets_report", ["id"])


def build_ad_summary_report(spark: SparkSession, landing: str) -> DataFrame:
    """Build and write table ``ads`` (keyed by id)."""
    return _load(ad_summary_report(spark, landing), spark, landing, "ad_summary_report", ["id"])


def build_ad_dimensions(spark: SparkSession, landing: str, records: DataFrame | None = None) -> DataFrame:
    """Build and write table ``ad_dimensions`` (keyed by ad_id)."""
    return _load(ad_dimensions(spark, landing, records), spark, landing, "ad_dimensions_report", ["ad_id"])


def build_ad_insights(spark: SparkSession, landing: str, records: DataFrame | None = None) -> DataFrame:
    """Build the insights fact table and upsert it into ``ad_insights``, partitioned by date_start."""
    return _load(ad_insights(spark, landing, records=records), spark, landing, "ad_insights_report", list(INSIGHT_KEY),
                 partition_by=["date_start"], merge=True)


def insights_with_dimensions(spark: SparkSession, landing: str) -> DataFrame:
    """The insights fact table with the ad attributes of the dimensions table it lacks."""
    from ..operators.scope import join_dimensions

    dims = ad_dimensions(spark, landing).drop("date_start", "date_stop")
    return join_dimensions(ad_insights(spark, landing), dims)
