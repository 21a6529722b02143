"""Jobs over the entity snapshot logs (campaigns, ad sets, ads)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keysearch import key_search
from ..functions.text import clean_text
from ..session import warehouse_for, write_table
from ..sources import landing as src
from ..sources.pages import ensure_session, field
from . import reports
from .reference_sql import INSIGHT_FACTS_CTE, duck_clean, duck_latest, duck_trim

ENTITY_TABLES = (("campaign", "ad_campaigns"), ("adset", "ad_sets"), ("ad", "ads"))
_EDGE_SPACE = "(?U)\\A\\s+|\\s+\\z"


def account_status_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per account: campaigns, ad sets and ads in each (cleaned) effective status."""
    parts = []
    for entity, table, status in (("campaign", "ad_campaigns", "effective_status"), ("adset", "ad_sets", "status"),
                                  ("ad", "ads", "effective_status")):
        snaps = reports.latest_snapshots(spark, landing, table)
        parts.append(snaps.select(clean_text("account_id").alias("account_id"), F.lit(entity).alias("entity_type"),
                                  clean_text(status).alias("status"), "id"))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allp.groupBy("account_id", "entity_type", "status").agg(F.count_distinct("id").alias("entities"))


def union_entity_snapshots(spark: SparkSession, landing: str) -> DataFrame:
    """All campaign, ad set and ad snapshot rows in one table, matched by column name, duplicates kept."""
    cols = ["entity_type", "id", "account_id", "campaign_id", "adset_id", "name", "status", "configured_status",
            "effective_status", "created_time", "updated_time", "extracted_at"]
    out = None
    for entity, table in ENTITY_TABLES:
        df = src.snapshots(spark, landing, table).withColumn("entity_type", F.lit(entity))
        df = df.select(*[c for c in cols if c in df.columns])
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out.select(*cols)


def clean_entity_names(spark: SparkSession, landing: str, collapse: bool = False,
                       max_length: int | None = None) -> DataFrame:
    """Every campaign, ad set and ad name (newest snapshot) next to its cleaned form."""
    parts = []
    for entity, table in ENTITY_TABLES:
        snaps = reports.latest_snapshots(spark, landing, table)
        parts.append(snaps.select(F.lit(entity).alias("entity_type"), "id", "name"))
    allp = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = allp.withColumn("clean", clean_text(F.col("name"), collapse=collapse, max_length=max_length))
    return out.withColumn("changed", ~F.col("clean").eqNullSafe(F.col("name")))


def status_history(spark: SparkSession, landing: str) -> DataFrame:
    """Status intervals per entity: one per run of an unchanged (cleaned) status across snapshots."""
    ensure_session(spark)
    parts = []
    for entity, table in ENTITY_TABLES:
        snaps = src.snapshots(spark, landing, table).select(
            F.lit(entity).alias("entity_type"), "id", "extracted_at", clean_text("status").alias("status"))
        # Rows equal in (id, extracted_at) are copies, so this collapses exact duplicates.
        parts.append(snaps.dropDuplicates(["id", "extracted_at"]))
    s = parts[0].unionByName(parts[1]).unionByName(parts[2])
    w = Window.partitionBy("entity_type", "id").orderBy("extracted_at")
    first = F.row_number().over(w) == 1
    s = s.withColumn("changed", first | ~F.lag("status").over(w).eqNullSafe(F.col("status")))
    s = s.withColumn("run", F.sum(F.col("changed").cast("int")).over(w))
    runs = s.groupBy("entity_type", "id", "run").agg(
        F.min("extracted_at").alias("valid_from"), F.first("status").alias("status"),
        F.count(F.lit(1)).cast("int").alias("snapshots"))
    w2 = Window.partitionBy("entity_type", "id").orderBy("valid_from")
    runs = runs.withColumn("valid_to", F.lead("valid_from").over(w2))
    return runs.select("entity_type", "id", "valid_from", "valid_to", "status", "snapshots",
                       F.col("valid_to").isNull().alias("is_current"))


def entity_status_history(spark: SparkSession, landing: str) -> DataFrame:
    """Build the status history and write it to table ``entity_status_history`` (rerun-safe overwrite)."""
    return write_table(status_history(spark, landing), f"{warehouse_for(spark, landing)}/entity_status_history")


def learning_stage_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per account: ad sets by learning-stage status and the share of the account's ad sets."""
    snaps = reports.latest_snapshots(spark, landing, "ad_sets")
    st = snaps.select(clean_text("account_id").alias("account_id"), "id",
                      key_search(F.col("learning_stage_info"), ("status",)).alias("k"))
    raw = F.col("k.status")
    status = F.when(raw.rlike('^".*"$'), F.expr("substring(k.status, 2, length(k.status) - 2)")).otherwise(raw)
    agg = st.select("account_id", "id", status.alias("status")).groupBy("account_id", "status").agg(
        F.count(F.lit(1)).alias("adsets"))
    return agg.withColumn("share", F.col("adsets") / F.sum("adsets").over(Window.partitionBy("account_id")))


def recommendation_digest(spark: SparkSession, landing: str) -> DataFrame:
    """Recommendations on ad sets and ads counted by code and importance."""
    ensure_session(spark)
    parts = []
    for entity, table in (("adset", "ad_sets"), ("ad", "ads")):
        snaps = reports.latest_snapshots(spark, landing, table)
        v = F.when(F.col("recommendations").rlike("^[ \\t\\n\\r]*\\["), F.try_parse_json("recommendations"))
        items = snaps.select("id", F.explode(F.try_variant_get(v, "$", "array<variant>")).alias("r"))
        objs = items.where(F.startswith(F.to_json("r"), F.lit("{")))
        parts.append(objs.select(F.lit(entity).alias("entity_type"), "id",
                                 F.try_variant_get("r", "$.code", "bigint").alias("code"),
                                 F.try_variant_get("r", "$.importance", "string").alias("importance")))
    allp = parts[0].unionByName(parts[1])
    return allp.groupBy("entity_type", "code", "importance").agg(
        F.count(F.lit(1)).alias("recommendations"), F.count_distinct("id").alias("entities"))


def _trim(c: str):
    return F.regexp_replace(F.col(c), _EDGE_SPACE, "")


def hierarchy_integrity(spark: SparkSession, landing: str) -> DataFrame:
    """Campaigns, ad sets, ads and insight rows whose parent id is missing from the snapshot tables."""
    ensure_session(spark)
    acc = src.snapshots(spark, landing, "ad_accounts").select(_trim("account_id").alias("pid")).distinct()
    camp = src.snapshots(spark, landing, "ad_campaigns")
    sets = src.snapshots(spark, landing, "ad_sets")
    ads = src.snapshots(spark, landing, "ads")
    # The fact table's ad ids are those of its valid records (keeping the newest record per key
    # never removes an id), so they are read without the de-duplication.
    ad_id = clean_text(field("v", "ad_id", "string"))
    ins = reports.usable_insight_records(spark, landing).select(ad_id.alias("ad_id")).select(
        _trim("ad_id").alias("id"), _trim("ad_id").alias("parent"))

    def orphans(kind: str, child: DataFrame, parents: DataFrame) -> DataFrame:
        c = child.where(F.col("parent").isNotNull()).distinct()
        return c.join(parents, c["parent"] == parents["pid"], "left_anti").select(
            F.lit(kind).alias("kind"), "id", F.col("parent").alias("missing_parent"))

    parts = [
        orphans("campaign", camp.select(_trim("id").alias("id"), _trim("account_id").alias("parent")), acc),
        orphans("adset", sets.select(_trim("id").alias("id"), _trim("campaign_id").alias("parent")),
                camp.select(_trim("id").alias("pid")).distinct()),
        orphans("ad", ads.select(_trim("id").alias("id"), _trim("adset_id").alias("parent")),
                sets.select(_trim("id").alias("pid")).distinct()),
        orphans("insight_ad", ins, ads.select(_trim("id").alias("pid")).distinct()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# --- reference SQL (DuckDB) restating what the jobs above return -----------------------
UNION_ENTITY_SNAPSHOTS_SQL = """
SELECT 'campaign' AS entity_type, id, account_id, NULL AS campaign_id, NULL AS adset_id, name, status,
       configured_status, effective_status, created_time, updated_time, extracted_at FROM ad_campaigns
UNION ALL
SELECT 'adset', id, account_id, campaign_id, NULL, name, status, NULL, NULL, created_time, updated_time,
       extracted_at FROM ad_sets
UNION ALL
SELECT 'ad', id, account_id, campaign_id, adset_id, name, status, configured_status, effective_status,
       created_time, updated_time, extracted_at FROM ads
"""


def _latest(table: str, cols: str) -> str:
    return (f"(SELECT {cols} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1)")


_TS = "try_strptime({c}, '%Y-%m-%dT%H:%M:%S%z')"

CAMPAIGNS_REPORT_SQL = f"""
SELECT {duck_clean('account_id')} AS account_id, {duck_clean('account_name')} AS account_name,
       {duck_clean('id')} AS id, {duck_clean('name')} AS name, {duck_clean('buying_type')} AS buying_type,
       {duck_clean('objective')} AS objective, {duck_clean('configured_status')} AS configured_status,
       {duck_clean('effective_status')} AS effective_status, {duck_clean('status')} AS status,
       {duck_clean('bid_strategy')} AS bid_strategy, TRY_CAST(daily_budget AS BIGINT) AS daily_budget,
       TRY_CAST(budget_remaining AS BIGINT) AS budget_remaining,
       TRY_CAST(lifetime_budget AS BIGINT) AS lifetime_budget, CAST(NULL AS BIGINT) AS spend_cap,
       {_TS.format(c='start_time')} AS start_time, {_TS.format(c='stop_time')} AS stop_time,
       {_TS.format(c='created_time')} AS created_time, {_TS.format(c='updated_time')} AS updated_time,
       {duck_clean('boosted_object_id')} AS boosted_object_id
FROM {_latest('ad_campaigns', '*')}
"""

ACCOUNT_STATUS_SUMMARY_SQL = f"""
WITH e AS (
  SELECT {duck_clean('account_id')} AS account_id, 'campaign' AS entity_type,
         {duck_clean('effective_status')} AS status, id FROM {_latest('ad_campaigns', '*')}
  UNION ALL
  SELECT {duck_clean('account_id')}, 'adset', {duck_clean('status')}, id FROM {_latest('ad_sets', '*')}
  UNION ALL
  SELECT {duck_clean('account_id')}, 'ad', {duck_clean('effective_status')}, id FROM {_latest('ads', '*')})
SELECT account_id, entity_type, status, count(DISTINCT id) AS entities FROM e GROUP BY ALL
"""

ENTITY_STATUS_HISTORY_SQL = f"""
WITH s AS (
  SELECT DISTINCT 'campaign' AS entity_type, id, extracted_at, {duck_clean('status')} AS status FROM ad_campaigns
  UNION ALL SELECT DISTINCT 'adset', id, extracted_at, {duck_clean('status')} FROM ad_sets
  UNION ALL SELECT DISTINCT 'ad', id, extracted_at, {duck_clean('status')} FROM ads),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END
                AS chg FROM s WINDOW w AS (PARTITION BY entity_type, id ORDER BY extracted_at)),
r AS (SELECT *, sum(chg) OVER (PARTITION BY entity_type, id ORDER BY extracted_at) AS run FROM c),
g AS (SELECT entity_type, id, run, min(extracted_at) AS valid_from, first(status) AS status,
             CAST(count(*) AS INTEGER) AS snapshots FROM r GROUP BY ALL)
SELECT entity_type, id, valid_from,
       lead(valid_from) OVER (PARTITION BY entity_type, id ORDER BY valid_from) AS valid_to, status, snapshots,
       lead(valid_from) OVER (PARTITION BY entity_type, id ORDER BY valid_from) IS NULL AS is_current
FROM g
"""

RECOMMENDATION_DIGEST_SQL = f"""
WITH e AS (
  SELECT 'adset' AS entity_type, id, recommendations FROM {_latest('ad_sets', '*')}
  UNION ALL SELECT 'ad', id, recommendations FROM {_latest('ads', '*')}),
items AS (SELECT entity_type, id, unnest(CAST(recommendations AS JSON[])) AS r FROM e
          WHERE CASE WHEN json_valid(recommendations) THEN json_type(recommendations) = 'ARRAY' ELSE false END)
SELECT entity_type, TRY_CAST(r ->> '$.code' AS BIGINT) AS code, r ->> '$.importance' AS importance,
       count(*) AS recommendations, count(DISTINCT id) AS entities
FROM items WHERE json_type(r) = 'OBJECT' GROUP BY ALL
"""

CLEAN_ENTITY_NAMES_SQL = f"""
WITH e AS (
  SELECT 'campaign' AS entity_type, id, name FROM {_latest('ad_campaigns', '*')}
  UNION ALL SELECT 'adset', id, name FROM {_latest('ad_sets', '*')}
  UNION ALL SELECT 'ad', id, name FROM {_latest('ads', '*')})
SELECT entity_type, id, name, {duck_clean('name')} AS clean, {duck_clean('name')} IS DISTINCT FROM name AS changed
FROM e
"""

ACCOUNTS_REPORT_SQL = f"""
SELECT {duck_clean('id')} AS id, {duck_clean('account_id')} AS account_id, {duck_clean('name')} AS name,
       {duck_clean('business')} AS business, {duck_clean('tax_id')} AS tax_id, account_status, age, disable_reason,
       {_TS.format(c='created_time')} AS created_time, timezone_id, {duck_clean('timezone_name')} AS timezone_name,
       {duck_clean('currency')} AS currency, is_prepay_account, TRY_CAST(spend_cap AS BIGINT) AS spend_cap,
       TRY_CAST(balance AS BIGINT) AS balance, TRY_CAST(amount_spent AS BIGINT) AS amount_spent,
       TRY_CAST(min_campaign_group_spend_cap AS BIGINT) AS min_campaign_group_spend_cap,
       list_transform(capabilities, lambda x: {duck_clean('x')}) AS capabilities
FROM {_latest('ad_accounts', '*')}
"""

LEARNING_STAGE_SUMMARY_SQL = f"""
WITH s AS {duck_latest('ad_sets')},
f AS (SELECT {duck_clean('account_id')} AS account_id, id,
             CASE WHEN json_valid(learning_stage_info) THEN json_extract(learning_stage_info, '$..status') END AS hits
      FROM s),
t AS (SELECT account_id, id,
             CASE WHEN hits IS NULL OR len(hits) = 0 THEN NULL
                  WHEN len(hits) > 1 THEN CAST(to_json(hits) AS VARCHAR)
                  WHEN json_type(hits[1]) = 'NULL' THEN NULL
                  WHEN json_type(hits[1]) = 'VARCHAR' THEN hits[1] ->> '$'
                  ELSE CAST(hits[1] AS VARCHAR) END AS status
      FROM f),
g AS (SELECT account_id, status, count(*) AS adsets FROM t GROUP BY ALL)
SELECT account_id, status, adsets, adsets / sum(adsets) OVER (PARTITION BY account_id) AS share FROM g
"""

HIERARCHY_INTEGRITY_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
acc AS (SELECT DISTINCT {duck_trim('account_id')} AS pid FROM ad_accounts),
camp AS (SELECT DISTINCT {duck_trim('id')} AS id, {duck_trim('account_id')} AS parent FROM ad_campaigns),
sets AS (SELECT DISTINCT {duck_trim('id')} AS id, {duck_trim('campaign_id')} AS parent FROM ad_sets),
ads_ AS (SELECT DISTINCT {duck_trim('id')} AS id, {duck_trim('adset_id')} AS parent FROM ads),
ins AS (SELECT DISTINCT {duck_trim('ad_id')} AS id, {duck_trim('ad_id')} AS parent FROM facts)
SELECT 'campaign' AS kind, id, parent AS missing_parent FROM camp
  WHERE parent IS NOT NULL AND parent NOT IN (SELECT pid FROM acc WHERE pid IS NOT NULL)
UNION
SELECT 'adset', id, parent FROM sets
  WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM camp WHERE id IS NOT NULL)
UNION
SELECT 'ad', id, parent FROM ads_
  WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM sets WHERE id IS NOT NULL)
UNION
SELECT 'insight_ad', id, parent FROM ins
  WHERE parent IS NOT NULL AND parent NOT IN (SELECT id FROM ads_ WHERE id IS NOT NULL)
"""
