"""Data-quality and schema checks over landed insight records.

Covers the record key vocabulary (which top-level keys occur, how they map
to snake_case, camelCase and portable column names), key audits before
de-duplication, restated figures, name drift, and the long form of the
action pivot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import camel_case, snake_case
from ..functions.text import clean_text
from ..operators.flatten import long_form_entries
from ..operators.ranking import global_row_number
from ..sources.pages import field, object_records, page_records, present, valid_records
from ..sources import landing as src
from ..sources.pages import ensure_session
from ..specs import INSIGHT_KEY
from ..functions.metrics import DECIMAL
from .reference_sql import duck_clean, duck_trim


def record_keys(spark: SparkSession, landing: str) -> DataFrame:
    """One row per (record, top-level key) over records that are JSON objects.

    ``populated`` is false when the key holds JSON null.
    """
    recs = object_records(spark, landing)
    m = recs.select("page_id", "position", "request_id", "account_id", "fetched_at",
                    F.explode(F.try_variant_get("v", "$", "map<string, variant>")).alias("key", "value"))
    return m.select("page_id", "position", "request_id", "account_id", "fetched_at", "key",
                    (~F.is_variant_null("value")).alias("populated"))


def distinct_record_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Every top-level key of any insight record, in code-point order, with how many records hold it."""
    keys = record_keys(spark, landing).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    ranked = global_row_number(keys, [F.col("key").asc()], "ordinal")
    return ranked.select("key", F.col("ordinal").cast("int"), "records")


def _names(spark: SparkSession, landing: str) -> DataFrame:
    return record_keys(spark, landing).select(F.col("key").alias("name")).distinct()


def rename_snake_case(spark: SparkSession, landing: str) -> DataFrame:
    """Each distinct record key with its snake_case name and whether that name collides."""
    n = _names(spark, landing).withColumn("snake", snake_case(F.col("name")))
    return n.withColumn("collides", F.count(F.lit(1)).over(Window.partitionBy("snake")) > 1)


def rename_camel_case(spark: SparkSession, landing: str) -> DataFrame:
    """Each distinct record key with its camelCase name and whether that name collides."""
    n = _names(spark, landing).withColumn("camel", camel_case(F.col("name")))
    return n.withColumn("collides", F.count(F.lit(1)).over(Window.partitionBy("camel")) > 1)


def sanitize_action_columns(spark: SparkSession, landing: str) -> DataFrame:
    """Every raw prefixed action type with its portable column name and collision count."""
    recs = object_records(spark, landing)
    entries = long_form_entries(recs, "v", [])
    per_name = entries.groupBy("raw_name", "column_name").agg(F.count(F.lit(1)).alias("entries"))
    return per_name.select(
        "raw_name", "column_name",
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("sources"), "entries")


def pivot_actions(spark: SparkSession, landing: str) -> DataFrame:
    """Long form of the action pivot without an allow-list: each record's value for each action column.

    Later entries beat earlier ones within a family and later families beat
    earlier ones; a winning entry without a value gives NULL.
    """
    recs = valid_records(spark, landing)
    entries = long_form_entries(recs, "v", ["page_id", "position"])
    win = entries.groupBy("page_id", "position", "column_name").agg(
        F.max_by(F.struct("value"), F.struct("family_no", "entry_no")).alias("w"))
    return win.select("page_id", "position", "column_name", F.col("w.value").alias("value"))


def audit_insight_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Per report: records, unparseable elements, incomplete keys and duplicate keys, before de-duplication."""
    ensure_session(spark)
    pages = src.insight_pages(spark, landing)
    recs = page_records(pages)
    parts = [field("v", k, "string") for k in INSIGHT_KEY]
    has_all = F.lit(True)
    for k in INSIGHT_KEY:
        has_all = has_all & present("v", k)
    tagged = recs.select(
        "report_name", F.col("v").isNull().alias("bad"), (F.col("v").isNotNull() & ~has_all).alias("null_key"),
        F.when(F.col("v").isNotNull() & has_all, F.to_json(F.array(*parts))).alias("key"))
    per_key = tagged.groupBy("report_name", "key").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bad").alias("bad"), F.count_if("null_key").alias("null_key"))
    agg = per_key.groupBy("report_name").agg(
        (F.sum("n") - F.sum("bad")).alias("records"), F.sum("bad").alias("unparseable"),
        F.sum("null_key").alias("null_key_records"),
        F.count("key").alias("distinct_keys"), F.count_if(F.col("key").isNotNull() & (F.col("n") > 1))
        .alias("duplicate_keys"))
    # A report whose pages are all empty has no records, but still a row.
    counts = [c for c in agg.columns if c != "report_name"]
    agg = pages.select("report_name").distinct().join(agg, "report_name", "left").fillna(0, counts)
    return agg.select(
        "report_name", F.col("records").cast("bigint"), F.col("unparseable").cast("bigint"),
        F.col("null_key_records").cast("bigint"), "distinct_keys", "duplicate_keys",
        (F.col("records") - F.col("null_key_records") - F.col("distinct_keys")).cast("bigint").alias("extra_records"))


def profile_record_keys(spark: SparkSession, landing: str) -> DataFrame:
    """Per extract and key: records populating it, and whether the key is new, kept or lost
    against the same account's previous extract."""
    keys = record_keys(spark, landing)
    cur = keys.groupBy("request_id", "key").agg(F.count_if("populated").alias("populated"))
    pages = src.insight_pages(spark, landing)
    order = pages.groupBy("request_id").agg(
        F.min_by("account_id", "fetched_at").alias("account_id"), F.min("fetched_at").alias("first_fetch"))
    w = Window.partitionBy("account_id").orderBy("first_fetch", "request_id")
    order = order.withColumn("prev_request", F.lag("request_id").over(w))
    links = order.select(F.col("prev_request").alias("p"), F.col("request_id").alias("next_request"))
    prev = cur.join(links, cur["request_id"] == links["p"]).select(
        F.col("next_request").alias("request_id"), "key", F.lit(True).alias("was"))
    now = cur.withColumn("is", F.lit(True))
    j = now.join(prev, ["request_id", "key"], "full_outer").join(order.select("request_id", "account_id"),
                                                                  "request_id", "left")
    status = F.when(F.col("was").isNull(), "new").when(F.col("is").isNull(), "lost").otherwise("kept")
    return j.select("request_id", "account_id", "key",
                    F.coalesce("populated", F.lit(0)).cast("bigint").alias("populated"), status.alias("status"))


def _keyed_records(spark: SparkSession, landing: str) -> DataFrame:
    recs = valid_records(spark, landing)
    return recs.select(
        clean_text(field("v", "account_id", "string")).alias("account_id"),
        clean_text(field("v", "ad_id", "string")).alias("ad_id"),
        clean_text(field("v", "date_start", "string")).try_cast("date").alias("date_start"),
        clean_text(field("v", "publisher_platform", "string")).alias("publisher_platform"),
        clean_text(field("v", "platform_position", "string")).alias("platform_position"),
        "fetched_at", "page_id", "position", "request_id", "v")


def insight_restatements(spark: SparkSession, landing: str) -> DataFrame:
    """Insight keys extracted by several requests, with the first and last spend and the revision."""
    recs = _keyed_records(spark, landing).withColumn(
        "spend", field("v", "spend", "string").try_cast(DECIMAL))
    order = F.struct("fetched_at", "page_id", "position")
    agg = recs.groupBy(*INSIGHT_KEY).agg(
        F.count_distinct("request_id").cast("int").alias("versions"),
        F.min_by(F.struct("spend"), order).alias("first"), F.max_by(F.struct("spend"), order).alias("last"))
    return agg.where(F.col("versions") >= 2).select(
        *INSIGHT_KEY, "versions", F.col("first.spend").alias("first_spend"), F.col("last.spend").alias("last_spend"),
        (F.col("last.spend") - F.col("first.spend")).cast(DECIMAL).alias("spend_change"))


def ad_name_drift(spark: SparkSession, landing: str) -> DataFrame:
    """Ads whose cleaned name changed across records, with the first and the latest name."""
    recs = _keyed_records(spark, landing).withColumn("ad_name", clean_text(field("v", "ad_name", "string")))
    order = F.struct("date_start", "fetched_at", "page_id", "position")
    agg = recs.groupBy("ad_id").agg(
        F.count_distinct("ad_name").cast("int").alias("names"),
        F.min_by(F.struct("ad_name"), order).alias("first"), F.max_by(F.struct("ad_name"), order).alias("last"))
    return agg.where(F.col("names") >= 2).select(
        "ad_id", "names", F.col("first.ad_name").alias("first_name"), F.col("last.ad_name").alias("last_name"))


# --- reference SQL (DuckDB) restating what the jobs above return -----------------------
DISTINCT_RECORD_KEYS_SQL = """
WITH recs AS (SELECT row_number() OVER () AS rid, record FROM (SELECT unnest(data) AS record FROM insight_pages)),
k AS (SELECT DISTINCT rid, key FROM (
        SELECT rid, unnest(json_keys(record)) AS key FROM recs
        WHERE (CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END))),
c AS (SELECT key, count(*) AS records FROM k GROUP BY key)
SELECT key, CAST(row_number() OVER (ORDER BY key) AS INTEGER) AS ordinal, records FROM c
"""

_RECORDS_CTE = """
pages AS (SELECT * FROM insight_pages),
recs AS (
  SELECT page_id, request_id, report_name, account_id AS page_account, fetched_at,
         unnest(data) AS record, generate_subscripts(data, 1) AS position FROM insight_pages),
objs AS (SELECT * FROM recs WHERE (CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END))"""

_PRESENT = "coalesce(json_type(record, '$.{k}'), 'NULL') <> 'NULL'"

AUDIT_INSIGHT_KEYS_SQL = f"""
WITH {_RECORDS_CTE},
t AS (SELECT report_name, NOT ((CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END)) AS bad,
             CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END) THEN
               {' AND '.join(_PRESENT.format(k=k) for k in INSIGHT_KEY)} END AS full_key,
             CASE WHEN (CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END) THEN
               json_array({', '.join(f"record ->> '$.{k}'" for k in INSIGHT_KEY)}) END AS key
      FROM recs),
k AS (SELECT report_name, key, count(*) AS n FROM t WHERE full_key GROUP BY ALL)
SELECT p.report_name, coalesce(r.records, 0) AS records, coalesce(r.unparseable, 0) AS unparseable,
       coalesce(r.null_key_records, 0) AS null_key_records,
       coalesce(k2.distinct_keys, 0) AS distinct_keys, coalesce(k2.duplicate_keys, 0) AS duplicate_keys,
       coalesce(r.records - r.null_key_records, 0) - coalesce(k2.distinct_keys, 0) AS extra_records
FROM (SELECT DISTINCT report_name FROM insight_pages) p
LEFT JOIN (SELECT report_name, count(*) FILTER (WHERE NOT bad) AS records, count(*) FILTER (WHERE bad) AS unparseable,
             count(*) FILTER (WHERE NOT bad AND NOT full_key) AS null_key_records FROM t GROUP BY ALL) r USING (report_name)
LEFT JOIN (SELECT report_name, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys
           FROM k GROUP BY ALL) k2 USING (report_name)
"""

_KEYS_CTE = f"""{_RECORDS_CTE},
names AS (SELECT DISTINCT unnest(json_keys(record)) AS name FROM objs)"""

# Names made ready for splitting: trimmed, space, hyphen and dot as '_', and an
# '_' before every ASCII capital but a leading one.
_SPLIT_READY = ("regexp_replace(regexp_replace(translate(" + duck_trim("name") + ", ' -.', '___'), "
                "'([A-Z])', '_\\1', 'g'), '^_([A-Z])', '\\1')")
_SNAKE = f"lower({_SPLIT_READY})"
_CAMEL_PARTS = f"list_filter(string_split({_SPLIT_READY}, '_'), lambda p: p <> '')"

RENAME_SNAKE_CASE_SQL = f"""
WITH {_KEYS_CTE},
s AS (SELECT name, {_SNAKE} AS snake FROM names)
SELECT name, snake, count(*) OVER (PARTITION BY snake) > 1 AS collides FROM s
"""

_FAMILIES = [("actions", ""), ("action_values", "value_"), ("conversions", "conversion_"),
             ("conversion_values", "conversion_value_"), ("converted_product_quantity", "converted_product_quantity_"),
             ("converted_product_value", "converted_product_value_"), ("purchase_roas", "roas_"),
             ("website_purchase_roas", "website_roas_"), ("cost_per_action_type", "cost_per_")]

_ENTRIES = " UNION ALL ".join(
    f"SELECT page_id, position, {i} AS family_no, e.pos AS entry_no, '{prefix}' || (e.x ->> '$.action_type') AS raw_name, "
    f"e.x ->> '$.value' AS value FROM src, unnest(CASE WHEN json_type(record, '$.{fam}') = 'ARRAY' "
    f"THEN CAST(json_extract(record, '$.{fam}') AS JSON[]) END) WITH ORDINALITY AS e(x, pos) "
    f"WHERE json_type(e.x) = 'OBJECT' AND json_type(e.x, '$.action_type') = 'VARCHAR'"
    for i, (fam, prefix) in enumerate(_FAMILIES))

_PORTABLE = ("CASE WHEN regexp_matches(regexp_replace(raw_name, '[^0-9A-Za-z_]', '_', 'g'), '^[0-9]') "
             "THEN '_' || regexp_replace(raw_name, '[^0-9A-Za-z_]', '_', 'g') "
             "ELSE regexp_replace(raw_name, '[^0-9A-Za-z_]', '_', 'g') END")

RENAME_CAMEL_CASE_SQL = f"""
WITH {_KEYS_CTE},
p AS (SELECT name, {_CAMEL_PARTS} AS parts FROM names),
c AS (SELECT name, CASE WHEN len(parts) = 0 THEN '' ELSE lower(parts[1]) || array_to_string(
        list_transform(parts[2:], lambda q: upper(q[1]) || lower(q[2:])), '') END AS camel FROM p)
SELECT name, camel, count(*) OVER (PARTITION BY camel) > 1 AS collides FROM c
"""

SANITIZE_ACTION_COLUMNS_SQL = f"""
WITH {_RECORDS_CTE},
src AS (SELECT * FROM objs),
e AS ({_ENTRIES}),
n AS (SELECT raw_name, {_PORTABLE} AS column_name, count(*) AS entries FROM e GROUP BY ALL)
SELECT raw_name, column_name, CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS sources, entries FROM n
"""

PIVOT_ACTIONS_SQL = f"""
WITH {_RECORDS_CTE},
src AS (SELECT * FROM objs WHERE {' AND '.join(_PRESENT.format(k=k) for k in ('ad_id', 'date_start', 'publisher_platform', 'platform_position'))}),
e AS ({_ENTRIES})
SELECT page_id, CAST(position AS INTEGER) AS position, {_PORTABLE} AS column_name,
       arg_max_null(value, (family_no, entry_no)) AS value
FROM e GROUP BY ALL
"""

_VALID = " AND ".join(_PRESENT.format(k=k) for k in ("ad_id", "date_start", "publisher_platform", "platform_position"))


def _clean_field(k: str) -> str:
    return duck_clean(f"(record ->> '$.{k}')")


_KEYED_CTE = f"""{_RECORDS_CTE},
keyed AS (SELECT {_clean_field('account_id')} AS account_id, {_clean_field('ad_id')} AS ad_id,
                 TRY_CAST({_clean_field('date_start')} AS DATE) AS date_start,
                 {_clean_field('publisher_platform')} AS publisher_platform,
                 {_clean_field('platform_position')} AS platform_position, {_clean_field('ad_name')} AS ad_name,
                 TRY_CAST(record ->> '$.spend' AS DECIMAL(18,6)) AS spend, fetched_at, page_id, position, request_id
          FROM objs WHERE {_VALID})"""

INSIGHT_RESTATEMENTS_SQL = f"""
WITH {_KEYED_CTE}
SELECT account_id, ad_id, date_start, publisher_platform, platform_position,
       CAST(count(DISTINCT request_id) AS INTEGER) AS versions,
       arg_min_null(spend, (fetched_at, page_id, position)) AS first_spend,
       arg_max_null(spend, (fetched_at, page_id, position)) AS last_spend,
       CAST(arg_max_null(spend, (fetched_at, page_id, position)) - arg_min_null(spend, (fetched_at, page_id, position))
            AS DECIMAL(18,6)) AS spend_change
FROM keyed GROUP BY ALL HAVING count(DISTINCT request_id) >= 2
"""

AD_NAME_DRIFT_SQL = f"""
WITH {_KEYED_CTE}
SELECT ad_id, CAST(count(DISTINCT ad_name) AS INTEGER) AS names,
       arg_min_null(ad_name, (date_start, fetched_at, page_id, position)) AS first_name,
       arg_max_null(ad_name, (date_start, fetched_at, page_id, position)) AS last_name
FROM keyed GROUP BY ad_id HAVING count(DISTINCT ad_name) >= 2
"""

PROFILE_RECORD_KEYS_SQL = f"""
WITH {_RECORDS_CTE},
k AS (SELECT request_id, key, count(*) FILTER (WHERE populated) AS populated FROM (
        SELECT request_id, k.key AS key, json_type(record, '$."' || k.key || '"') <> 'NULL' AS populated
        FROM objs, unnest(json_keys(record)) AS k(key)) GROUP BY ALL),
ord AS (SELECT request_id, arg_min(account_id, fetched_at) AS account_id, min(fetched_at) AS first_fetch
        FROM insight_pages GROUP BY request_id),
lnk AS (SELECT request_id, account_id,
               lag(request_id) OVER (PARTITION BY account_id ORDER BY first_fetch, request_id) AS prev FROM ord),
prev AS (SELECT l.request_id, k.key FROM lnk l JOIN k ON k.request_id = l.prev)
SELECT coalesce(k.request_id, prev.request_id) AS request_id, lnk.account_id, coalesce(k.key, prev.key) AS key,
       coalesce(k.populated, 0) AS populated,
       CASE WHEN prev.key IS NULL THEN 'new' WHEN k.key IS NULL THEN 'lost' ELSE 'kept' END AS status
FROM k FULL OUTER JOIN prev ON k.request_id = prev.request_id AND k.key = prev.key
LEFT JOIN lnk ON lnk.request_id = coalesce(k.request_id, prev.request_id)
"""

INGEST_INSIGHT_PAGES_SQL = f"""
WITH {_RECORDS_CTE},
o AS (SELECT *, CASE WHEN json_valid(record) THEN json_type(record) = 'OBJECT' ELSE false END AS ok FROM recs),
r AS (SELECT *, CASE WHEN NOT ok THEN 'unparseable'
                     WHEN NOT ({_VALID.replace("record,", "CASE WHEN ok THEN record END,")}) THEN 'missing_key' END AS reason
      FROM o)
SELECT page_id, CAST(position AS INTEGER) AS position, request_id, page_account AS account_id, fetched_at, record,
       reason IS NULL AS valid, reason AS reject_reason FROM r
"""

AD_DIMENSIONS_SQL = f"""
WITH {_RECORDS_CTE},
v AS (SELECT {', '.join(f"{_clean_field(c)} AS {c}" for c in ('ad_id', 'adset_id', 'campaign_id', 'account_id', 'ad_name', 'adset_name', 'campaign_name', 'account_name', 'buying_type', 'attribution_setting', 'objective', 'optimization_goal'))},
             TRY_CAST({_clean_field('date_start')} AS DATE) AS day, fetched_at, page_id, position
      FROM objs WHERE {_VALID} AND report_name IN ('ad_insights_report', 'ad_performance_report')),
n AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY ad_id
                       ORDER BY day DESC NULLS LAST, fetched_at DESC, page_id DESC, position DESC) = 1),
s AS (SELECT account_id, min(day) AS date_start, max(day) AS date_stop FROM v GROUP BY account_id)
SELECT n.ad_id, adset_id, campaign_id, n.account_id, ad_name, adset_name, campaign_name, account_name, buying_type,
       attribution_setting, objective, optimization_goal, s.date_start, s.date_stop
FROM n LEFT JOIN s ON n.account_id IS NOT DISTINCT FROM s.account_id
"""
