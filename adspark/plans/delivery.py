"""Roll-ups of the raw delivery event log.

The log repeats about 1% of events (identical copies of a delivery_id) and
delivers some of them days late. ``events`` collapses the copies with an
aggregation on delivery_id (combined map-side); days and hours are UTC.

Reach is a distinct count of people and is never summed across rows. The
person id is heavily skewed, so distinct counts go through a first
aggregation on (group, person) that Spark combines map-side before the
shuffle, instead of collecting people per group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import DECIMAL, micros_to_units, ratio
from ..session import warehouse_for, write_table
from ..sources import landing as src
from ..sources.pages import ensure_session
from . import reports
from .reference_sql import EVENTS_CTE, INSIGHT_FACTS_CTE


def events(spark: SparkSession, landing: str, columns: list[str] | None = None, where=None) -> DataFrame:
    """Delivery events with repeated delivery_id collapsed.

    Copies of a delivery_id are identical, so a row filter (``where``) gives
    the same result before or after collapsing them; applying it first lets
    the scan skip data and keeps the de-duplication shuffle small.
    """
    ensure_session(spark)
    df = src.ad_delivery(spark, landing)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*dict.fromkeys(["delivery_id", *columns]))
    return df.dropDuplicates(["delivery_id"])


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", F.to_date("event_time"))


PLACEMENT_KEY = ["ad_id", "day", "publisher_platform", "platform_position"]


def delivery_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Daily ad-level delivery per placement: spend, impressions, clicks, reach, frequency."""
    ev = _with_day(events(spark, landing, [
        "event_time", "account_id", "campaign_id", "adset_id", "ad_id", "publisher_platform",
        "platform_position", "person_id", "event_type", "spend_micros"]))
    keys = ["account_id", "campaign_id", "adset_id", *PLACEMENT_KEY]
    per_person = ev.groupBy(*keys, "person_id").agg(
        F.sum("spend_micros").alias("spend_micros"),
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
    )
    agg = per_person.groupBy(*keys).agg(
        F.sum("spend_micros").alias("spend_micros"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.count_if(F.col("person_id").isNotNull() & (F.col("impressions") > 0)).alias("reach"),
    )
    return agg.select(
        *keys, micros_to_units(F.col("spend_micros")).alias("spend"), "impressions", "clicks", "reach",
        F.when(F.col("reach") != 0, (F.col("impressions").cast("decimal(38,6)") / F.col("reach"))).cast(DECIMAL)
        .alias("frequency"),
    )


def aggregate_delivery(spark: SparkSession, landing: str) -> DataFrame:
    """Build ``delivery_daily`` and write it as a table partitioned by day."""
    path = f"{warehouse_for(spark, landing)}/delivery_daily"
    return write_table(delivery_daily(spark, landing), path, partition_by=["day"])


def aggregate_delivery_actions(spark: SparkSession, landing: str) -> DataFrame:
    """Daily action counts and values per ad, placement, action type and video type."""
    ev = _with_day(events(spark, landing, [
        "event_time", "ad_id", "publisher_platform", "platform_position", "event_type", "action_type",
        "action_video_type", "value_micros"], where=F.col("event_type").isin("click", "action")))
    agg = ev.groupBy(*PLACEMENT_KEY, "action_type", "action_video_type").agg(
        F.count(F.lit(1)).alias("actions"), F.sum("value_micros").alias("value_micros"))
    return agg.select(*PLACEMENT_KEY, "action_type", "action_video_type", "actions",
                      micros_to_units(F.col("value_micros")).alias("value"))


def impressions_with_person(spark: SparkSession, landing: str, extra: list[str]) -> DataFrame:
    seen = (F.col("event_type") == "impression") & F.col("person_id").isNotNull()
    return _with_day(events(spark, landing, ["event_time", "event_type", "person_id", *extra], where=seen))


def approx_campaign_reach(spark: SparkSession, landing: str, rsd: float = 0.01) -> DataFrame:
    """Approximate people reached per campaign and day, with exact impressions.

    Reach comes from HyperLogLog sketches with a standard error of at most
    ``rsd``. A sketch starts small and grows with the people it has seen, so
    the many campaign days with few people need little memory.
    """
    precision = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    ev = impressions_with_person(spark, landing, ["campaign_id"])
    return ev.groupBy("campaign_id", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("person_id", precision)).cast("double").alias("reach"),
        F.count(F.lit(1)).alias("impressions"))


def approx_spend_percentiles(spark: SparkSession, landing: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of per-impression cost (spend_micros) per account."""
    ev = events(spark, landing, ["account_id", "event_type", "spend_micros"],
                where=F.col("event_type") == "impression")
    agg = ev.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("spend_micros", [0.5, 0.9, 0.99], accuracy).alias("p"))
    return agg.select("account_id", "n", *[F.col("p")[i].cast("bigint").alias(n)
                                           for i, n in enumerate(("p50", "p90", "p99"))])


def campaign_reach(spark: SparkSession, landing: str) -> DataFrame:
    """Exact people reached per campaign, over the whole period ('all') and per month ('YYYY-MM')."""
    ev = impressions_with_person(spark, landing, ["campaign_id"])
    monthly_person = ev.groupBy("campaign_id", F.date_format("day", "yyyy-MM").alias("period"), "person_id").agg(
        F.count(F.lit(1)).alias("n"))
    monthly = monthly_person.groupBy("campaign_id", "period").agg(
        F.count(F.lit(1)).alias("reach"), F.sum("n").alias("impressions"))
    total_person = monthly_person.groupBy("campaign_id", "person_id").agg(F.sum("n").alias("n"))
    total = total_person.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("reach"), F.sum("n").alias("impressions")).withColumn("period", F.lit("all"))
    both = monthly.unionByName(total)
    return both.select("campaign_id", "period", "reach", "impressions",
                       ratio(F.col("impressions"), F.col("reach")).alias("frequency"))


def frequency_distribution(spark: SparkSession, landing: str, cap: int = 10) -> DataFrame:
    """People per campaign by how often they saw it: 1, 2, ... and ``cap`` or more."""
    ev = impressions_with_person(spark, landing, ["campaign_id"])
    per_person = ev.groupBy("campaign_id", "person_id").agg(F.count(F.lit(1)).alias("n"))
    return per_person.groupBy("campaign_id", F.least(F.col("n"), F.lit(cap)).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("people"))


def top_persons_by_impressions(spark: SparkSession, landing: str, k: int = 20) -> DataFrame:
    """Per campaign, the ``k`` people who saw it most often (ties to the smaller person_id)."""
    ev = impressions_with_person(spark, landing, ["campaign_id"])
    per_person = ev.groupBy("campaign_id", "person_id").agg(F.count(F.lit(1)).alias("impressions"))
    w = Window.partitionBy("campaign_id").orderBy(F.desc("impressions"), F.asc("person_id"))
    ranked = per_person.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("campaign_id", F.col("rank").cast("int"), "person_id", "impressions")


def campaign_audience_overlap(spark: SparkSession, landing: str) -> DataFrame:
    """People reached by both campaigns of each same-account pair, with the Jaccard index.

    People are first reduced to their set of campaigns; people with the same
    set are counted together, and only the distinct sets are expanded into
    campaign pairs, weighted by their people. A set holds at most the
    account's campaigns, so no step grows with a person's impressions.
    """
    ev = impressions_with_person(spark, landing, ["account_id", "campaign_id"])
    reach_pairs = ev.select("account_id", "campaign_id", "person_id").distinct()
    reach = reach_pairs.groupBy("account_id", "campaign_id").agg(F.count(F.lit(1)).alias("reach"))
    sets = reach_pairs.groupBy("account_id", "person_id").agg(
        F.array_sort(F.collect_list("campaign_id")).alias("campaigns")).where(F.size("campaigns") >= 2)
    weighted = sets.groupBy("account_id", "campaigns").agg(F.count(F.lit(1)).alias("people"))
    idx = weighted.select("account_id", "campaigns", "people", F.posexplode("campaigns").alias("i", "campaign_a"))
    pairs = idx.select(
        "account_id", "people", "campaign_a",
        F.explode(F.slice("campaigns", F.col("i") + 2, F.size("campaigns"))).alias("campaign_b"))
    shared = pairs.groupBy("account_id", "campaign_a", "campaign_b").agg(F.sum("people").alias("shared"))
    ra = reach.select("account_id", F.col("campaign_id").alias("campaign_a"), F.col("reach").alias("reach_a"))
    rb = reach.select("account_id", F.col("campaign_id").alias("campaign_b"), F.col("reach").alias("reach_b"))
    j = shared.join(ra, ["account_id", "campaign_a"]).join(rb, ["account_id", "campaign_b"])
    return j.select("account_id", "campaign_a", "campaign_b", "shared",
                    ratio(F.col("shared"), F.col("reach_a") + F.col("reach_b") - F.col("shared")).alias("jaccard"))


def last_touch_attribution(spark: SparkSession, landing: str, lookback_hours: int = 168) -> DataFrame:
    """Credit each purchase to the ad of the same person's latest click in the lookback before it.

    An as-of join done as a sort, not as pairs: purchases and clicks of a
    person are put in one ordered stream and each purchase takes the last
    click before it. To split a very active person, time is cut into buckets
    one lookback wide; each click is also copied into the next bucket, so
    every purchase finds all clicks that can qualify inside its own bucket.
    """
    relevant = F.col("person_id").isNotNull() & (
        (F.col("event_type") == "click")
        | ((F.col("event_type") == "action") & (F.col("action_type") == "omni_purchase")))
    ev = events(spark, landing, ["event_time", "event_type", "action_type", "person_id", "ad_id", "value_micros"],
                where=relevant)
    width = lookback_hours * 3600
    bucket = F.floor(F.unix_seconds("event_time") / width).cast("bigint")
    purchases = ev.where((F.col("event_type") == "action") & (F.col("action_type") == "omni_purchase")).select(
        "person_id", bucket.alias("bucket"), "event_time", F.lit(1).alias("kind"), "delivery_id",
        F.lit(None).cast("struct<t: timestamp, id: bigint, ad: string>").alias("click"), "value_micros")
    clicks = ev.where(F.col("event_type") == "click").select(
        "person_id", F.explode(F.array(bucket, bucket + 1)).alias("bucket"), "event_time",
        F.lit(0).alias("kind"), "delivery_id",
        F.struct(F.col("event_time").alias("t"), F.col("delivery_id").alias("id"), F.col("ad_id").alias("ad"))
        .alias("click"), F.lit(None).cast("bigint").alias("value_micros"))
    stream = purchases.unionByName(clicks)
    # Clicks sort before purchases at the same instant (a click "not after" the purchase counts),
    # and among clicks at one instant the larger delivery_id comes last and wins.
    w = Window.partitionBy("person_id", "bucket").orderBy("event_time", "kind", "delivery_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tagged = stream.withColumn("last_click", F.last("click", ignorenulls=True).over(w)).where(F.col("kind") == 1)
    ok = F.col("last_click").isNotNull() & (
        F.unix_micros("event_time") - F.unix_micros(F.col("last_click.t")) <= width * 1_000_000)
    return tagged.select(
        "delivery_id", "person_id", F.col("event_time").alias("purchase_time"),
        micros_to_units(F.col("value_micros")).alias("value"),
        F.when(ok, F.col("last_click.id")).alias("click_delivery_id"),
        F.when(ok, F.col("last_click.ad")).alias("click_ad_id"),
    )


def action_funnel(spark: SparkSession, landing: str) -> DataFrame:
    """Per campaign: clicks, landing views, carts, checkouts and purchases with step rates."""
    ev = events(spark, landing, ["campaign_id", "action_type"])
    steps = [("link_clicks", "link_click"), ("landing_views", "landing_page_view"),
             ("add_to_carts", "omni_add_to_cart"), ("checkouts", "omni_initiated_checkout"),
             ("purchases", "omni_purchase")]
    agg = ev.groupBy("campaign_id").agg(*[F.count_if(F.col("action_type") == t).alias(n) for n, t in steps])
    rates = [("landing_rate", "landing_views", "link_clicks"), ("cart_rate", "add_to_carts", "landing_views"),
             ("checkout_rate", "checkouts", "add_to_carts"), ("purchase_rate", "purchases", "checkouts")]
    return agg.select("*", *[ratio(F.col(a), F.col(b)).alias(n) for n, a, b in rates])


def late_events_report(spark: SparkSession, landing: str, late_seconds: int = 86400) -> DataFrame:
    """Per UTC ingest day: events, how many arrived late, the worst lag and the late spend."""
    ev = events(spark, landing, ["event_time", "ingested_at", "spend_micros"])
    # Exact lag in microseconds; reported in whole seconds (rounded down).
    lag = F.unix_micros("ingested_at") - F.unix_micros("event_time")
    ev = ev.select(F.to_date("ingested_at").alias("ingest_day"), lag.alias("lag"), "spend_micros")
    late = F.col("lag") > late_seconds * 1_000_000
    agg = ev.groupBy("ingest_day").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late"),
        F.floor(F.max("lag") / 1_000_000).cast("bigint").alias("max_lag_seconds"),
        F.sum(F.when(late, F.col("spend_micros"))).alias("late_micros"))
    return agg.select("ingest_day", "events", "late", "max_lag_seconds",
                      micros_to_units(F.col("late_micros")).alias("late_spend"))


def reconcile_insights_delivery(spark: SparkSession, landing: str) -> DataFrame:
    """Reported daily insights against totals rebuilt from the event log, per ad, day and placement."""
    rep = reports.ad_insights(spark, landing, columns=("spend", "impressions", "clicks")).groupBy(
        "ad_id", F.col("date_start").alias("date"), "publisher_platform", "platform_position").agg(
        F.sum("spend").cast(DECIMAL).alias("r_spend"), F.sum("impressions").alias("r_impr"),
        F.sum("clicks").alias("r_clicks"), F.lit(True).alias("r"))
    # The rebuilt totals are delivery_daily's sums per ad, day and placement. They
    # need no reach, so they are one aggregation of the events (combined
    # map-side), without delivery_daily's per-person step.
    ev = _with_day(events(spark, landing, [
        "event_time", "ad_id", "publisher_platform", "platform_position", "event_type", "spend_micros"]))
    reb = ev.groupBy("ad_id", F.col("day").alias("date"), "publisher_platform", "platform_position").agg(
        micros_to_units(F.sum("spend_micros")).alias("d_spend"),
        F.count_if(F.col("event_type") == "impression").alias("d_impr"),
        F.count_if(F.col("event_type") == "click").alias("d_clicks"), F.lit(True).alias("d"))
    j = rep.join(reb, ["ad_id", "date", "publisher_platform", "platform_position"], "full_outer")
    side = F.when(F.col("r") & F.col("d"), "both").when(F.col("r"), "reported_only").otherwise("delivery_only")
    return j.select(
        "ad_id", "date", "publisher_platform", "platform_position", side.alias("side"),
        (F.col("r_spend") - F.col("d_spend")).cast(DECIMAL).alias("spend_diff"),
        (F.col("r_impr") - F.col("d_impr")).alias("impressions_diff"),
        (F.col("r_clicks") - F.col("d_clicks")).alias("clicks_diff"),
    )


# --- reference SQL (DuckDB) restating what the jobs above return -----------------------

DELIVERY_DAILY_SQL = f"""
WITH {EVENTS_CTE},
per_person AS (
  SELECT account_id, campaign_id, adset_id, ad_id, day, publisher_platform, platform_position, person_id,
         sum(spend_micros) AS spend_micros, count(*) FILTER (WHERE event_type = 'impression') AS impressions,
         count(*) FILTER (WHERE event_type = 'click') AS clicks
  FROM ev GROUP BY ALL
)
SELECT account_id, campaign_id, adset_id, ad_id, day, publisher_platform, platform_position,
       CAST(sum(spend_micros) / 1e6 AS DECIMAL(18,6)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(clicks) AS BIGINT) AS clicks,
       count(*) FILTER (WHERE person_id IS NOT NULL AND impressions > 0) AS reach,
       CAST(CASE WHEN count(*) FILTER (WHERE person_id IS NOT NULL AND impressions > 0) > 0
            THEN sum(impressions) / count(*) FILTER (WHERE person_id IS NOT NULL AND impressions > 0) END
            AS DECIMAL(18,6)) AS frequency
FROM per_person GROUP BY ALL
"""

DELIVERY_ACTIONS_SQL = f"""
WITH {EVENTS_CTE}
SELECT ad_id, day, publisher_platform, platform_position, action_type, action_video_type,
       count(*) AS actions, CAST(sum(value_micros) / 1e6 AS DECIMAL(18,6)) AS value
FROM ev WHERE event_type IN ('click', 'action') GROUP BY ALL
"""

CAMPAIGN_REACH_SQL = f"""
WITH {EVENTS_CTE},
imp AS (SELECT campaign_id, strftime(day, '%Y-%m') AS month, person_id FROM ev
        WHERE event_type = 'impression' AND person_id IS NOT NULL)
SELECT campaign_id, month AS period, count(DISTINCT person_id) AS reach, count(*) AS impressions,
       count(*) / count(DISTINCT person_id) AS frequency FROM imp GROUP BY ALL
UNION ALL
SELECT campaign_id, 'all', count(DISTINCT person_id), count(*), count(*) / count(DISTINCT person_id)
FROM imp GROUP BY campaign_id
"""

FREQUENCY_DISTRIBUTION_SQL = f"""
WITH {EVENTS_CTE},
n AS (SELECT campaign_id, person_id, count(*) AS n FROM ev
      WHERE event_type = 'impression' AND person_id IS NOT NULL GROUP BY ALL)
SELECT campaign_id, CAST(least(n, 10) AS INTEGER) AS bucket, count(*) AS people FROM n GROUP BY ALL
"""

TOP_PERSONS_SQL = f"""
WITH {EVENTS_CTE},
n AS (SELECT campaign_id, person_id, count(*) AS impressions FROM ev
      WHERE event_type = 'impression' AND person_id IS NOT NULL GROUP BY ALL)
SELECT campaign_id, CAST(rank AS INTEGER) AS rank, person_id, impressions FROM (
  SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY impressions DESC, person_id) AS rank FROM n)
WHERE rank <= 20
"""

ACTION_FUNNEL_SQL = f"""
WITH {EVENTS_CTE},
f AS (SELECT campaign_id,
        count(*) FILTER (WHERE action_type = 'link_click') AS link_clicks,
        count(*) FILTER (WHERE action_type = 'landing_page_view') AS landing_views,
        count(*) FILTER (WHERE action_type = 'omni_add_to_cart') AS add_to_carts,
        count(*) FILTER (WHERE action_type = 'omni_initiated_checkout') AS checkouts,
        count(*) FILTER (WHERE action_type = 'omni_purchase') AS purchases
      FROM ev GROUP BY campaign_id)
SELECT *, CASE WHEN link_clicks > 0 THEN landing_views / link_clicks END AS landing_rate,
       CASE WHEN landing_views > 0 THEN add_to_carts / landing_views END AS cart_rate,
       CASE WHEN add_to_carts > 0 THEN checkouts / add_to_carts END AS checkout_rate,
       CASE WHEN checkouts > 0 THEN purchases / checkouts END AS purchase_rate
FROM f
"""

LATE_EVENTS_SQL = f"""
WITH {EVENTS_CTE},
l AS (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day,
             epoch(ingested_at) - epoch(event_time) AS lag, spend_micros FROM ev)
SELECT ingest_day, count(*) AS events, count(*) FILTER (WHERE lag > 86400) AS late,
       CAST(floor(max(lag)) AS BIGINT) AS max_lag_seconds,
       CAST(sum(spend_micros) FILTER (WHERE lag > 86400) / 1e6 AS DECIMAL(18,6)) AS late_spend
FROM l GROUP BY ingest_day
"""

LAST_TOUCH_SQL = f"""
WITH {EVENTS_CTE},
p AS (SELECT delivery_id, person_id, event_time, value_micros FROM ev
      WHERE event_type = 'action' AND action_type = 'omni_purchase' AND person_id IS NOT NULL),
c AS (SELECT delivery_id, person_id, event_time, ad_id FROM ev WHERE event_type = 'click' AND person_id IS NOT NULL),
m AS (SELECT p.delivery_id, arg_max(c.delivery_id, (c.event_time, c.delivery_id)) AS click_delivery_id,
             arg_max(c.ad_id, (c.event_time, c.delivery_id)) AS click_ad_id
      FROM p JOIN c ON c.person_id = p.person_id AND c.event_time <= p.event_time
                   AND epoch_us(p.event_time) - epoch_us(c.event_time) <= 168 * 3600000000
      GROUP BY p.delivery_id)
SELECT p.delivery_id, p.person_id, p.event_time AS purchase_time,
       CAST(p.value_micros / 1e6 AS DECIMAL(18,6)) AS value, m.click_delivery_id, m.click_ad_id
FROM p LEFT JOIN m USING (delivery_id)
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH {EVENTS_CTE},
r AS (SELECT DISTINCT account_id, campaign_id, person_id FROM ev
      WHERE event_type = 'impression' AND person_id IS NOT NULL),
reach AS (SELECT account_id, campaign_id, count(*) AS reach FROM r GROUP BY ALL),
s AS (SELECT a.account_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared
      FROM r a JOIN r b ON a.account_id = b.account_id AND a.person_id = b.person_id
                        AND a.campaign_id < b.campaign_id
      GROUP BY ALL)
SELECT s.account_id, campaign_a, campaign_b, shared, shared / (ra.reach + rb.reach - shared) AS jaccard
FROM s JOIN reach ra ON ra.account_id = s.account_id AND ra.campaign_id = campaign_a
       JOIN reach rb ON rb.account_id = s.account_id AND rb.campaign_id = campaign_b
"""

RECONCILE_INSIGHTS_DELIVERY_SQL = f"""
WITH {INSIGHT_FACTS_CTE}, {EVENTS_CTE},
rep AS (SELECT ad_id, date_start AS date, publisher_platform, platform_position, sum(spend) AS spend,
               sum(impressions) AS impressions, sum(clicks) AS clicks FROM facts GROUP BY ALL),
reb AS (SELECT ad_id, day AS date, publisher_platform, platform_position,
               CAST(sum(spend_micros) AS DECIMAL(38,0)) / 1000000 AS spend,
               count(*) FILTER (WHERE event_type = 'impression') AS impressions,
               count(*) FILTER (WHERE event_type = 'click') AS clicks FROM ev GROUP BY ALL),
j AS (SELECT rep.ad_id AS r_ad, rep.date AS r_date, rep.publisher_platform AS r_pp, rep.platform_position AS r_pos,
             reb.ad_id AS d_ad, reb.date AS d_date, reb.publisher_platform AS d_pp, reb.platform_position AS d_pos,
             rep.spend - reb.spend AS spend_diff, rep.impressions - reb.impressions AS impressions_diff,
             rep.clicks - reb.clicks AS clicks_diff, rep.present IS NOT NULL AS r,
             reb.present IS NOT NULL AS d
      FROM (SELECT *, true AS present FROM rep) rep FULL OUTER JOIN (SELECT *, true AS present FROM reb) reb
        ON rep.ad_id = reb.ad_id AND rep.date = reb.date AND rep.publisher_platform = reb.publisher_platform
       AND rep.platform_position = reb.platform_position)
SELECT coalesce(r_ad, d_ad) AS ad_id, coalesce(r_date, d_date) AS date, coalesce(r_pp, d_pp) AS publisher_platform,
       coalesce(r_pos, d_pos) AS platform_position,
       CASE WHEN r AND d THEN 'both' WHEN r THEN 'reported_only' ELSE 'delivery_only' END AS side,
       CAST(spend_diff AS DECIMAL(18,6)) AS spend_diff, impressions_diff, clicks_diff
FROM j
"""
