"""Roll-ups of the insights fact table: KPIs by day, week and month, mixes,
rankings, trailing windows and anomaly flags.

All of them start from ``reports.ad_insights`` (one row per ad, day and
placement) and aggregate with partial (map-side) aggregation, so a hot
account or ad is combined before the shuffle. Windows only run over
already-aggregated rows (an account's days, an ad's days).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import DECIMAL, dsum, month_start, ratio, week_start
from ..operators.ranking import global_row_number
from ..specs import DEFAULT_ACTION_TYPES
from . import reports
from .reference_sql import ALLOWED_ACTION_TYPES, INSIGHT_FACTS_CTE, duck_clean


def account_daily_kpis(spark: SparkSession, landing: str) -> DataFrame:
    """Daily account spend, delivery, purchases and derived CTR, CPC, CPM and ROAS."""
    f = reports.ad_insights(spark, landing, columns=("spend", "impressions", "clicks", "omni_purchase", "value_omni_purchase"))
    agg = f.groupBy("account_id", "date_start").agg(
        dsum("spend").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        dsum("omni_purchase").alias("purchases"), dsum("value_omni_purchase").alias("revenue"),
    )
    return agg.select(
        "*",
        ratio(F.col("clicks"), F.col("impressions")).alias("ctr"),
        ratio(F.col("spend"), F.col("clicks")).alias("cpc"),
        ratio(F.col("spend") * 1000, F.col("impressions")).alias("cpm"),
        ratio(F.col("revenue"), F.col("spend")).alias("roas"),
    )


def weekly_account_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Sunday-to-Saturday account roll-up with the days that had rows."""
    f = reports.ad_insights(spark, landing, columns=("spend", "impressions", "clicks", "omni_purchase", "value_omni_purchase")).withColumn(
        "week_start", week_start(F.col("date_start")))
    agg = f.groupBy("account_id", "week_start").agg(
        F.count_distinct("date_start").cast("int").alias("days"),
        dsum("spend").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        dsum("omni_purchase").alias("purchases"), dsum("value_omni_purchase").alias("revenue"),
    )
    return agg.withColumn("roas", ratio(F.col("revenue"), F.col("spend")))


def monthly_campaign_performance(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly campaign roll-up with its most frequent objective and placement count."""
    cols = ("campaign_id", "objective", "spend", "impressions", "clicks", "link_click", "omni_purchase")
    f = reports.ad_insights(spark, landing, columns=cols).withColumn("month", month_start(F.col("date_start")))
    return f.groupBy("campaign_id", "month").agg(
        # mode(deterministic) breaks ties toward the smallest value, i.e. code-point order.
        F.mode("objective", True).alias("objective"),
        F.count_distinct("ad_id").cast("int").alias("ads"),
        F.count_distinct("publisher_platform", "platform_position").cast("int").alias("placements"),
        dsum("spend").alias("spend"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        dsum("link_click").alias("link_clicks"), dsum("omni_purchase").alias("purchases"),
    )


def placement_mix(spark: SparkSession, landing: str) -> DataFrame:
    """Each placement's share of its account's monthly spend and impressions."""
    f = reports.ad_insights(spark, landing, columns=("spend", "impressions")).withColumn(
        "month", month_start(F.col("date_start")))
    agg = f.groupBy("account_id", "month", "publisher_platform", "platform_position").agg(
        dsum("spend").alias("spend"), F.sum("impressions").alias("impressions"),
    )
    w = Window.partitionBy("account_id", "month")
    return agg.select(
        "*",
        ratio(F.col("spend"), F.sum("spend").over(w)).alias("spend_share"),
        ratio(F.col("impressions"), F.sum("impressions").over(w)).alias("impression_share"),
    )


def derive_roas(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly campaign ROAS recomputed from summed revenue and spend, beside the reported count."""
    cols = ("campaign_id", "spend", "value_omni_purchase", "roas_omni_purchase")
    f = reports.ad_insights(spark, landing, columns=cols).withColumn("month", month_start(F.col("date_start")))
    agg = f.groupBy("campaign_id", "month").agg(
        dsum("spend").alias("spend"), dsum("value_omni_purchase").alias("revenue"),
        F.count("roas_omni_purchase").alias("reported_rows"),
    )
    return agg.select("campaign_id", "month", "spend", "revenue",
                      ratio(F.col("revenue"), F.col("spend")).alias("roas"), "reported_rows")


PIXEL_PURCHASE = "offsite_conversion.fb_pixel_purchase"


def pixel_coverage_gap(spark: SparkSession, landing: str) -> DataFrame:
    """Purchases across all surfaces minus those the web pixel alone saw, per account and day.

    The insights table is rebuilt with the pixel purchase type added to the
    allow-list; action types are never summed across types.
    """
    from dataclasses import replace

    spec = reports.insights_spec(spark, landing)
    spec = replace(spec, action_types=(*(spec.action_types or ()), PIXEL_PURCHASE))
    pixel = "offsite_conversion_fb_pixel_purchase"
    f = reports.ad_insights(spark, landing, spec, columns=("omni_purchase", pixel))
    agg = f.groupBy("account_id", "date_start").agg(
        dsum("omni_purchase").alias("omni"), dsum(pixel).alias("pixel"),
    ).where(F.col("omni").isNotNull())
    return agg.withColumn("gap", (F.col("omni") - F.col("pixel")).cast(DECIMAL))


def top_ads_by_roas(spark: SparkSession, landing: str, k: int = 10) -> DataFrame:
    """Per account, the ``k`` ads with the highest return on spend over the whole table."""
    f = reports.ad_insights(spark, landing, columns=("spend", "value_omni_purchase"))
    ads = f.groupBy("account_id", "ad_id").agg(dsum("spend").alias("spend"),
                                                dsum("value_omni_purchase").alias("revenue"))
    eligible = ads.where((F.col("spend") > 0) & F.col("revenue").isNotNull()).withColumn(
        "roas", ratio(F.col("revenue"), F.col("spend")))
    w = Window.partitionBy("account_id").orderBy(F.desc("roas"), F.desc("spend"), F.asc("ad_id"))
    # The rank filter lets Spark keep only the top k per account on the map side.
    ranked = eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("account_id", F.col("rank").cast("int"), "ad_id", "spend", "revenue", "roas")


def trailing_7d_spend(spark: SparkSession, landing: str) -> DataFrame:
    """Per ad and day with rows: that day's spend and spend over the 7 days ending that day."""
    f = reports.ad_insights(spark, landing, columns=("spend",))
    daily = f.groupBy("ad_id", "date_start").agg(dsum("spend").alias("day_spend"))
    day_no = F.unix_date(F.col("date_start"))
    w = Window.partitionBy("ad_id").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "ad_id", "date_start", "day_spend",
        F.sum("day_spend").over(w).cast(DECIMAL).alias("spend_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days_7d"),
    )


def spend_anomalies(spark: SparkSession, landing: str, lookback: int = 14, threshold: float = 3.0) -> DataFrame:
    """Account-days whose spend is more than ``threshold`` standard deviations from the trailing level.

    Days without rows between an account's first and last day count as 0.
    Only days with ``lookback`` earlier days in range are scored.
    """
    f = reports.ad_insights(spark, landing, columns=("spend",))
    daily = f.groupBy("account_id", "date_start").agg(dsum("spend").alias("spend"))
    span = daily.groupBy("account_id").agg(F.min("date_start").alias("first"), F.max("date_start").alias("last"))
    days = span.select("account_id", "first",
                       F.explode(F.sequence("first", "last")).alias("date_start"))
    full = days.join(daily, ["account_id", "date_start"], "left").select(
        "account_id", "date_start", "first", F.coalesce(F.col("spend"), F.lit(0).cast(DECIMAL)).alias("spend"),
    )
    day_no = F.unix_date(F.col("date_start"))
    w = Window.partitionBy("account_id").orderBy(day_no).rangeBetween(-lookback, -1)
    scored = full.select(
        "account_id", "date_start", "spend", "first",
        F.avg(F.col("spend").cast("double")).over(w).alias("mean_14d"),
        F.stddev_pop(F.col("spend").cast("double")).over(w).alias("stddev_14d"),
    ).where(F.datediff("date_start", "first") >= lookback)
    z = F.when(F.col("stddev_14d") != 0, (F.col("spend").cast("double") - F.col("mean_14d")) / F.col("stddev_14d"))
    return scored.select("account_id", "date_start", "spend", "mean_14d", "stddev_14d", z.alias("z")).where(
        F.abs(F.col("z")) > threshold)


def budget_pacing(spark: SparkSession, landing: str) -> DataFrame:
    """Each campaign's daily spend against its latest daily budget (minor units / 100)."""
    budgets = reports.campaigns_report(spark, landing).where(F.col("daily_budget").isNotNull()).select(
        F.col("id").alias("campaign_id"),
        (F.col("daily_budget").cast("decimal(38,0)") / 100).cast(DECIMAL).alias("budget"),
    )
    spend = reports.ad_insights(spark, landing, columns=("campaign_id", "spend")).groupBy(
        "campaign_id", "date_start").agg(dsum("spend").alias("spend"))
    j = spend.join(budgets, "campaign_id")
    pace = ratio(F.col("spend"), F.col("budget"))
    return j.select("campaign_id", "date_start", "spend", "budget", pace.alias("pace"), (pace > 1).alias("over"))


def cost_per_action(spark: SparkSession, landing: str) -> DataFrame:
    """Cost per result for each campaign and allow-listed action type; types are never added together."""
    f = reports.ad_insights(spark, landing, columns=("campaign_id", "spend", *DEFAULT_ACTION_TYPES))
    long = f.select(
        "campaign_id", "spend",
        F.explode(F.array(*[F.struct(F.lit(t).alias("action_type"), F.col(t).alias("n"))
                            for t in DEFAULT_ACTION_TYPES])).alias("a"),
    ).where(F.col("a.n").isNotNull())
    agg = long.groupBy("campaign_id", F.col("a.action_type").alias("action_type")).agg(
        dsum("a.n").alias("actions"), dsum("spend").alias("spend"))
    return agg.withColumn("cost", ratio(F.col("spend"), F.col("actions")))


def video_completion_rates(spark: SparkSession, landing: str) -> DataFrame:
    """Per video ad: plays and the share of plays reaching each quarter."""
    f = reports.ad_insights(spark, landing, columns=(
        "video_play", "video_p25_watched", "video_p50_watched", "video_p75_watched", "video_p100_watched"))
    agg = f.groupBy("ad_id").agg(
        F.sum("video_play").alias("plays"), F.sum("video_p25_watched").alias("p25"),
        F.sum("video_p50_watched").alias("p50"), F.sum("video_p75_watched").alias("p75"),
        F.sum("video_p100_watched").alias("p100"),
    ).where(F.col("plays").isNotNull())
    return agg.select("*", *[ratio(F.col(p), F.col("plays")).alias(f"rate_{p}") for p in ("p25", "p50", "p75", "p100")])


def currency_spend_daily(spark: SparkSession, landing: str) -> DataFrame:
    """Daily spend per account currency, without conversion."""
    cur = reports.accounts_report(spark, landing).select("account_id", "currency")
    f = reports.ad_insights(spark, landing, columns=("spend",)).select("account_id", "date_start", "spend")
    j = f.join(cur, "account_id", "left")
    return j.groupBy("currency", "date_start").agg(dsum("spend").alias("spend"),
                                                  F.count_distinct("account_id").alias("accounts"))


def sort_report(spark: SparkSession, landing: str) -> DataFrame:
    """Insights keys numbered in the declared order (date_start, ad_id, then the rest of the key)."""
    f = reports.ad_insights(spark, landing, columns=()).select(
        "account_id", "ad_id", "date_start", "publisher_platform", "platform_position")
    order = [F.col(c).asc_nulls_first() for c in
             ("date_start", "ad_id", "account_id", "publisher_platform", "platform_position")]
    return global_row_number(f, order, "row_no")


def spend_forecast(spark: SparkSession, landing: str, horizon: int = 14, history: int = 28) -> DataFrame:
    """Forecast each campaign's daily spend for the ``horizon`` days after its last day.

    A least-squares line through the campaign's last ``history`` days (days
    without rows count as 0), evaluated on the following days and floored at
    zero. The fit uses Spark's regression aggregates, so it stays one
    aggregation per campaign.
    """
    f = reports.ad_insights(spark, landing, columns=("campaign_id", "spend"))
    daily = f.groupBy("campaign_id", "date_start").agg(F.coalesce(dsum("spend"), F.lit(0)).alias("spend"))
    span = daily.groupBy("campaign_id").agg(F.max("date_start").alias("last"), F.min("date_start").alias("first"))
    days = span.select(
        "campaign_id", "last",
        F.explode(F.sequence(F.greatest("first", F.date_sub("last", history - 1)), "last")).alias("date_start"))
    # Null-safe on the campaign, so rows without a campaign id are forecast as one group.
    on = F.col("s.campaign_id").eqNullSafe(F.col("d.campaign_id")) & (F.col("s.date_start") == F.col("d.date_start"))
    filled = days.alias("s").join(daily.alias("d"), on, "left").select(
        F.col("s.campaign_id").alias("campaign_id"), F.col("s.last").alias("last"),
        F.datediff(F.col("s.date_start"), F.col("s.last")).alias("t"),
        F.coalesce(F.col("d.spend"), F.lit(0)).cast("double").alias("y"))
    fit = filled.groupBy("campaign_id", "last").agg(
        F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"),
        F.avg("y").alias("mean"), F.count(F.lit(1)).alias("days_used"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    pred = F.coalesce(F.col("intercept") + F.col("slope") * F.col("h"), F.col("mean"))
    return ahead.select(
        "campaign_id", F.date_add("last", F.col("h")).alias("date"), F.col("h").cast("int").alias("horizon_day"),
        F.greatest(pred, F.lit(0.0)).cast(DECIMAL).alias("forecast_spend"),
        F.col("days_used").cast("int").alias("history_days"),
    )


# --- reference SQL (DuckDB) restating what the jobs above return -----------------------

ACCOUNT_DAILY_KPIS_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
a AS (SELECT account_id, date_start, CAST(sum(spend) AS DECIMAL(18,6)) AS spend,
             CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicks) AS BIGINT) AS clicks,
             CAST(sum(omni_purchase) AS DECIMAL(18,6)) AS purchases,
             CAST(sum(value_omni_purchase) AS DECIMAL(18,6)) AS revenue
      FROM facts GROUP BY ALL)
SELECT *, CASE WHEN impressions <> 0 THEN clicks / impressions END AS ctr,
       CASE WHEN clicks <> 0 THEN CAST(spend AS DOUBLE) / clicks END AS cpc,
       CASE WHEN impressions <> 0 THEN 1000 * CAST(spend AS DOUBLE) / impressions END AS cpm,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas
FROM a
"""

DERIVE_ROAS_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
a AS (SELECT campaign_id, CAST(date_trunc('month', date_start) AS DATE) AS month,
             CAST(sum(spend) AS DECIMAL(18,6)) AS spend, CAST(sum(value_omni_purchase) AS DECIMAL(18,6)) AS revenue,
             count(roas_omni_purchase) AS reported_rows
      FROM facts GROUP BY ALL)
SELECT campaign_id, month, spend, revenue,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas, reported_rows
FROM a
"""

WEEKLY_ACCOUNT_PERFORMANCE_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
a AS (SELECT account_id, CAST(date_start - CAST(dayofweek(date_start) AS INTEGER) AS DATE) AS week_start,
             CAST(count(DISTINCT date_start) AS INTEGER) AS days,
             CAST(sum(spend) AS DECIMAL(18,6)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
             CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(omni_purchase) AS DECIMAL(18,6)) AS purchases,
             CAST(sum(value_omni_purchase) AS DECIMAL(18,6)) AS revenue
      FROM facts GROUP BY ALL)
SELECT *, CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas FROM a
"""

MONTHLY_CAMPAIGN_PERFORMANCE_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
m AS (SELECT *, CAST(date_trunc('month', date_start) AS DATE) AS month FROM facts),
o AS (SELECT campaign_id, month, objective, count(*) AS n FROM m WHERE objective IS NOT NULL GROUP BY ALL),
top AS (SELECT campaign_id, month, arg_min(objective, (-n, objective)) AS objective FROM o GROUP BY ALL),
a AS (SELECT campaign_id, month, CAST(count(DISTINCT ad_id) AS INTEGER) AS ads,
             CAST(count(DISTINCT (publisher_platform, platform_position)) AS INTEGER) AS placements,
             CAST(sum(spend) AS DECIMAL(18,6)) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions,
             CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(link_click) AS DECIMAL(18,6)) AS link_clicks,
             CAST(sum(omni_purchase) AS DECIMAL(18,6)) AS purchases
      FROM m GROUP BY ALL)
SELECT a.campaign_id, a.month, top.objective, ads, placements, spend, impressions, clicks, link_clicks, purchases
FROM a LEFT JOIN top ON a.campaign_id IS NOT DISTINCT FROM top.campaign_id AND a.month = top.month
"""

PLACEMENT_MIX_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
a AS (SELECT account_id, CAST(date_trunc('month', date_start) AS DATE) AS month, publisher_platform,
             platform_position, CAST(sum(spend) AS DECIMAL(18,6)) AS spend,
             CAST(sum(impressions) AS BIGINT) AS impressions FROM facts GROUP BY ALL)
SELECT *,
  CASE WHEN sum(spend) OVER w <> 0 THEN CAST(spend AS DOUBLE) / CAST(sum(spend) OVER w AS DOUBLE) END AS spend_share,
  CASE WHEN sum(impressions) OVER w <> 0 THEN impressions / sum(impressions) OVER w END AS impression_share
FROM a WINDOW w AS (PARTITION BY account_id, month)
"""

TOP_ADS_BY_ROAS_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
a AS (SELECT account_id, ad_id, CAST(sum(spend) AS DECIMAL(18,6)) AS spend,
             CAST(sum(value_omni_purchase) AS DECIMAL(18,6)) AS revenue FROM facts GROUP BY ALL),
e AS (SELECT *, CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) AS roas FROM a
      WHERE spend > 0 AND revenue IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY roas DESC, spend DESC, ad_id) AS rank FROM e)
SELECT account_id, CAST(rank AS INTEGER) AS rank, ad_id, spend, revenue, roas FROM r WHERE rank <= 10
"""

TRAILING_7D_SPEND_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
d AS (SELECT ad_id, date_start, CAST(sum(spend) AS DECIMAL(18,6)) AS day_spend FROM facts GROUP BY ALL)
SELECT a.ad_id, a.date_start, a.day_spend, CAST(sum(b.day_spend) AS DECIMAL(18,6)) AS spend_7d,
       CAST(count(*) AS INTEGER) AS active_days_7d
FROM d a JOIN d b ON a.ad_id IS NOT DISTINCT FROM b.ad_id
              AND b.date_start BETWEEN a.date_start - INTERVAL 6 DAY AND a.date_start
GROUP BY a.ad_id, a.date_start, a.day_spend
"""

BUDGET_PACING_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
camp AS (SELECT id, daily_budget FROM (
           SELECT id, TRY_CAST({{clean_budget}} AS BIGINT) AS daily_budget,
                  row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) AS rn FROM ad_campaigns)
         WHERE rn = 1 AND daily_budget IS NOT NULL),
s AS (SELECT campaign_id, date_start, CAST(sum(spend) AS DECIMAL(18,6)) AS spend FROM facts GROUP BY ALL)
SELECT s.campaign_id, date_start, spend, CAST(daily_budget / 100 AS DECIMAL(18,6)) AS budget,
       CASE WHEN daily_budget <> 0 THEN CAST(spend AS DOUBLE) / (daily_budget / 100.0) END AS pace,
       CASE WHEN daily_budget <> 0 THEN CAST(spend AS DOUBLE) / (daily_budget / 100.0) > 1 END AS over
FROM s JOIN camp ON s.campaign_id = camp.id
""".replace("{clean_budget}", duck_clean("daily_budget"))

COST_PER_ACTION_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
l AS (UNPIVOT (SELECT campaign_id, spend, {", ".join(f'"{t}"' for t in ALLOWED_ACTION_TYPES)} FROM facts)
      ON {", ".join(f'"{t}"' for t in ALLOWED_ACTION_TYPES)} INTO NAME action_type VALUE n)
SELECT campaign_id, action_type, CAST(sum(n) AS DECIMAL(18,6)) AS actions, CAST(sum(spend) AS DECIMAL(18,6)) AS spend,
       CASE WHEN sum(n) <> 0 THEN CAST(sum(spend) AS DOUBLE) / CAST(sum(n) AS DOUBLE) END AS cost
FROM l WHERE n IS NOT NULL GROUP BY ALL
"""

VIDEO_COMPLETION_RATES_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
a AS (SELECT ad_id, CAST(sum(video_play) AS BIGINT) AS plays, CAST(sum(video_p25_watched) AS BIGINT) AS p25,
             CAST(sum(video_p50_watched) AS BIGINT) AS p50, CAST(sum(video_p75_watched) AS BIGINT) AS p75,
             CAST(sum(video_p100_watched) AS BIGINT) AS p100 FROM facts GROUP BY ad_id)
SELECT *, CASE WHEN plays <> 0 THEN p25 / plays END AS rate_p25, CASE WHEN plays <> 0 THEN p50 / plays END AS rate_p50,
       CASE WHEN plays <> 0 THEN p75 / plays END AS rate_p75, CASE WHEN plays <> 0 THEN p100 / plays END AS rate_p100
FROM a WHERE plays IS NOT NULL
"""

PIXEL_COVERAGE_GAP_SQL = f"""
WITH {INSIGHT_FACTS_CTE}
SELECT account_id, date_start, CAST(sum(omni_purchase) AS DECIMAL(18,6)) AS omni,
       CAST(sum(pixel_purchase) AS DECIMAL(18,6)) AS pixel,
       CAST(sum(omni_purchase) - sum(pixel_purchase) AS DECIMAL(18,6)) AS gap
FROM facts GROUP BY ALL HAVING count(omni_purchase) > 0
"""

SORT_REPORT_SQL = f"""
WITH {INSIGHT_FACTS_CTE}
SELECT account_id, ad_id, date_start, publisher_platform, platform_position,
       row_number() OVER (ORDER BY date_start NULLS FIRST, ad_id NULLS FIRST, account_id NULLS FIRST,
                          publisher_platform NULLS FIRST, platform_position NULLS FIRST) AS row_no
FROM facts
"""

CURRENCY_SPEND_DAILY_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
acc AS (SELECT {duck_clean('account_id')} AS account_id, {duck_clean('currency')} AS currency FROM ad_accounts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY extracted_at DESC) = 1)
SELECT currency, date_start, CAST(sum(spend) AS DECIMAL(18,6)) AS spend, count(DISTINCT f.account_id) AS accounts
FROM facts f LEFT JOIN acc ON f.account_id = acc.account_id GROUP BY ALL
"""

SPEND_ANOMALIES_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
d AS (SELECT account_id, date_start, CAST(sum(spend) AS DECIMAL(18,6)) AS spend FROM facts GROUP BY ALL),
span AS (SELECT account_id, min(date_start) AS first, max(date_start) AS last FROM d GROUP BY ALL),
full_days AS (SELECT account_id, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date_start
              FROM span),
f AS (SELECT x.account_id, x.date_start, x.first, coalesce(d.spend, 0) AS spend
      FROM full_days x LEFT JOIN d USING (account_id, date_start)),
s AS (SELECT a.account_id, a.date_start, a.spend, a.first, avg(CAST(b.spend AS DOUBLE)) AS mean_14d,
             stddev_pop(CAST(b.spend AS DOUBLE)) AS stddev_14d
      FROM f a JOIN f b ON a.account_id = b.account_id
                       AND b.date_start BETWEEN a.date_start - INTERVAL 14 DAY AND a.date_start - INTERVAL 1 DAY
      GROUP BY ALL),
z AS (SELECT *, CASE WHEN stddev_14d <> 0 THEN (CAST(spend AS DOUBLE) - mean_14d) / stddev_14d END AS z FROM s
      WHERE date_start - first >= 14)
SELECT account_id, date_start, spend, mean_14d, stddev_14d, z FROM z WHERE abs(z) > 3
"""
