"""Spend by targeting attribute: countries and interests of ad sets joined to insights.

Targeting lists are read from the ad set's targeting JSON; insights are
pre-aggregated to one row per ad set before the join, so the join moves one
row per ad set and attribute, whatever the number of insight rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keysearch import list_objects, list_strings
from ..functions.metrics import dsum
from ..functions.text import clean_text
from . import reports
from .reference_sql import INSIGHT_FACTS_CTE, duck_clean, duck_latest


def _adset_totals(spark: SparkSession, landing: str) -> DataFrame:
    return reports.ad_insights(spark, landing, columns=("adset_id", "spend", "omni_purchase")).groupBy("adset_id").agg(
        dsum("spend").alias("spend"), dsum("omni_purchase").alias("purchases"))


def country_targeting_spend(spark: SparkSession, landing: str) -> DataFrame:
    """Ad sets, spend and purchases per targeted country (included and excluded lists alike).

    An ad set counts fully for each of its countries; ad sets without any
    country fall under country NULL.
    """
    snaps = reports.latest_snapshots(spark, landing, "ad_sets")
    listed = snaps.select(clean_text("id").alias("adset_id"),
                          F.array_distinct(list_strings(F.col("targeting"), "countries")).alias("c"))
    countries = listed.select("adset_id", F.explode_outer("c").alias("country"))
    j = countries.join(_adset_totals(spark, landing), "adset_id", "left")
    return j.groupBy("country").agg(F.count_distinct("adset_id").alias("adsets"), dsum("spend").alias("spend"),
                                    dsum("purchases").alias("purchases"))


def interest_targeting_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per targeted interest id: its most frequent name, the ad sets targeting it and their spend."""
    snaps = reports.latest_snapshots(spark, landing, "ad_sets")
    objs = snaps.select(clean_text("id").alias("adset_id"),
                        F.explode(list_objects(F.col("targeting"), "interests", ("id", "name"))).alias("o"))
    objs = objs.select("adset_id", F.col("o.id").alias("interest_id"), clean_text(F.col("o.name")).alias("name"))
    objs = objs.where(F.col("interest_id").isNotNull())
    names = objs.groupBy("interest_id").agg(F.mode("name", True).alias("name"))
    pairs = objs.select("interest_id", "adset_id").distinct()
    j = pairs.join(_adset_totals(spark, landing).select("adset_id", "spend"), "adset_id", "left")
    agg = j.groupBy("interest_id").agg(F.count_distinct("adset_id").alias("adsets"), dsum("spend").alias("spend"))
    return agg.join(names, "interest_id", "left").select("interest_id", "name", "adsets", "spend")


# --- reference SQL (DuckDB) restating what the jobs above return -----------------------
_ADSET_TOTALS = """
totals AS (SELECT adset_id, sum(spend) AS spend, sum(omni_purchase) AS purchases FROM facts GROUP BY adset_id)"""

COUNTRY_TARGETING_SPEND_SQL = f"""
WITH {INSIGHT_FACTS_CTE},{_ADSET_TOTALS},
s AS {duck_latest('ad_sets')},
lists AS (SELECT {duck_clean('id')} AS adset_id,
                 CASE WHEN json_valid(targeting) THEN json_extract(targeting, '$..countries') END AS hits FROM s),
listed AS (SELECT adset_id, list_distinct(flatten(list_transform(coalesce(hits, []), lambda l:
             CASE WHEN json_type(l) = 'ARRAY' THEN list_transform(
               list_filter(CAST(l AS JSON[]), lambda x: json_type(x) = 'VARCHAR'), lambda x: x ->> '$')
             ELSE [] END))) AS cs FROM lists),
countries AS (SELECT adset_id, unnest(CASE WHEN len(cs) = 0 THEN [NULL] ELSE cs END) AS country FROM listed)
SELECT country, count(DISTINCT adset_id) AS adsets, sum(t.spend) AS spend, sum(t.purchases) AS purchases
FROM countries LEFT JOIN totals t USING (adset_id) GROUP BY country
"""

INTEREST_TARGETING_SUMMARY_SQL = f"""
WITH {INSIGHT_FACTS_CTE},{_ADSET_TOTALS},
s AS {duck_latest('ad_sets')},
lists AS (SELECT {duck_clean('id')} AS adset_id,
                 CASE WHEN json_valid(targeting) THEN json_extract(targeting, '$..interests') END AS hits FROM s),
objs AS (SELECT adset_id, unnest(flatten(list_transform(coalesce(hits, []), lambda l:
           CASE WHEN json_type(l) = 'ARRAY' THEN list_filter(CAST(l AS JSON[]), lambda x: json_type(x) = 'OBJECT')
           WHEN json_type(l) = 'OBJECT' THEN [l] ELSE [] END))) AS o FROM lists),
p AS (SELECT adset_id, o ->> '$.id' AS interest_id, {duck_clean("(o ->> '$.name')")} AS name FROM objs
      WHERE o ->> '$.id' IS NOT NULL),
n AS (SELECT interest_id, name FROM (SELECT interest_id, name, count(*) AS c FROM p WHERE name IS NOT NULL GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY interest_id ORDER BY c DESC, name) = 1),
a AS (SELECT interest_id, count(DISTINCT adset_id) AS adsets, sum(t.spend) AS spend
      FROM (SELECT DISTINCT interest_id, adset_id FROM p) LEFT JOIN totals t USING (adset_id) GROUP BY interest_id)
SELECT a.interest_id, n.name, a.adsets, a.spend FROM a LEFT JOIN n USING (interest_id)
"""
