"""Comparisons that look for more than chance: ads with their siblings, extracts with the ones before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.metrics import DECIMAL, ratio
from ..sources import landing as src
from ..sources.pages import ensure_session, field, page_records
from . import reports
from .reference_sql import INSIGHT_FACTS_CTE

CONFIDENCE = 1.96
"""Standard errors beyond which a difference counts: 95 % confidence, both sides."""


def ad_split_test(spark: SparkSession, landing: str) -> DataFrame:
    """Each ad's click rate against that of the other ads of its ad set, as a two-proportion z test."""
    facts = reports.ad_insights(spark, landing, columns=("adset_id", "impressions", "clicks")).dropna(
        subset=["adset_id", "impressions", "clicks"])
    ads = facts.groupBy("adset_id", "ad_id").agg(F.sum("impressions").alias("n1"), F.sum("clicks").alias("c1"))
    adset = Window.partitionBy("adset_id")
    both = ads.select("*", F.count("*").over(adset).alias("ads"), F.sum("n1").over(adset).alias("n"), F.sum("c1").over(adset).alias("c"))
    both = both.where("ads > 1").withColumn("n2", F.col("n") - F.col("n1")).withColumn("c2", F.col("c") - F.col("c1"))
    own, others, pooled = ratio(F.col("c1"), F.col("n1")), ratio(F.col("c2"), F.col("n2")), ratio(F.col("c"), F.col("n"))
    error = F.sqrt(pooled * (1 - pooled) * (ratio(F.lit(1), F.col("n1")) + ratio(F.lit(1), F.col("n2"))))
    z = F.when((pooled > 0) & (pooled < 1), (own - others) / error)
    verdict = F.when(F.col("z") > CONFIDENCE, "better").when(F.col("z") < -CONFIDENCE, "worse").otherwise("open")
    return both.select("adset_id", "ad_id", F.col("n1").alias("impressions"), F.col("c1").alias("clicks"), own.alias("click_rate"),
                       others.alias("others_click_rate"), z.alias("z")).withColumn("verdict", verdict)


METRICS = ("spend", "impressions", "clicks", "reach", "frequency")
STEPS = 250
"""Quantiles kept per metric and extract; a share read from them is off by at most 1 / STEPS."""


def _newest_pages(pages: DataFrame) -> DataFrame:
    """Of pages that landed again under their number, the one fetched last. Only ids are shuffled, not the pages."""
    newest = pages.groupBy("request_id", "page_no").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return pages.join(newest.select("page_id"), "page_id", "left_semi")


@F.pandas_udf(T.DoubleType())
def largest_gap(new: pd.Series, old: pd.Series) -> pd.Series:
    """Largest difference between two distributions given by equally spaced quantiles (Kolmogorov-Smirnov)."""

    def gap(a, b) -> float | None:
        if a is None or b is None or not len(a) or not len(b):
            return None
        a, b = np.asarray(a), np.asarray(b)
        at = np.concatenate((a, b))
        return float(np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max())

    return pd.Series([gap(a, b) for a, b in zip(new, old)], dtype="float64")


def metric_shifts(spark: SparkSession, landing: str) -> DataFrame:
    """How far each metric's distribution moved from the account's previous extract to this one.

    Every extract is reduced to its quantiles, which Spark combines before the
    shuffle, so that neighbouring extracts are compared without their records.
    """
    ensure_session(spark)
    pages = src.insight_pages(spark, landing)
    extracts = pages.groupBy("request_id").agg(F.min("account_id").alias("account_id"), F.min("fetched_at").alias("first_fetched"))
    records = page_records(_newest_pages(pages)).where(F.col("v").isNotNull())
    values = F.array(*[F.struct(F.lit(m).alias("metric"), field("v", m, "string").try_cast(DECIMAL).alias("value")) for m in METRICS])
    shares = [(i + 1) / STEPS for i in range(STEPS)]
    found = records.select("request_id", F.inline(values)).groupBy("request_id", "metric").agg(
        F.count("*").alias("records"), F.count("value").alias("filled"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.percentile_approx(F.col("value").cast("double"), shares).alias("quantiles"))
    every = extracts.select("*", F.explode(F.array(*map(F.lit, METRICS))).alias("metric")).join(found, ["request_id", "metric"], "left")
    earlier = Window.partitionBy("account_id", "metric").orderBy("first_fetched", "request_id")
    none = F.lit(0).cast("bigint")
    return every.withColumn("before", F.lag("quantiles").over(earlier)).select(
        "request_id", "metric", "account_id", F.coalesce("records", none).alias("records"), F.coalesce("filled", none).alias("filled"),
        "lowest", "highest", largest_gap("quantiles", "before").alias("shift"))


AD_SPLIT_TEST_SQL = f"""
WITH {INSIGHT_FACTS_CTE},
ads AS (SELECT adset_id, ad_id, sum(impressions) AS n1, sum(clicks) AS c1 FROM facts
        WHERE adset_id IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.adset_id, a.ad_id, a.n1, a.c1, sum(o.n1) AS n2, sum(o.c1) AS c2
          FROM ads a JOIN ads o ON a.adset_id = o.adset_id AND a.ad_id <> o.ad_id GROUP BY ALL),
pooled AS (SELECT *, (c1 + c2) / nullif(n1 + n2, 0) AS p FROM pairs),
tested AS (SELECT *, CASE WHEN n1 > 0 AND n2 > 0 AND p > 0 AND p < 1
                          THEN (c1 / n1 - c2 / n2) / sqrt(p * (1 - p) * (1 / n1 + 1 / n2)) END AS z FROM pooled)
SELECT adset_id, ad_id, n1 AS impressions, c1 AS clicks, c1 / nullif(n1, 0) AS click_rate, c2 / nullif(n2, 0) AS others_click_rate,
       z, CASE WHEN z > 1.96 THEN 'better' WHEN z < -1.96 THEN 'worse' ELSE 'open' END AS verdict
FROM tested
"""
