"""Splitting each account's budget among its campaigns by their response to spend.

A campaign's daily revenue is modelled as ``level * spend ^ elasticity``. The
elasticity, below one since further spend earns less, is shared by an
account's campaigns; the level is a campaign's own. Both come from a Poisson
likelihood, which keeps days without revenue and can be maximised over a grid
of elasticities from sums per campaign alone: no iteration, one aggregation.

Revenue is highest where a further unit of spend earns the same everywhere,
that is with spend in proportion to ``level ^ (1 / (1 - elasticity))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.metrics import DECIMAL, dsum
from . import reports

ELASTICITIES = tuple(i / 20 for i in range(1, 20))


def budget_reallocation(spark: SparkSession, landing: str) -> DataFrame:
    """Suggested daily spend of every active campaign, with its name, from the whole insights table."""
    facts = reports.ad_insights(spark, landing, columns=("campaign_id", "spend", "value_omni_purchase"))
    daily = facts.groupBy("account_id", "campaign_id", "date_start").agg(
        dsum("spend").alias("spend"), dsum("value_omni_purchase").alias("revenue"))
    active = reports.campaigns_report(spark, landing).where("effective_status = 'ACTIVE'").select(
        F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    return split_budgets(daily.join(active, "campaign_id"))


def split_budgets(daily: DataFrame) -> DataFrame:
    """Split each account's daily spend among its campaigns for the most revenue.

    ``daily`` has account_id, campaign_id, campaign_name, date_start, spend
    and revenue, one row per campaign and day; days without spend are left
    out and missing revenue counts as none. Per campaign: its mean
    ``daily_spend`` and ``suggested_spend`` (both add up to the same sum per
    account), the revenue a day expected at each, the account's
    ``elasticity``, and ``within_seen`` (whether the campaign ever spent as
    little and as much as suggested; otherwise the curve is extrapolated and
    the budget should move there in steps). An account without any revenue
    keeps its split, with a null elasticity.
    """
    spend, revenue = F.col("spend").cast("double"), F.coalesce(F.col("revenue").cast("double"), F.lit(0.0))
    campaigns = daily.where("spend > 0").groupBy("account_id", "campaign_id").agg(
        F.max("campaign_name").alias("campaign_name"), F.avg(spend).alias("now"), F.min(spend).alias("least"),
        F.max(spend).alias("most"), F.sum(revenue).alias("revenue"), F.sum(revenue * F.log(spend)).alias("slope"),
        F.array(*[F.sum(F.pow(spend, F.lit(e))) for e in ELASTICITIES]).alias("curves"))

    # The likelihood of an elasticity, up to terms that do not depend on it. Spend that never changed fits any; the
    # lowest, which moves the least, is taken then.
    fits = [F.struct(F.round(F.sum(e * F.col("slope") - F.col("revenue") * F.log(F.col("curves")[i])), 6).alias("fit"),
                     F.lit(-i).alias("low"), F.lit(i).alias("place"), F.lit(e).alias("elasticity"))
            for i, e in enumerate(ELASTICITIES)]
    accounts = campaigns.groupBy("account_id").agg(
        F.when(F.sum("revenue") > 0, F.array_max(F.array(*fits))).alias("best"), F.sum("now").alias("budget"))
    # Levels are compared as logarithms, since the power of a level can exceed any number.
    known = campaigns.join(accounts, "account_id").withColumn("level", F.col("revenue") / F.col("curves")[F.col("best.place")])
    known = known.withColumn("pull", F.when(F.col("level") > 0, F.log("level") / (1 - F.col("best.elasticity"))))
    strongest = known.groupBy("account_id").agg(F.max("pull").alias("top"))
    weighed = known.join(strongest, "account_id").withColumn("weight", F.coalesce(F.exp(F.col("pull") - F.col("top")), F.lit(0.0)))
    totals = weighed.groupBy("account_id").agg(F.sum("weight").alias("weights"))
    suggested = F.when(F.col("best").isNull(), F.col("now")).otherwise(F.col("budget") * F.col("weight") / F.col("weights"))
    split = weighed.join(totals, "account_id").withColumn("suggested", suggested)

    def expected(at: str):
        return F.coalesce(F.col("level") * F.pow(F.col(at), F.col("best.elasticity")), F.lit(0.0)).cast(DECIMAL)

    return split.select(
        "account_id", "campaign_id", "campaign_name", F.col("best.elasticity").alias("elasticity"),
        F.col("now").cast(DECIMAL).alias("daily_spend"), F.col("suggested").cast(DECIMAL).alias("suggested_spend"),
        expected("now").alias("expected_revenue"), expected("suggested").alias("suggested_revenue"),
        F.col("suggested").between(F.col("least"), F.col("most")).alias("within_seen"))
