"""What repeated contact does: click rates by exposure and placements credited over whole click paths.

Both jobs follow each person through time, and a few person ids hold a large
share of the log. A person's events are therefore ordered within one hour at
a time; what crosses an hour's edge (a running count, the neighbouring event)
is taken from one summary row per person and hour. No task ever holds more
than an hour of one person's events, or one row per hour of the log.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import ratio
from .delivery import events

PURCHASE = "event_type = 'action' AND action_type = 'omni_purchase'"

CLICK_RATE_BY_EXPOSURE_SQL = """
WITH seen AS (
  SELECT DISTINCT delivery_id, campaign_id, person_id, event_time, event_type
  FROM ad_delivery WHERE person_id IS NOT NULL AND event_type IN ('impression', 'click')
), counted AS (
  SELECT campaign_id, event_type, count(*) FILTER (event_type = 'impression') OVER (
    PARTITION BY campaign_id, person_id ORDER BY event_time, delivery_id ROWS UNBOUNDED PRECEDING) AS exposure
  FROM seen
)
SELECT campaign_id, exposure, count(*) FILTER (event_type = 'impression') AS impressions,
  count(*) FILTER (event_type = 'click') AS clicks,
  count(*) FILTER (event_type = 'click')::DOUBLE / nullif(count(*) FILTER (event_type = 'impression'), 0) AS click_rate
FROM counted GROUP BY ALL
"""


def _hour() -> Column:
    return F.floor(F.unix_seconds("event_time") / 3600).alias("hour")


def click_rate_by_exposure(spark: SparkSession, landing: str) -> DataFrame:
    """Per campaign and exposure: impressions seen as a person's n-th, clicks made after n, and their rate.

    A click before any impression of its campaign has exposure 0. Events
    without a person are left out.
    """
    ev = events(spark, landing, ["event_time", "event_type", "campaign_id", "person_id"],
                where=F.col("person_id").isNotNull() & F.col("event_type").isin("impression", "click"))
    ev = ev.select("campaign_id", "person_id", _hour(), "event_time", "delivery_id",
                   (F.col("event_type") == "impression").cast("int").alias("seen"))
    person_hour = ["campaign_id", "person_id", "hour"]
    within = Window.partitionBy(*person_hour).orderBy("event_time", "delivery_id")
    numbered = ev.select(*person_hour, "seen",
                         F.sum("seen").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("n"))
    # Counts so far start anew each hour; the impressions of a person's earlier hours are added. The
    # numbered events are already in the order that this join needs, so they are sorted only once.
    earlier = Window.partitionBy("campaign_id", "person_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = ev.groupBy(*person_hour).agg(F.sum("seen").alias("total")).select(
        *person_hour, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    agg = numbered.join(before, person_hour).groupBy("campaign_id", (F.col("before") + F.col("n")).alias("exposure")).agg(
        F.sum("seen").alias("impressions"), F.count_if(F.col("seen") == 0).alias("clicks"))
    return agg.select("campaign_id", "exposure", "impressions", "clicks",
                      ratio(F.col("clicks"), F.col("impressions")).cast("double").alias("click_rate"))


def path_steps(ev: DataFrame) -> DataFrame:
    """How often one state follows another on people's click paths: (origin, target, steps).

    A state is a placement struct, or null for the path's start (as origin)
    and for its end (as target; ``bought`` tells purchases from paths that
    just stop).
    """
    state = F.struct(F.when(F.expr(PURCHASE), None).otherwise(F.struct("publisher_platform", "platform_position")).alias("at"))
    ev = ev.select("person_id", _hour(), "event_time", "delivery_id", state.alias("s"))
    within = Window.partitionBy("person_id", "hour").orderBy("event_time", "delivery_id")
    inside = ev.select(F.lag("s").over(within).alias("a"), F.col("s").alias("b")).where("a IS NOT NULL")
    order = F.struct("event_time", "delivery_id")
    edges = ev.groupBy("person_id", "hour").agg(F.min_by("s", order).alias("first"), F.max_by("s", order).alias("last"))
    hours = Window.partitionBy("person_id").orderBy("hour")
    edges = edges.select(F.lag("last").over(hours).alias("a"), F.col("first").alias("b"), "last",
                         F.lead("hour").over(hours).isNull().alias("ends"))
    stops = edges.where("ends").select(F.col("last").alias("a"), F.lit(None).cast(edges.schema["last"].dataType).alias("b"))
    pairs = inside.unionByName(edges.select("a", "b")).unionByName(stops)
    steps = pairs.select(F.col("a.at").alias("origin"), F.col("b.at").alias("target"),
                         (F.col("b").isNotNull() & F.col("b.at").isNull()).alias("bought"))
    # A purchase right after another purchase, or before any click, ends no path.
    return steps.where("origin IS NOT NULL OR target IS NOT NULL").groupBy("origin", "target", "bought").agg(
        F.count(F.lit(1)).alias("steps"))


def removal_credit(steps: list[tuple]) -> list[tuple]:
    """Credit per placement from counted steps ``(origin, target, bought, count)``.

    The paths are a Markov chain. With the expected visits N between
    placements, the purchases lost without x are those of walks that pass x:
    the chance to reach x times the chance to buy from there.
    Returns ``(placement, clicks, removal_effect, credit)`` rows.
    """
    places = sorted({p for o, t, _, _ in steps for p in (o, t) if p is not None},
                    key=lambda p: [name or "" for name in p])
    at = {p: i for i, p in enumerate(places)}
    moves = np.zeros((len(places), len(places)))
    start, buys, leaves = (np.zeros(len(places)) for _ in range(3))
    for origin, target, bought, count in steps:
        if origin is None:
            start[at[target]] += count
            continue
        leaves[at[origin]] += count
        if target is not None:
            moves[at[origin], at[target]] += count
        elif bought:
            buys[at[origin]] += count
    if not places:
        return []
    clicks = start + moves.sum(axis=0)
    visits = np.linalg.inv(np.eye(len(places)) - moves / leaves[:, None])
    to_purchase = visits @ (buys / leaves)
    first = start / start.sum()
    reached = first @ visits / np.diag(visits)
    total = first @ to_purchase
    effect = reached * to_purchase / total if buys.sum() else np.zeros(len(places))
    credit = buys.sum() * effect / effect.sum() if buys.sum() else effect
    return [(p, int(clicks[i]), float(effect[i]), float(credit[i])) for p, i in at.items()]


def placement_path_attribution(spark: SparkSession, landing: str) -> DataFrame:
    """Credit purchases to placements by the share that would be lost without each.

    A path is a person's clicks since their previous purchase, ended by a
    purchase or by the end of the log. Spark counts the steps between
    placements; only these counts (at most one per pair of placements, of
    which the platforms define a few dozen) are solved on the driver.
    """
    relevant = F.col("person_id").isNotNull() & ((F.col("event_type") == "click") | F.expr(PURCHASE))
    ev = events(spark, landing, ["event_time", "event_type", "action_type", "person_id", "publisher_platform",
                                 "platform_position"], where=relevant)
    steps = [(r.origin and tuple(r.origin), r.target and tuple(r.target), r.bought, r.steps)
             for r in path_steps(ev).collect()]
    rows = [(*place, *figures) for place, *figures in removal_credit(steps)]
    return spark.createDataFrame(rows, "publisher_platform string, platform_position string, clicks bigint, "
                                       "removal_effect double, credit double")
