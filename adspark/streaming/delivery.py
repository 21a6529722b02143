"""Streaming ingest of the delivery log and the jobs that follow it.

``delivery_stream_dedup`` lands each delivery event exactly once: the log
is read as a file stream, redelivered ``delivery_id`` copies are dropped by
Spark's streaming de-duplication state, and the Parquet file sink commits
every micro-batch atomically with the checkpoint, so a restart neither
loses nor repeats events. The landed table is itself a stream source for:

* ``delivery_stream_hourly`` - running hourly totals per ad, kept in the
  aggregation state and upserted into a table after each micro-batch;
* ``stream_spend_alerts`` - the first event at which an account-day's
  cumulative spend reaches a threshold, found per micro-batch with batch
  operators and a state table, and emitted once.

Late events are never dropped: none of the operators uses a watermark, so
their state is kept per key (delivery_id, ad-hour, account-day), in Spark's
state store or in a table partitioned by key.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import micros_to_units
from ..operators.upsert import upsert
from ..session import checkpoint_dir, warehouse_for, warehouse_root
from ..sources.pages import ensure_session
from ..sources.schemas import AD_DELIVERY_DDL


def stream_checkpoint_root(spark: SparkSession) -> str:
    """Stable folder for streaming checkpoints.

    ``spark.checkpoint.dir`` or ``spark.sql.streaming.checkpointLocation``
    from the session (shared storage on a cluster); a folder under the
    warehouse only when neither is set, as in a local test session.
    """
    for key in ("spark.checkpoint.dir", "spark.sql.streaming.checkpointLocation"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    return f"{warehouse_root(spark)}/_checkpoints"


def _checkpoint(spark: SparkSession, landing: str, name: str) -> str:
    """Checkpoint of one stream, tied to the table it writes (one checkpoint per sink)."""
    sink = f"{warehouse_for(spark, landing)}/{name}"
    digest = hashlib.sha1(sink.encode("utf-8")).hexdigest()[:12]
    return f"{stream_checkpoint_root(spark)}/streams/{name}-{digest}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def delivery_stream_dedup(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the delivery log into table ``delivery_events``, each delivery_id exactly once."""
    ensure_session(spark)
    table = f"{warehouse_for(spark, landing)}/delivery_events"
    reader = spark.readStream.schema(AD_DELIVERY_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream reads a folder or a pattern; this pattern matches only the log itself.
    source = reader.parquet(f"{landing.rstrip('/')}/ad_delivery.parque[t]")
    query = (source.dropDuplicates(["delivery_id"]).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", _checkpoint(spark, landing, "delivery_events"))
             .trigger(availableNow=True).start(table))
    _run(query)
    return spark.read.schema(AD_DELIVERY_DDL).parquet(table)


def _landed_events(spark: SparkSession, landing: str) -> DataFrame:
    """The exactly-once delivery table as a stream (it is brought up to date first)."""
    delivery_stream_dedup(spark, landing)
    return spark.readStream.schema(AD_DELIVERY_DDL).parquet(f"{warehouse_for(spark, landing)}/delivery_events")


HOURLY_COLUMNS = ["ad_id", "hour", "impressions", "clicks", "actions", "spend", "last_ingested"]


def delivery_stream_hourly(spark: SparkSession, landing: str) -> DataFrame:
    """Hourly delivery totals per ad, upserted into table ``delivery_hourly`` as batches arrive.

    The aggregation runs in update mode: after each micro-batch the changed
    (ad, hour) rows carry their full running totals, so upserting them is
    idempotent and a replayed batch after a restart writes the same values.
    """
    ensure_session(spark)
    table = f"{warehouse_for(spark, landing)}/delivery_hourly"
    events = _landed_events(spark, landing)
    hourly = events.groupBy("ad_id", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"),
        F.count_if(F.col("event_type") == "action").alias("actions"),
        F.sum("spend_micros").alias("spend_micros"),
        F.max("ingested_at").alias("last_ingested"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The table is partitioned by the hour's day, so a batch rewrites only the days it touched.
        rows = batch.select("ad_id", "hour", "impressions", "clicks", "actions",
                            micros_to_units(F.col("spend_micros")).alias("spend"), "last_ingested",
                            F.to_date("hour").alias("day"))
        upsert(rows, table, ["ad_id", "hour"], partition_by=["day"])

    query = (hourly.writeStream.outputMode("update").foreachBatch(merge)
             .option("checkpointLocation", _checkpoint(spark, landing, "delivery_hourly"))
             .trigger(availableNow=True).start())
    _run(query)
    return spark.read.parquet(table).select(*HOURLY_COLUMNS)


ALERT_SCHEMA = ("account_id string, day date, trigger_delivery_id bigint, trigger_ingested_at timestamp, "
                "spend_at_trigger decimal(18,6)")
ALERT_KEY = ["account_id", "day"]
STATE_COLUMNS = ["account_id", "day", "batch_id", "spent_before", "spent_after", "alerted_before",
                 "alerted_after"]


def _same_key(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in ALERT_KEY])


def _prior_state(spark: SparkSession, state_path: str, batch_id: int) -> DataFrame | None:
    """Spend and alert flag of each account-day before micro-batch ``batch_id``.

    A state row keeps the values before and after the batch that last
    changed it, so a batch replayed after a restart starts from the same
    values it started from the first time.
    """
    try:
        st = spark.read.parquet(state_path)
    except AnalysisException:
        return None
    earlier = F.col("batch_id") < F.lit(batch_id)
    return st.select(
        *ALERT_KEY,
        F.when(earlier, F.col("spent_after")).otherwise(F.col("spent_before")).alias("prior_spent"),
        F.when(earlier, F.col("alerted_after")).otherwise(F.col("alerted_before")).alias("prior_alerted"))


def _crossing_events(events: DataFrame, crossing: DataFrame, threshold_micros: int, partitions: int) -> DataFrame:
    """The first event of each crossing account-day at which its running spend reaches the threshold.

    A running sum over one account-day in stream order is a prefix sum. It
    is computed without putting a large account-day in one task: the
    group's events are range-partitioned by (key, stream order), each
    range partition sums its part of every group, those part sums (one row
    per group and partition) give each part's offset, and the running sum
    is finished inside each part.
    """
    def same(a: str, b: str):
        return reduce(lambda x, y: x & y, [F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in ALERT_KEY])

    # The crossing groups are at most the account-days of one batch; AQE broadcasts them when small.
    ev = events.alias("e").join(crossing.alias("c"), same("e", "c")).select(
        *[F.col(f"e.{k}").alias(k) for k in ALERT_KEY], "e.delivery_id", "e.ingested_at", "e.spend", "c.prior_spent")
    order = [*ALERT_KEY, "ingested_at", "delivery_id"]
    # Range boundaries come from a sample, so the assignment is saved once (to the shared
    # checkpoint folder) and both the part sums and the running sums read that same copy.
    checkpoint_dir(events.sparkSession)
    ranged = ev.repartitionByRange(partitions, *order).withColumn("__part", F.spark_partition_id()).checkpoint(
        eager=True)
    parts = ranged.groupBy(*ALERT_KEY, "__part").agg(F.sum("spend").alias("__part_spend"))
    before = Window.partitionBy(*ALERT_KEY).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*ALERT_KEY, "__part",
                           F.coalesce(F.sum("__part_spend").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy(*ALERT_KEY, "__part").orderBy("ingested_at", "delivery_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = ranged.select("*", F.sum("spend").over(local).alias("__local"))
    j = running.alias("r").join(offsets.alias("o"), same("r", "o") & (F.col("r.__part") == F.col("o.__part")))
    j = j.select(*[F.col(f"r.{k}").alias(k) for k in ALERT_KEY], "r.delivery_id", "r.ingested_at",
                 (F.col("r.prior_spent") + F.col("o.__offset") + F.col("r.__local")).alias("run"))
    hits = j.where(F.col("run") >= F.lit(threshold_micros))
    first = hits.groupBy(*ALERT_KEY).agg(F.min_by(
        F.struct("delivery_id", "ingested_at", "run"), F.struct("ingested_at", "delivery_id")).alias("t"))
    return first.select(*ALERT_KEY, F.col("t.delivery_id").alias("trigger_delivery_id"),
                        F.col("t.ingested_at").alias("trigger_ingested_at"),
                        micros_to_units(F.col("t.run")).alias("spend_at_trigger"))


def stream_spend_alerts(spark: SparkSession, landing: str, threshold: float = 1.0) -> DataFrame:
    """Alert once per account-day when its cumulative spend first reaches ``threshold`` currency units.

    Spend accumulates in stream order (ingested_at, then delivery_id). Each
    micro-batch is handled with batch operators: the batch's spend per
    account-day (combined map-side), the spend before the batch from a
    state table, and, only for account-days that cross the threshold in
    this batch, the exact trigger event by a distributed running sum. The
    alerts (table ``spend_alerts_<micros>``) and the state are upserted by
    account-day, so a batch replayed after a restart writes the same rows
    and no alert appears twice.
    """
    ensure_session(spark)
    threshold_micros = int(round(threshold * 1_000_000))
    table = f"{warehouse_for(spark, landing)}/spend_alerts_{threshold_micros}"
    state_path = f"{table}__state"
    events = _landed_events(spark, landing).select(
        "account_id", F.to_date("event_time").alias("day"), "delivery_id", "ingested_at",
        F.coalesce(F.col("spend_micros"), F.lit(0)).alias("spend"))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals = batch.groupBy(*ALERT_KEY).agg(F.sum("spend").alias("batch_spend"))
        prior = _prior_state(session, state_path, batch_id)
        if prior is None:
            g = totals.select("*", F.lit(0).cast("bigint").alias("prior_spent"), F.lit(False).alias("prior_alerted"))
        else:
            j = totals.join(prior, _same_key(totals, prior), "left")
            g = j.select(*[totals[k] for k in ALERT_KEY], "batch_spend",
                         F.coalesce(prior["prior_spent"], F.lit(0).cast("bigint")).alias("prior_spent"),
                         F.coalesce(prior["prior_alerted"], F.lit(False)).alias("prior_alerted"))
        g = g.withColumn("crosses", ~F.col("prior_alerted")
                         & (F.col("prior_spent") + F.col("batch_spend") >= F.lit(threshold_micros)))
        g = g.cache()
        crossing = g.where("crosses").select(*ALERT_KEY, "prior_spent")
        alerts = _crossing_events(batch, crossing, threshold_micros,
                                  int(session.conf.get("spark.sql.shuffle.partitions")))
        # Both tables are keyed by account-day and partitioned by day: a batch rewrites only its days.
        upsert(alerts.select(*ALERT_KEY, "trigger_delivery_id", "trigger_ingested_at", "spend_at_trigger"),
               table, ALERT_KEY, partition_by=["day"])
        state = g.select(*ALERT_KEY, F.lit(batch_id).cast("bigint").alias("batch_id"),
                         F.col("prior_spent").alias("spent_before"),
                         (F.col("prior_spent") + F.col("batch_spend")).alias("spent_after"),
                         F.col("prior_alerted").alias("alerted_before"),
                         (F.col("prior_alerted") | F.col("crosses")).alias("alerted_after"))
        upsert(state.select(*STATE_COLUMNS), state_path, ALERT_KEY, partition_by=["day"])
        g.unpersist()

    query = (events.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", _checkpoint(spark, landing, f"spend_alerts_{threshold_micros}"))
             .trigger(availableNow=True).start())
    _run(query)
    try:
        cols = [c.split()[0] for c in ALERT_SCHEMA.split(", ")]
        return spark.read.schema(ALERT_SCHEMA).parquet(table).select(*cols)
    except AnalysisException:
        return spark.createDataFrame([], ALERT_SCHEMA)


# --- reference SQL (DuckDB) restating the final tables once the log is consumed ---------
DELIVERY_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM ad_delivery"

_DISTINCT_EVENTS = "ev AS (SELECT DISTINCT ON (delivery_id) * FROM ad_delivery ORDER BY delivery_id)"

DELIVERY_STREAM_HOURLY_SQL = f"""
WITH {_DISTINCT_EVENTS}
SELECT ad_id, date_trunc('hour', timezone('UTC', event_time)) AS hour,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'action') AS actions,
       CAST(sum(spend_micros) AS DECIMAL(38,0)) / 1000000 AS spend, max(ingested_at) AS last_ingested
FROM ev GROUP BY ALL
"""

# Alerts at a threshold of 1.0 currency units (1,000,000 micros).
STREAM_SPEND_ALERTS_SQL = f"""
WITH {_DISTINCT_EVENTS},
c AS (SELECT account_id, CAST(timezone('UTC', event_time) AS DATE) AS day, delivery_id, ingested_at,
             sum(coalesce(spend_micros, 0)) OVER (
               PARTITION BY account_id, CAST(timezone('UTC', event_time) AS DATE)
               ORDER BY ingested_at, delivery_id ROWS UNBOUNDED PRECEDING) AS running
      FROM ev)
SELECT account_id, day, delivery_id AS trigger_delivery_id, ingested_at AS trigger_ingested_at,
       CAST(running AS DECIMAL(38,0)) / 1000000 AS spend_at_trigger
FROM c WHERE running >= 1000000
QUALIFY row_number() OVER (PARTITION BY account_id, day ORDER BY ingested_at, delivery_id) = 1
"""
