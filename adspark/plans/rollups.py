"""A daily account roll-up that follows extracts as they land.

Every version of an insight record is kept in a table partitioned by its day.
What a version changes is its figures minus those that its key had before, so
the changes of a day add up to the newest figures, however often the day was
pulled again. Loading an extract reads and writes only the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.metrics import DECIMAL
from ..operators.upsert import upsert
from ..session import checkpoint_dir, warehouse_for
from ..sources import landing as src
from ..sources.pages import ensure_session, page_records
from ..specs import INSIGHT_KEY
from . import reports

FIGURES = {"spend": ("spend", DECIMAL), "impressions": ("impressions", "bigint"), "clicks": ("clicks", "bigint"),
           "purchases": ("omni_purchase", DECIMAL), "revenue": ("value_omni_purchase", DECIMAL)}
"""Roll-up figure: its column in the insights table and its type."""
ORDER = ("fetched_at", "page_id", "position")


def record_versions(spark: SparkSession, landing: str, pages: DataFrame) -> DataFrame:
    """Key, figures and origin of every valid insight record of some landed pages."""
    records = reports.usable_insight_records(spark, landing, page_records(pages))
    carried = (*ORDER, "request_id")
    flat = reports.flatten_insights(records.select(*carried, "v"), reports.insights_spec(spark, landing), carry=carried)
    return flat.select(*INSIGHT_KEY, *carried, *[F.col(c).alias(name) for name, (c, _) in FIGURES.items()])


def signed_changes(versions: DataFrame) -> DataFrame:
    """What each request changed in an account's day, from all versions of that day's records."""
    history = Window.partitionBy(*INSIGHT_KEY).orderBy(*ORDER)

    def change(name: str):
        now = F.coalesce(F.col(name), F.lit(0))
        return (now - F.coalesce(F.lag(now).over(history), F.lit(0))).alias(name)

    steps = versions.select(*INSIGHT_KEY, "request_id", (F.row_number().over(history) == 1).alias("first"), *map(change, FIGURES))
    keys = steps.groupBy(*INSIGHT_KEY, "request_id").agg(F.max("first").alias("new"), *[F.sum(n).alias(n) for n in FIGURES])
    return keys.groupBy("account_id", "date_start", "request_id").agg(
        F.count("*").alias("keys"), F.count_if("new").alias("new_keys"),
        *[F.sum(name).cast(kind).alias(f"{name}_change") for name, (_, kind) in FIGURES.items()])


def load_pages(spark: SparkSession, landing: str, pages: DataFrame) -> DataFrame:
    """Bring the stored roll-up up to date with some landed pages; returns the changes of the days they touch.

    Tables, all partitioned by ``date_start``: ``insight_versions``,
    ``rollup_changes`` and ``account_daily_rollup``. Pages may come in any
    order, and loading them again changes nothing.
    """
    ensure_session(spark)
    checkpoint_dir(spark)
    folder = warehouse_for(spark, landing)
    new = record_versions(spark, landing, pages).checkpoint()
    stored = f"{folder}/insight_versions"
    upsert(new, stored, ["page_id", "position"], ["date_start"])

    # One value per day of the extract, so that the scan reads only their folders.
    days = [row[0] for row in new.select("date_start").distinct().collect()]
    touched = F.col("date_start").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("date_start").isNull()
    changes = signed_changes(spark.read.schema(new.schema).parquet(stored).where(touched)).checkpoint()
    totals = changes.groupBy("account_id", "date_start").agg(
        F.sum("new_keys").alias("keys"), *[F.sum(f"{name}_change").cast(kind).alias(name) for name, (_, kind) in FIGURES.items()])
    for table, rows in (("rollup_changes", changes), ("account_daily_rollup", totals)):
        writer = rows.hint("rebalance", "date_start").write.mode("overwrite").partitionBy("date_start")
        writer.option("partitionOverwriteMode", "dynamic").parquet(f"{folder}/{table}")
    return changes


def stored_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """The roll-up as it stands: figures per account and day."""
    schema = "account_id string, date_start date, keys bigint, " + ", ".join(f"{n} {kind}" for n, (_, kind) in FIGURES.items())
    return spark.read.schema(schema).parquet(f"{warehouse_for(spark, landing)}/account_daily_rollup")


def update_daily_rollups(spark: SparkSession, landing: str) -> DataFrame:
    """Load all landed pages and return what each request changed per account and day."""
    return load_pages(spark, landing, src.insight_pages(spark, landing))
