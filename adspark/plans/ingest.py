"""Landing of insight pages and the full refresh of every report table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import remove_own_folder, warehouse_for, write_table
from ..sources import landing as src
from ..sources.pages import INGEST_COLUMNS, ensure_session, page_records
from ..sources.pages import ingest_insight_pages as page_rows
from ..specs import load_specs
from . import extracts, reports


def quarantine(spark: SparkSession, landing: str, records: DataFrame | None = None) -> DataFrame:
    """Write the records that are not valid insight rows to table ``quarantine``; return the stored table.

    ``records`` is an already parsed copy of the pages; without it they are read and parsed.
    """
    rows = page_rows(spark, landing) if records is None else records.select(*INGEST_COLUMNS)
    return write_table(rows.where(~F.col("valid")), f"{warehouse_for(spark, landing)}/quarantine")


def ingest_insight_pages(spark: SparkSession, landing: str) -> DataFrame:
    """One row per landed record with its validity; invalid records go to table ``quarantine``."""
    quarantine(spark, landing)
    return page_rows(spark, landing)


def refresh_all_reports(spark: SparkSession, landing: str, parallel: int = 6) -> DataFrame:
    """Validate the requests, quarantine bad records and rebuild all six report tables.

    Each table goes to the ``table_name`` of its spec (both insights aliases
    load ``ad_insights``). Entity tables are fully rewritten and the
    insights table is upserted by key, so a rerun after a stop yields the
    same tables. The six builds are independent Spark jobs and are submitted
    together from ``parallel`` driver threads, so small tables do not leave
    the cluster idle while a large one runs. Returns one row per written
    table with rows, columns and rejected inputs (quarantined records for
    insights, rejected requests of the report otherwise).
    """
    from concurrent.futures import ThreadPoolExecutor

    specs = load_specs(spark, landing)
    checked = extracts.validate_extract_requests(spark, landing)
    rejected = {r["report_name"]: r["n"] for r in
                checked.where(~F.col("valid")).groupBy("report_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    # The pages are parsed once, into a staging table of this run that the fact, dimension and
    # quarantine builds all read; the folder is removed when the builds are done.
    ensure_session(spark)
    staged = f"{warehouse_for(spark, landing)}/_parsed_pages-{uuid.uuid4().hex[:12]}"
    records = write_table(page_records(src.insight_pages(spark, landing)), staged)
    builders = {
        "ad_accounts_report": reports.build_accounts_report,
        "campaigns_report": reports.build_campaigns_report,
        "adsets_report": reports.build_adsets_report,
        "ad_summary_report": reports.build_ad_summary_report,
        "ad_dimensions_report": lambda s, path: reports.build_ad_dimensions(s, path, records),
        "ad_insights_report": lambda s, path: reports.build_ad_insights(s, path, records),
    }

    def run(item):
        name, build = item
        table = specs[name].table_name
        df = build(spark, landing)
        written = spark.read.parquet(f"{warehouse_for(spark, landing)}/{table}").count()
        if name == "ad_insights_report":
            rej = quarantine(spark, landing, records).count()
        else:
            rej = rejected.get(name, 0)
        return table, written, len(df.columns), int(rej)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            out = list(pool.map(run, builders.items()))
    finally:
        remove_own_folder(spark, staged)
    return spark.createDataFrame(out, "table_name string, rows bigint, columns int, rejected bigint")
