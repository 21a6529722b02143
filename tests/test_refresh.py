"""The full refresh: six tables with their declared widths, reject counts, and the same tables on a rerun."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from adspark.plans import ingest, reports
from adspark.session import WAREHOUSE_CONF, warehouse_for
from adspark.sources.pages import ingest_insight_pages

WIDTHS = {"ad_insights": 97, "adsets": 42, "ads": 36, "campaigns": 19, "ad_accounts": 18, "ad_dimensions": 14}


def _snapshot(spark, landing):
    base = warehouse_for(spark, landing)
    return {t: sorted(map(tuple, spark.read.parquet(f"{base}/{t}").collect()), key=repr) for t in WIDTHS}


def test_refresh_writes_six_tables_and_reruns_to_the_same_tables(spark, landing):
    previous = spark.conf.get(WAREHOUSE_CONF, None)
    spark.conf.set(WAREHOUSE_CONF, tempfile.mkdtemp(prefix="refresh-"))
    try:
        out = {r.table_name: r for r in ingest.refresh_all_reports(spark, landing).collect()}
        assert {t: r.columns for t, r in out.items()} == WIDTHS
        assert out["ad_insights"].rows == reports.ad_insights(spark, landing).count()
        assert out["campaigns"].rows == reports.campaigns_report(spark, landing).count()
        invalid = ingest_insight_pages(spark, landing).where(~F.col("valid")).count()
        assert out["ad_insights"].rejected == invalid
        first = _snapshot(spark, landing)
        # The parsed pages were staged for this run only.
        import os
        assert not [n for n in os.listdir(warehouse_for(spark, landing)) if n.startswith("_parsed_pages")]
        again = {r.table_name: r for r in ingest.refresh_all_reports(spark, landing).collect()}
        assert {t: r.rows for t, r in again.items()} == {t: r.rows for t, r in out.items()}
        assert _snapshot(spark, landing) == first
    finally:
        if previous is None:
            spark.conf.unset(WAREHOUSE_CONF)
        else:
            spark.conf.set(WAREHOUSE_CONF, previous)
