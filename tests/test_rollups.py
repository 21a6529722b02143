"""The stored roll-up after any order of loads, against a full rebuild."""

from __future__ import annotations

from pyspark.sql import functions as F

from adspark.plans import performance, reports, rollups
from adspark.sources import landing as src


def _figures(rows, *columns):
    return sorted([tuple(float(r[c] or 0) if i > 1 else str(r[c]) for i, c in enumerate(("account_id", "date_start", *columns)))
                   for r in rows.collect()])


def test_rollup_follows_every_load(spark, data_dir, tmp_path):
    folder = str(tmp_path / "landing")
    for table in ("insight_pages", "report_specs"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{table}.parquet")).write.parquet(f"{folder}/{table}.parquet")
    pages = src.insight_pages(spark, folder)
    newer = F.col("request_id") % 3 == 0
    rollups.load_pages(spark, folder, pages.where(newer))
    rollups.load_pages(spark, folder, pages.where(~newer))
    columns = ("spend", "impressions", "clicks", "purchases", "revenue")
    expected = _figures(performance.account_daily_kpis(spark, folder), *columns)
    assert expected and _figures(rollups.stored_rollup(spark, folder), *columns) == expected

    again = rollups.load_pages(spark, folder, pages.where(newer))
    assert _figures(rollups.stored_rollup(spark, folder), *columns) == expected
    assert again.count() < rollups.update_daily_rollups(spark, folder).count()
    changes = rollups.update_daily_rollups(spark, folder)
    assert changes.agg(F.sum("new_keys")).first()[0] == reports.ad_insights(spark, folder, columns=()).count()
    sums = changes.groupBy("account_id", "date_start").agg(*[F.sum(f"{c}_change").alias(c) for c in columns])
    assert _figures(sums, *columns) == expected


def test_only_touched_days_are_written(spark, data_dir, tmp_path):
    folder = str(tmp_path / "landing")
    for table in ("insight_pages", "report_specs"):
        spark.read.parquet(str(data_dir / "sf0.001" / f"{table}.parquet")).write.parquet(f"{folder}/{table}.parquet")
    pages = src.insight_pages(spark, folder)
    rollups.load_pages(spark, folder, pages)
    files = lambda: {r[0]: r[1] for r in rollups.stored_rollup(spark, folder).select("date_start", F.input_file_name()).collect()}
    before = files()
    one = pages.where(F.size("data") > 0).orderBy("page_id").limit(1)
    days = {r.date_start for r in rollups.load_pages(spark, folder, one).collect()}
    assert days and {d for d, name in files().items() if name != before[d]} == days
