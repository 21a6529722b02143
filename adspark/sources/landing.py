"""Readers for the landing tables, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas


def _read(spark: SparkSession, landing: str, name: str, ddl: str | None = None) -> DataFrame:
    reader = spark.read
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(f"{landing.rstrip('/')}/{name}.parquet")


def insight_pages(spark: SparkSession, landing: str) -> DataFrame:
    return _read(spark, landing, "insight_pages", schemas.INSIGHT_PAGES_DDL)


def ad_delivery(spark: SparkSession, landing: str) -> DataFrame:
    return _read(spark, landing, "ad_delivery", schemas.AD_DELIVERY_DDL)


def extract_requests(spark: SparkSession, landing: str) -> DataFrame:
    return _read(spark, landing, "extract_requests", schemas.EXTRACT_REQUESTS_DDL)


def api_failures(spark: SparkSession, landing: str) -> DataFrame:
    return _read(spark, landing, "api_failures", schemas.API_FAILURES_DDL)


def snapshots(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Entity snapshot tables: ad_accounts, ad_campaigns, ad_sets, ads."""
    return _read(spark, landing, name)
