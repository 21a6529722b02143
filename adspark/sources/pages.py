"""Insight pages: from landed page envelopes to one row per record.

A landed page is one API response: ``data`` holds the records as JSON text,
``paging.next`` links the following page and ``summary.total_count`` gives
the API's own record count. ``page_records`` explodes pages into records
(narrow: no shuffle) and parses each record once into a VARIANT, from which
every later step reads its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..specs import RECORD_REQUIRED
from . import landing

# A record must be a JSON object: optional JSON white space, then '{'.
_OBJECT_START = "^[ \\t\\n\\r]*\\{"


def ensure_session(spark: SparkSession) -> None:
    """Session settings the record parsing relies on.

    Days and hours are UTC, and a JSON object that repeats a key keeps its
    last value (as the API's JSON decoding does) instead of failing to parse.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def json_path(key: str) -> str:
    """JSON path that selects one top-level key, whatever characters it has."""
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def field(v: Column | str, key: str, typ: str = "variant") -> Column:
    """Field ``key`` of a parsed record, cast to ``typ``; NULL when absent or not castable."""
    vc = F.col(v) if isinstance(v, str) else v
    return F.try_variant_get(vc, json_path(key), typ)


def present(v: Column | str, key: str) -> Column:
    """True when ``key`` is present in the record and not JSON null."""
    x = field(v, key)
    return x.isNotNull() & ~F.is_variant_null(x)


def struct_fields(v: Column | str, fields: dict[str, str]) -> Column:
    """Cast a parsed record to a struct of ``fields`` (name -> type) in one pass.

    Each field is NULL when absent or not castable, independently of the others.
    """
    vc = F.col(v) if isinstance(v, str) else v
    ddl = ", ".join(f"`{name}`: {typ}" for name, typ in fields.items())
    return F.try_variant_get(vc, "$", f"struct<{ddl}>")


def page_records(pages: DataFrame) -> DataFrame:
    """One row per element of ``data`` with its page metadata and parse result.

    Columns: page metadata, ``position`` (1-based index in ``data``),
    ``record`` (text unchanged), ``v`` (VARIANT, NULL unless the text is a
    JSON object), ``valid`` and ``reject_reason`` ('unparseable' or
    'missing_key'). Empty ``data`` gives no rows; nothing is dropped.
    """
    exploded = pages.select(
        "page_id", "request_id", "report_name", "account_id", "fetched_at", "page_no",
        F.posexplode(_parsed_elements(F.col("data"))).alias("pos0", "e"),
    )
    return exploded.select(
        "page_id", (F.col("pos0") + 1).cast("int").alias("position"), "request_id", "report_name",
        "account_id", "fetched_at", "page_no", F.col("e.record").alias("record"), F.col("e.v").alias("v"),
        F.col("e.reject_reason").isNull().alias("valid"), F.col("e.reject_reason").alias("reject_reason"),
    )


def _parsed_elements(data: Column) -> Column:
    """Each element of ``data`` with its parse result and reject reason.

    The parse happens inside the array, before the explode: a filter on
    validity then reads a generated column and cannot be pushed below the
    parse, so every record is parsed exactly once (an expression-level
    parse would be inlined into each of the filter's key checks).
    """
    parsed = F.transform(data, lambda r: F.struct(
        r.alias("record"), F.when(r.rlike(_OBJECT_START), F.try_parse_json(r)).alias("v")))
    keyed = F.transform(parsed, lambda e: F.struct(
        e["record"].alias("record"), e["v"].alias("v"),
        struct_fields(e["v"], {k: "variant" for k in RECORD_REQUIRED}).alias("k")))

    def reason(e: Column) -> Column:
        has_keys = F.lit(True)
        for k in RECORD_REQUIRED:
            x = e["k"][k]
            has_keys = has_keys & x.isNotNull() & ~F.is_variant_null(x)
        return F.when(e["v"].isNull(), F.lit("unparseable")).when(~has_keys, F.lit("missing_key"))

    return F.transform(keyed, lambda e: F.struct(
        e["record"].alias("record"), e["v"].alias("v"), reason(e).alias("reject_reason")))


# Columns of the ingested record table, in order.
INGEST_COLUMNS = ("page_id", "position", "request_id", "account_id", "fetched_at", "record", "valid", "reject_reason")


def ingest_insight_pages(spark: SparkSession, landing_path: str) -> DataFrame:
    """Landed insight pages as one row per record element, with validity flags."""
    ensure_session(spark)
    return page_records(landing.insight_pages(spark, landing_path)).select(*INGEST_COLUMNS)


def object_records(spark: SparkSession, landing_path: str) -> DataFrame:
    """Records that parse as JSON objects (valid or not), with page metadata."""
    ensure_session(spark)
    return page_records(landing.insight_pages(spark, landing_path)).where(F.col("v").isNotNull())


def valid_records(spark: SparkSession, landing_path: str) -> DataFrame:
    """Records usable as insight rows: JSON objects with every key field present."""
    ensure_session(spark)
    return page_records(landing.insight_pages(spark, landing_path)).where("valid")
