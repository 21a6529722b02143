"""The standard reports with their nesting intact, as one JSON text per record."""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsontext import Number, compact, parse, whole_text
from ..functions.text import CONTROL_CHARS_RAW, clean_text
from ..operators.dedup import latest_per_key
from ..specs import load_specs
from . import reports

ENTITY_TABLES = {
    "ad_accounts_report": "ad_accounts", "campaigns_report": "ad_campaigns", "adsets_report": "ad_sets",
    "ad_summary_report": "ads",
}
JSON_TEXT_FIELDS = ("business", "targeting", "learning_stage_info", "recommendations")
"""Entity columns that hold JSON text, which become nested values."""

CONTROLS = re.compile(CONTROL_CHARS_RAW)


def clean_nested(value):
    """``value`` with every string in it composed, freed of control characters and trimmed; keys stay."""
    if isinstance(value, str) and not isinstance(value, Number):
        return CONTROLS.sub("", unicodedata.normalize("NFC", whole_text(value))).strip()
    if isinstance(value, dict):
        return {k: clean_nested(v) for k, v in value.items()}
    if isinstance(value, list):
        return [clean_nested(v) for v in value]
    return value


def _nested_or_text(text: str):
    try:
        return parse(text)
    except ValueError:
        return text


def cleaned_json(record: Column, json_fields: tuple[str, ...] = ()) -> Column:
    """Compact JSON text of ``record`` with cleaned strings; text in ``json_fields`` is nested first."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            record = parse(text)
            for name in json_fields:
                if isinstance(record.get(name), str) and not isinstance(record[name], Number):
                    record[name] = _nested_or_text(record[name])
            return compact(clean_nested(record))

        return texts.map(one)

    return clean(record)


def _record_key(columns: tuple[str, ...]) -> Column:
    return F.concat_ws(",", *[F.coalesce(clean_text(F.col(c).cast("string")), F.lit("")) for c in columns])


def nested_reports(spark: SparkSession, landing: str) -> DataFrame:
    """Every record of the account, campaign, ad set, ad and insights reports, unflattened.

    Entities are their newest snapshot with the spec's fields in order,
    without nulls. Insight records are the newest of their key and keep all
    keys and nulls. ``record_key`` joins the values of the spec's key.
    """
    specs = load_specs(spark, landing)
    parts = []
    for report, table in ENTITY_TABLES.items():
        spec = specs[report]
        rows = reports.latest_snapshots(spark, landing, table)
        fields = F.struct(*[F.col(f) for f in spec.fields if f in rows.columns])
        parts.append(rows.select(F.lit(report).alias("report_name"), _record_key(spec.key_columns).alias("record_key"),
                                 cleaned_json(F.to_json(fields), JSON_TEXT_FIELDS).alias("record")))
    keys = specs["ad_insights_report"].key_columns
    records = reports.valid_records(spark, landing).select(
        "fetched_at", "page_id", "position", "record", *[reports.field("v", k, "string").alias(k) for k in keys])
    records = records.select("fetched_at", "page_id", "position", "record", *[clean_text(k).alias(k) for k in keys])
    newest = latest_per_key(records, list(keys), ["fetched_at", "page_id", "position"])
    parts.append(newest.select(F.lit("ad_insights_report").alias("report_name"), _record_key(keys).alias("record_key"),
                               cleaned_json(F.col("record")).alias("record")))
    return reduce(DataFrame.unionByName, parts)
