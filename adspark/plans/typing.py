"""Typing of report columns: API text to Spark types, with bad values as NULL.

A typed report can optionally be finished by filling NULLs by column type
and by dropping rows without impressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import clean_text

DECIMAL = "decimal(18,6)"
# API timestamps look like 2025-01-31T23:59:59+0000.
API_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ssZ"


def as_money(c: Column) -> Column:
    """Money text in minor units to bigint, unit unchanged."""
    return c.try_cast("bigint")


def as_count(c: Column) -> Column:
    """Count text to bigint; '12.0' is accepted, other text gives NULL."""
    return F.coalesce(c.try_cast("bigint"), c.try_cast("decimal(38,6)").try_cast("bigint"))


def as_decimal(c: Column) -> Column:
    return c.try_cast(DECIMAL)


def as_api_time(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(API_TIME_FORMAT))


def as_date(c: Column) -> Column:
    return c.try_cast("date")


def convert(kind: str, c: Column) -> Column:
    """Apply one column kind to raw input ``c``."""
    if kind == "string":
        return clean_text(c)
    if kind == "money":
        return as_money(c)
    if kind == "count":
        return as_count(c)
    if kind == "decimal":
        return as_decimal(c)
    if kind == "time":
        return as_api_time(c)
    if kind == "date":
        return as_date(c)
    if kind == "string_list":
        return F.transform(c, lambda x: clean_text(x))
    if kind in ("int", "double", "boolean", "timestamp"):
        return c.cast(kind)
    raise ValueError(f"unknown column kind {kind!r}")


SQL_TYPE = {
    "string": "string", "money": "bigint", "count": "bigint", "decimal": DECIMAL, "time": "timestamp",
    "date": "date", "string_list": "array<string>", "int": "int", "double": "double",
    "boolean": "boolean", "timestamp": "timestamp",
}


def convert_sql(kind: str, expr: str) -> str:
    """``convert`` as Spark SQL text over the SQL expression ``expr``."""
    from ..functions.text import clean_text_sql

    if kind == "string":
        return clean_text_sql(expr)
    if kind == "money":
        return f"try_cast({expr} AS bigint)"
    if kind == "count":
        return f"coalesce(try_cast({expr} AS bigint), try_cast(try_cast({expr} AS decimal(38,6)) AS bigint))"
    if kind == "decimal":
        return f"try_cast({expr} AS {DECIMAL})"
    if kind == "time":
        return f"try_to_timestamp({expr}, '{API_TIME_FORMAT.replace(chr(39), chr(92) + chr(39))}')"
    if kind == "date":
        return f"try_cast({expr} AS date)"
    raise ValueError(f"no SQL form for column kind {kind!r}")


# --- optional finishing of a typed report ------------------------------------------------

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_DATETIME = (T.DateType, T.TimestampType, T.TimestampNTZType)


def fill_missing(df: DataFrame, numeric=None, datetime=None, text=None) -> DataFrame:
    """Replace NULLs by column type: numbers, dates and times, and strings.

    A kind whose value is None is left as it is. Nested and other columns
    are never filled. It is a plain projection, so it adds no shuffle.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        dt = f.dataType
        if numeric is not None and isinstance(dt, _NUMERIC):
            c = F.coalesce(c, F.lit(numeric).cast(dt))
        elif datetime is not None and isinstance(dt, _DATETIME):
            c = F.coalesce(c, F.lit(datetime).cast(dt))
        elif text is not None and isinstance(dt, T.StringType):
            c = F.coalesce(c, F.lit(text))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def drop_zero_impressions(df: DataFrame, column: str = "impressions") -> DataFrame:
    """Drop rows whose impressions are zero, whether held as a number or as text ("0", " 0.0 ").

    A NULL or unreadable value is not known to be zero, so its row is kept.
    """
    value = F.trim(F.col(column).cast("string")).try_cast("decimal(38,6)")
    return df.where(value.isNull() | (value != 0))
