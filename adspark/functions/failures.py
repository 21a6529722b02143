"""Classification of failed API attempts and the wait before a retry.

The first matching class applies:

* auth: HTTP 401, or API error code 10, 102, 190, 200, 2500;
* rate_limit: HTTP 429, or code 4, 17, 32, 613, 80000-80006, 80008, 80009, 80014;
* transient: ``is_transient`` set, HTTP 500, 502, 503, 504, or code 1, 2;
* transient: no HTTP status, and the transport error text (lower-cased)
  contains one of the phrases in ``TRANSIENT_PHRASES``;
* fatal: anything else.

Rate limits and transient errors are retryable. The wait is
``min(2^attempt, 30)`` seconds (attempts count from 0), 60 for rate
limits, replaced by a positive numeric ``Retry-After``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Error codes and HTTP statuses of each class.
AUTH_CODES = (10, 102, 190, 200, 2500)
RATE_LIMIT_CODES = (4, 17, 32, 613, 80000, 80001, 80002, 80003, 80004, 80005, 80006, 80008, 80009, 80014)
TRANSIENT_CODES = (1, 2)
TRANSIENT_STATUSES = (500, 502, 503, 504)
# Transport-error phrases that mark a transient failure.
TRANSIENT_PHRASES = (
    "internal error", "rate exceeded", "quota exceeded", "timeout", "temporary failure",
    "service unavailable", "connection aborted", "connection reset", "connection refused",
    "connection error", "temporarily unavailable", "too many requests",
)
MAX_BACKOFF_SECONDS = 30
RATE_LIMIT_WAIT_SECONDS = 60


def error_fields(body: Column) -> tuple[Column, Column]:
    """``(code, is_transient)`` from a JSON error envelope; NULLs when the body is not a JSON object."""
    v = F.when(body.rlike("^[ \\t\\n\\r]*\\{"), F.try_parse_json(body))
    code = F.try_variant_get(v, "$.error.code", "int")
    transient = F.try_variant_get(v, "$.error.is_transient", "boolean")
    return code, transient


def failure_class(status: Column, code: Column, is_transient: Column, transport_error: Column) -> Column:
    text = F.lower(transport_error)
    phrase = F.lit(False)
    for p in TRANSIENT_PHRASES:
        phrase = phrase | F.coalesce(F.contains(text, F.lit(p)), F.lit(False))
    return (
        F.when((status == 401) | code.isin(*AUTH_CODES), "auth")
        .when((status == 429) | code.isin(*RATE_LIMIT_CODES), "rate_limit")
        .when(F.coalesce(is_transient, F.lit(False)) | status.isin(*TRANSIENT_STATUSES) | code.isin(*TRANSIENT_CODES),
              "transient")
        .when(status.isNull() & phrase, "transient")
        .otherwise("fatal")
    )


def is_retryable(cls: Column) -> Column:
    return cls.isin("rate_limit", "transient")


def wait_seconds(cls: Column, attempt: Column, retry_after: Column) -> Column:
    """Seconds to wait before the next attempt; NULL when the failure is not retryable."""
    backoff = F.least(F.pow(F.lit(2.0), attempt.cast("double")), F.lit(float(MAX_BACKOFF_SECONDS)))
    base = F.when(cls == "rate_limit", F.lit(float(RATE_LIMIT_WAIT_SECONDS))).otherwise(backoff)
    number = F.regexp_extract(F.trim(retry_after), r"^[0-9]+(\.[0-9]+)?$", 0)  # a date, 5d or NaN is no number
    hint = number.try_cast("double")
    chosen = F.when(hint > 0, hint).otherwise(base)
    return F.when(is_retryable(cls), chosen)


def classify_py(status: int | None, code: int | None, is_transient: bool | None,
                transport_error: str | None) -> str:
    """The same classification for one failed call inside a task (the API reader)."""
    text = (transport_error or "").lower()
    if status == 401 or code in AUTH_CODES:
        return "auth"
    if status == 429 or code in RATE_LIMIT_CODES:
        return "rate_limit"
    if is_transient or status in TRANSIENT_STATUSES or code in TRANSIENT_CODES:
        return "transient"
    if status is None and any(p in text for p in TRANSIENT_PHRASES):
        return "transient"
    return "fatal"


def wait_py(cls: str, attempt: int, retry_after: str | None) -> float | None:
    """Seconds before the next attempt, or None when the failure is not retryable."""
    if cls not in ("rate_limit", "transient"):
        return None
    number = re.fullmatch(r"[0-9]+(\.[0-9]+)?", (retry_after or "").strip())
    hint = float(number[0]) if number else 0.0
    if hint > 0:
        return hint
    if cls == "rate_limit":
        return float(RATE_LIMIT_WAIT_SECONDS)
    return float(min(2 ** attempt, MAX_BACKOFF_SECONDS))
