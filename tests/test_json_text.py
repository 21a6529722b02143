"""JSON text passes through unchanged but for white space."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from adspark.plans.nested import cleaned_json


def test_nested_fields_keep_text_that_is_not_json(spark):
    rows = spark.createDataFrame([('{"spend": 1.10, "targeting": "NaN"}',), ('{"spend": 2, "targeting": "{\\"n\\": 1E400}"}',)], "t string")
    assert [r[0] for r in rows.select(cleaned_json(F.col("t"), ("targeting",))).collect()] == [
        '{"spend":1.10,"targeting":"NaN"}', '{"spend":2,"targeting":{"n":1E400}}']
