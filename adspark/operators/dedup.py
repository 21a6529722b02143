"""Keep the newest row per key.

Snapshot logs and re-pulled extracts repeat keys. ``latest_per_key`` keeps,
for every key, the row with the greatest ordering tuple. It is an
aggregation (``max_by`` over a struct), not a window: Spark combines rows
map-side before the shuffle, so a key that repeats very often (a hot
account, a heavily re-pulled ad) does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Ties on the whole ordering tuple must be exact copies (as promised for
    snapshot logs); the result is then the same whichever copy is kept.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    rank = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order_cols)])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), rank).alias("__row"))
    return agg.select(*keys, "__row.*").select(*df.columns)
