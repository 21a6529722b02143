"""Arithmetic helpers shared by the roll-ups.

Sums skip NULLs and a sum over only NULLs stays NULL (Spark's ``sum``).
Ratios are recomputed from sums, never averaged, and are NULL when the
divisor is zero or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = "decimal(18,6)"


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double; NULL when ``den`` is 0 or either side is NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def dsum(c: Column | str) -> Column:
    """Decimal sum kept at decimal(18,6)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast(DECIMAL)


def micros_to_units(c: Column) -> Column:
    """Micro-units (bigint) to currency units as an exact decimal(18,6)."""
    return (c.cast("decimal(38,0)") / F.lit(1000000)).cast(DECIMAL)


def week_start(d: Column) -> Column:
    """The Sunday on or before date ``d`` (weeks run Sunday to Saturday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
