"""Scoping a report: date range, relative date preset, account set, and dimension attributes."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.accounts import account_digits, normalize_account_id


def filter_time_range(df: DataFrame, since, until, date_column: str = "date_start") -> DataFrame:
    """Rows whose date lies in ``since``..``until``, both inclusive (pushed down to the scan)."""
    d = F.col(date_column)
    return df.where(d.between(F.lit(since).cast("date"), F.lit(until).cast("date")))


def preset_bounds(preset: str, as_of) -> tuple[Column, Column] | None:
    """Date bounds of a relative preset: ``last_Nd`` is the N whole days before ``as_of``.

    ``maximum`` (and no preset) has no bounds.
    """
    if preset in (None, "maximum"):
        return None
    m = re.fullmatch(r"last_(\d+)d", preset)
    if not m:
        raise ValueError(f"unknown date preset {preset!r}")
    n = int(m.group(1))
    ref = F.lit(as_of).cast("date")
    return F.date_sub(ref, n), F.date_sub(ref, 1)


def filter_date_preset(df: DataFrame, preset: str | None, as_of, date_column: str = "date_start") -> DataFrame:
    """Rows inside a relative date preset counted back from ``as_of``."""
    bounds = preset_bounds(preset, as_of)
    if bounds is None:
        return df
    return df.where(F.col(date_column).between(*bounds))


def filter_accounts(df: DataFrame, accounts: DataFrame, account_column: str = "account_id",
                    accounts_column: str = "account_id") -> DataFrame:
    """Rows of the given accounts. Both sides may spell ids as digits or ``act_<digits>``.

    A semi join: the account list only filters, it never multiplies rows,
    and adaptive execution broadcasts it when its runtime size is small.
    """
    wanted = accounts.select(account_digits(normalize_account_id(F.col(accounts_column))).alias("__acct")).where(
        F.col("__acct") != "").distinct()
    mine = account_digits(normalize_account_id(F.col(account_column)))
    return df.join(wanted, mine == wanted["__acct"], "left_semi")


def join_dimensions(fact: DataFrame, dims: DataFrame, key: str = "ad_id") -> DataFrame:
    """Add the dimension columns the fact table lacks, by ``key`` (a left join; fact rows are kept)."""
    extra = [c for c in dims.columns if c not in fact.columns]
    d = dims.select(F.col(key).alias("__key"), *extra)
    return fact.join(d, fact[key].eqNullSafe(d["__key"]), "left").drop("__key")
