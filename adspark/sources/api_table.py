"""Reports of the advertising API as tables that Spark can filter.

After ``register_report_table(spark, fetch, base_url)``,
``spark.read.format("ad_report").load()`` has one row per record that the API
returns. A ``where`` on ``account_id`` and ``date_start`` turns into request
parameters: only the accounts and days asked for are requested, in one task
per account and calendar month.

``adspark.plans.sync.insights_from_api`` gives the same rows the columns and
types of the daily insights report.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In, InputPartition, LessThan,
    LessThanOrEqual,
)

from ..specs import INSIGHTS_SPEC, ReportSpec
from .api import MAX_ATTEMPTS, Response, read_pages

SCHEMA = "account_id string, date_start date, page_no int, position int, fetched_at timestamp, record string"
DAY = dt.timedelta(days=1)


@dataclass
class Window(InputPartition):
    """One extract: an account and, if the query limits both ends, its dates."""

    account: str | None
    since: dt.date | None = None
    until: dt.date | None = None


def month_windows(since: dt.date, until: dt.date) -> Iterator[tuple[dt.date, dt.date]]:
    """The range cut at the ends of calendar months."""
    while since <= until:
        last = since.replace(day=calendar.monthrange(since.year, since.month)[1])
        yield since, min(last, until)
        since = last + DAY


class ReportReader(DataSourceReader):
    """Plans the requests from the query's filters and pages through them in the tasks."""

    def __init__(self, fetch: Callable[[dict, str], Response], base_url: str, spec: ReportSpec,
                 accounts: Iterable[str] | None):
        self.fetch, self.base_url, self.spec = fetch, base_url, spec
        self.accounts = None if accounts is None else set(accounts)
        self.since = self.until = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Narrow the requests; Spark still checks every filter on the returned rows."""
        for f in filters:
            column = getattr(f, "attribute", None)
            if column == ("account_id",) and isinstance(f, (EqualTo, In)):
                wanted = set(f.value) if isinstance(f, In) else {f.value}
                self.accounts = wanted if self.accounts is None else self.accounts & wanted
            elif column == ("date_start",):
                if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    first = f.value + DAY if isinstance(f, GreaterThan) else f.value
                    self.since = max(first, self.since or first)
                if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                    last = f.value - DAY if isinstance(f, LessThan) else f.value
                    self.until = min(last, self.until or last)
        return filters

    def partitions(self) -> Sequence[InputPartition]:
        if self.accounts is None:
            raise ValueError("name the accounts: filter on account_id or set the option 'accounts'")
        spans = [(None, None)]
        if self.since is not None:
            spans = list(month_windows(self.since, self.until or dt.datetime.now(dt.timezone.utc).date()))
        return [Window(a, *span) for a in sorted(self.accounts - {None}) for span in spans] or [Window(None)]

    def read(self, partition: Window) -> Iterator[tuple]:
        if partition.account is None:  # the filters leave nothing to request
            return
        account = partition.account
        request = {"request_id": 0, "report_name": self.spec.report_name, "since": partition.since,
                   "until": partition.until, "account_id": "act_" + account.removeprefix("act_")}
        for page in read_pages(request, self.fetch, self.spec, self.base_url, max_attempts=MAX_ATTEMPTS):
            if not page["ok"]:
                raise RuntimeError(f"{account}, page {page['page_no']}: {page['failure_class']}: {page['error']}")
            for position, text in enumerate(page["data"], 1):
                yield (account, _day(text), page["page_no"], position, page["fetched_at"].to_pydatetime(), text)


def _day(record: str) -> dt.date | None:
    value = json.loads(record)
    try:
        return dt.date.fromisoformat(value["date_start"])
    except (KeyError, TypeError, ValueError):
        return None


def register_report_table(spark: SparkSession, fetch: Callable[[dict, str], Response], base_url: str,
                          spec: ReportSpec = INSIGHTS_SPEC, name: str = "ad_report") -> None:
    """Make the report readable as ``spark.read.format(name)``.

    The option ``accounts`` (comma-separated ids) names the accounts of
    queries that don't filter on ``account_id``. Ids are returned as they were
    asked for. Without a lower bound on ``date_start`` the report's date
    preset applies. A request that fails for good fails the query: a table
    with missing rows would look complete. The token stays inside ``fetch``.
    """

    class ReportTable(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            listed = self.options.get("accounts")
            accounts = None if listed is None else [a.strip() for a in listed.split(",") if a.strip()]
            return ReportReader(fetch, base_url, spec, accounts)

    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ReportTable)
