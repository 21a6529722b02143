"""Reading reports from the advertising API, paging until the last page.

``scan_report_api`` turns a DataFrame of extract requests into landed pages
(the ``insight_pages`` shape). The requests are spread over tasks and each
task pages through its requests itself (``mapInPandas``), following
``paging.next`` until it is absent; an empty page with a next link does not
end the scan. Failed calls are classified like ``retry_plan`` does: rate
limits and transient errors are retried with back-off up to the attempt
limit, then the request is given up with its last error recorded on a row
of its own. A retry repeats only the failed page.

The HTTP call is a function passed in (``fetch``), so the same reader runs
against the live API (``http_fetch``), a recorded set of responses, or a
test double. Tokens stay inside that function; they never appear in
options, plans or landed URLs.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame

from ..functions.failures import classify_py, wait_py
from ..specs import ReportSpec


API_VERSION = "v25.0"
PAGE_SIZE = 200
MAX_ATTEMPTS = 3

PAGE_SCHEMA = (
    "request_id bigint, report_name string, account_id string, page_no int, fetched_at timestamp, "
    "data array<string>, paging struct<next: string>, summary struct<total_count: bigint>, "
    "ok boolean, attempts int, failure_class string, error string"
)


@dataclass
class Response:
    """One API call's outcome: HTTP status (None for a transport error), body text and retry hint."""

    status: int | None
    body: str | None = None
    retry_after: str | None = None
    transport_error: str | None = None


def request_url(base_url: str, account: str, spec: ReportSpec, since=None, until=None,
                page_size: int = PAGE_SIZE) -> str:
    """First-page URL of one extract: fields comma-joined, JSON-encoded ranges and breakdowns."""
    params = {"fields": ",".join(f for f in spec.fields if f not in spec.breakdowns), "limit": str(page_size)}
    if spec.uses_time_range and since is not None and until is not None:
        params["time_range"] = json.dumps({"since": str(since), "until": str(until)})
    elif spec.params.get("date_preset"):
        params["date_preset"] = spec.params["date_preset"]
    if spec.params.get("level"):
        params["level"] = spec.params["level"]
    if spec.params.get("time_increment"):
        params["time_increment"] = spec.params["time_increment"]
    if spec.breakdowns:
        params["breakdowns"] = json.dumps(list(spec.breakdowns))
    if spec.params.get("action_breakdowns"):
        params["action_breakdowns"] = json.dumps(list(spec.params["action_breakdowns"]))
    endpoint = spec.params.get("endpoint") or "insights"
    return f"{base_url.rstrip('/')}/{API_VERSION}/{account}/{endpoint}?{urllib.parse.urlencode(params)}"


def http_fetch(token: str, timeout: float = 180.0) -> Callable[[dict, str], Response]:
    """A fetch function for the live API (GET with a bearer token)."""

    def fetch(request: dict, url: str) -> Response:
        req = urllib.request.Request(url, headers={"Authorization": f"Bearer {token}"})
        try:
            with urllib.request.urlopen(req, timeout=timeout) as resp:
                return Response(resp.status, resp.read().decode("utf-8"), resp.headers.get("Retry-After"))
        except urllib.error.HTTPError as err:
            return Response(err.code, err.read().decode("utf-8", "replace"), err.headers.get("Retry-After"))
        except (urllib.error.URLError, OSError) as err:
            return Response(None, transport_error=str(err))

    return fetch


def _error_fields(body: str | None) -> tuple[int | None, bool | None]:
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        return None, None
    if not isinstance(doc, dict) or not isinstance(doc.get("error"), dict):
        return None, None
    err = doc["error"]
    code = err.get("code") if isinstance(err.get("code"), int) else None
    transient = err.get("is_transient") if isinstance(err.get("is_transient"), bool) else None
    return code, transient


def _body(resp: Response) -> dict | None:
    """The answer's JSON object if it holds a page of records."""
    if resp.status != 200:
        return None
    try:
        body = json.loads(resp.body or "")
    except ValueError:
        return None
    return body if isinstance(body, dict) and isinstance(body.get("data"), list) else None


def _call(fetch, request: dict, url: str, max_attempts: int, sleep) -> tuple[dict | None, Response, str | None, int]:
    """Call ``url`` until it is answered or given up: page, last response, failure class and attempts."""
    attempt = 0
    while True:
        resp = fetch(request, url)
        body = _body(resp)
        attempt += 1
        if body is not None:
            return body, resp, None, attempt
        cls = "fatal" if resp.status == 200 else classify_py(resp.status, *_error_fields(resp.body), resp.transport_error)
        wait = wait_py(cls, attempt - 1, resp.retry_after)
        if wait is None or attempt >= max_attempts:
            return None, resp, cls, attempt
        sleep(wait)


def read_pages(request: dict, fetch: Callable[[dict, str], Response], spec: ReportSpec, base_url: str,
               page_size: int = PAGE_SIZE, max_attempts: int = MAX_ATTEMPTS,
               sleep: Callable[[float], None] = time.sleep) -> Iterator[dict]:
    """The pages of one request in order, ended by the last page or by a row with the failure."""
    url = request_url(base_url, request["account_id"], spec, request.get("since"), request.get("until"), page_size)
    page_no = 1
    while url:
        body, resp, cls, attempts = _call(fetch, request, url, max_attempts, sleep)
        page = {"request_id": request["request_id"], "report_name": request["report_name"],
                "account_id": request["account_id"], "page_no": page_no, "fetched_at": pd.Timestamp.now(tz="UTC"),
                "data": None, "paging": None, "summary": None, "ok": body is not None, "attempts": attempts,
                "failure_class": cls, "error": None}
        if body is None:
            yield page | {"error": resp.transport_error or resp.body or ""}
            return
        paging, summary = (body[k] if isinstance(body.get(k), dict) else {} for k in ("paging", "summary"))
        url = paging.get("next")
        yield page | {"data": [json.dumps(r, ensure_ascii=False) for r in body["data"]], "paging": {"next": url},
                      "summary": {"total_count": summary.get("total_count")}}
        page_no += 1


def scan_report_api(requests: DataFrame, fetch: Callable[[dict, str], Response], specs: dict[str, ReportSpec],
                    base_url: str, page_size: int = PAGE_SIZE,
                    max_attempts: int = MAX_ATTEMPTS, sleep: Callable[[float], None] = time.sleep,
                    partitions: int | None = None) -> DataFrame:
    """Landed pages for every request of ``requests`` (request_id, report_name, account_id, since, until).

    The requests are spread over ``partitions`` tasks, by default one per
    core of the cluster. Fewer tasks spare the API quota, which all share.
    """
    reqs = requests.select("request_id", "report_name", "account_id", "since", "until")
    reqs = reqs.repartition(partitions or requests.sparkSession.sparkContext.defaultParallelism, "request_id")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                spec = specs[request["report_name"]]
                for page in read_pages(request, fetch, spec, base_url, page_size, max_attempts, sleep):
                    yield pd.DataFrame([page])

    return reqs.mapInPandas(scan, PAGE_SCHEMA)
