"""The paging API reader against a scripted test double (all responses are made up for the test)."""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle

from adspark.sources.api import Response, scan_report_api
from adspark.specs import INSIGHTS_SPEC, load_specs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BASE = "https://api.example.invalid"


def _page(records, next_url=None, total=None):
    body = {"data": records, "paging": {"next": next_url} if next_url else {}, "summary": {"total_count": total}}
    return Response(200, json.dumps(body))


class Scripted:
    """Answers each request's calls in order from a fixed script; counts calls per request."""

    def __init__(self, script):
        self.script = script
        self.calls = {}

    def __call__(self, request, url):
        rid = request["request_id"]
        n = self.calls.get(rid, 0)
        self.calls[rid] = n + 1
        return self.script[rid][min(n, len(self.script[rid]) - 1)]


SCRIPT = {
    # Three pages; the middle one is empty but links on, so the scan goes on.
    1: [_page([{"ad_id": "1"}], f"{BASE}/p2", 2), _page([], f"{BASE}/p3", 2), _page([{"ad_id": "2"}], None, 2)],
    # Throttled once, then answered.
    2: [Response(429, json.dumps({"error": {"code": 17}}), retry_after="1"), _page([{"ad_id": "3"}])],
    # An expired token is not retried.
    3: [Response(400, json.dumps({"error": {"code": 190}}))],
    # A server error that persists past the attempt limit.
    4: [Response(500, "oops")],
    # A dropped connection, then an answer.
    5: [Response(None, transport_error="Connection reset by peer"), _page([{"ad_id": "5"}])],
}


def test_reader_pages_retries_and_gives_up(spark):
    reqs = spark.createDataFrame(
        [(i, "ad_insights_report", "act_1", None, None) for i in SCRIPT],
        "request_id bigint, report_name string, account_id string, since date, until date")
    waits = []
    pages = scan_report_api(reqs, Scripted(SCRIPT), {"ad_insights_report": INSIGHTS_SPEC}, BASE,
                            sleep=waits.append).collect()
    by_req = {}
    for p in sorted(pages, key=lambda p: (p.request_id, p.page_no)):
        by_req.setdefault(p.request_id, []).append(p)
    assert [len(p.data) for p in by_req[1]] == [1, 0, 1]
    assert [p.page_no for p in by_req[1]] == [1, 2, 3]
    assert all(p.ok for p in by_req[1]) and by_req[1][-1].paging.next is None
    assert [(p.ok, p.attempts, json.loads(p.data[0])["ad_id"]) for p in by_req[2]] == [(True, 2, "3")]
    assert [(p.ok, p.failure_class, p.attempts) for p in by_req[3]] == [(False, "auth", 1)]
    assert [(p.ok, p.failure_class, p.attempts) for p in by_req[4]] == [(False, "transient", 3)]
    assert [(p.ok, p.attempts) for p in by_req[5]] == [(True, 2)]


class FailsOnce:
    """Round-aware double: requests divisible by 3 are refused (expired token), even ones fail their
    first call with a server error and then answer, the rest answer at once. A marker file per
    request records the first call, since each round runs in a job of its own."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, request, url):
        import os

        rid = int(request["request_id"])
        if rid % 3 == 0:
            return Response(400, json.dumps({"error": {"code": 190}}))
        marker = os.path.join(self.folder, str(rid))
        if rid % 2 == 0 and not os.path.exists(marker):
            open(marker, "w").close()
            return Response(503, "busy")
        return _page([{"ad_id": str(rid)}])


def test_rerun_retries_until_done_and_gives_up_on_auth(spark, landing):
    import tempfile

    from adspark.plans import extracts
    from adspark.plans.rerun import rerun_failed_extracts

    planned = {r.request_id for r in extracts.retry_candidates(spark, landing).where("rerun").collect()}
    assert planned
    fetch, specs = FailsOnce(tempfile.mkdtemp(prefix="rerun-")), load_specs(spark, landing)
    out = rerun_failed_extracts(spark, landing, lambda requests, rnd: scan_report_api(
        requests, fetch, specs, BASE, max_attempts=1)).where("outcome <> 'landed'").collect()
    got = {r.request_id: (r["round"], r.outcome) for r in out}
    assert got == {rid: (1, "given_up") if rid % 3 == 0 else (2 if rid % 2 == 0 else 1, "completed") for rid in planned}
    assert all((r.error is None) == (r.outcome == "completed") for r in out)
