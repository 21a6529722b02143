"""Shifts between extracts against distributions compared value by value."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

from adspark.plans import comparisons

from .compare import duck


def _plain(folder):
    pages, first = {}, {}
    for request, account, no, fetched, page, data in duck(folder).sql(
            "SELECT request_id, account_id, page_no, fetched_at, page_id, data FROM insight_pages").fetchall():
        first[request] = min(first.get(request, (account, fetched)), (account, fetched))
        if (request, no) not in pages or (fetched, page) > pages[request, no][:2]:
            pages[request, no] = (fetched, page, data)
    records = {r: [] for r in first}
    for (request, _), (_, _, data) in pages.items():
        for text in data:
            try:
                record = json.loads(text)
            except ValueError:
                continue
            if isinstance(record, dict):
                records[request].append(record)

    def number(value):
        try:
            return float(Decimal(str(value)))
        except InvalidOperation:
            return None

    out, last = {}, {}
    for request in sorted(first, key=lambda r: (first[r], r)):
        for metric in comparisons.METRICS:
            values = [v for v in (number(r.get(metric)) for r in records[request]) if v is not None]
            before = last.get((first[request][0], metric))
            shift = None
            if values and before:
                share = lambda of, x: sum(v <= x for v in of) / len(of)
                shift = max(abs(share(values, x) - share(before, x)) for x in {*values, *before})
            out[request, metric] = (len(records[request]), len(values), min(values, default=None), max(values, default=None), shift)
            last[first[request][0], metric] = values
    return out


def test_shifts_equal_plain_comparison(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    expected = _plain(folder)
    rows = comparisons.metric_shifts(spark, folder).collect()
    assert len(rows) == len(expected) and any(e[4] for e in expected.values())
    for r in rows:
        records, filled, lowest, highest, shift = expected[r.request_id, r.metric]
        assert (r.records, r.filled) == (records, filled)
        assert [None if v is None else round(float(v), 6) for v in (r.lowest, r.highest)] == [
            None if v is None else round(v, 6) for v in (lowest, highest)]
        assert (r.shift is None) == (shift is None) and (shift is None or abs(r.shift - shift) <= 0.02), (r, shift)
