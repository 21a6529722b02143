"""Repeated byte strings against a plain search of all windows."""

from __future__ import annotations

import random

import pytest

from adspark.llm import repeats, suffix_dedup


def _plain(rows: list[tuple], length: int) -> list[tuple]:
    key = lambda i: (i is None, i or 0)
    first: dict[bytes, tuple] = {}
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - length + 1):
            window = data[s:s + length]
            first[window] = min(first.get(window, key(i)), key(i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if first[data[s:s + length]] < key(i):
                gone[s:s + length] = b"\1" * length
        out.append((i, len(data), gone.count(1), len([x for x in bytes(gone).split(b"\0") if x]),
                    bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [50, 12])
@pytest.mark.parametrize("group_bytes", [700, 1 << 20])
def test_equals_plain_search(make_docs, odd_texts, monkeypatch, length, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    rows = [*enumerate(odd_texts), (2, odd_texts[0]), (None, odd_texts[41]), (None, odd_texts[3]), (7, odd_texts[7])]
    docs = make_docs([(i, t, "s") for i, t in rows])
    got = suffix_dedup.remove_repeats(docs, length=length).collect()
    assert sorted([(r.doc_id, r.n_bytes, sum(x.stop - x.start for x in r.removed), len(r.removed), bytes(r.kept))
                   for r in got], key=str) == _plain(rows, length)


def test_long_texts_span_chunks(make_docs):
    rng = random.Random(3)
    first = "".join(rng.choices("abcdefgh \n", k=suffix_dedup.CHUNK + 500))
    second = "y" * 70 + first[suffix_dedup.CHUNK - 60:suffix_dedup.CHUNK + 90] + "y" * 60
    rows = [(0, first, "s"), (1, second, "s"), (2, first, "s")]
    got = suffix_dedup.remove_repeats(make_docs(rows)).collect()
    assert sorted([(r.doc_id, r.n_bytes, sum(x.stop - x.start for x in r.removed), len(r.removed), bytes(r.kept))
                   for r in got], key=str) == _plain([r[:2] for r in rows], 50)


def test_empty_table(make_docs):
    assert suffix_dedup.remove_repeats(make_docs([None]).limit(0)).count() == 0
