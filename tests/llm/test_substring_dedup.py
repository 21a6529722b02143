"""Repeated word passages against a plain search of all windows."""

from __future__ import annotations

import re

import pytest

from adspark.llm import repeats, substring_dedup


def _plain(rows: list[tuple], length: int) -> list[tuple]:
    key = lambda i: (i is None, i or 0)
    cut = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first: dict[tuple, tuple] = {}
    for i, words in cut:
        for s in range(len(words) - length + 1):
            window = tuple(words[s:s + length])
            first[window] = min(first.get(window, key(i)), key(i))
    out = []
    for i, words in cut:
        gone = {j for s in range(len(words) - length + 1) if first[tuple(words[s:s + length])] < key(i)
                for j in range(s, s + length)}
        out.append((i, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [13, 7])
@pytest.mark.parametrize("group_bytes", [700, 1 << 20])
def test_equals_plain_search(make_docs, odd_texts, monkeypatch, length, group_bytes):
    monkeypatch.setattr(repeats, "GROUP_BYTES", group_bytes)
    rows = [*enumerate(odd_texts), (2, odd_texts[0]), (None, odd_texts[41]), (None, odd_texts[3]), (7, odd_texts[7]),
            (99, "ab " * 60), (98, "a b " * 40)]
    got = substring_dedup.remove_passages(make_docs([(i, t, "s") for i, t in rows]), length=length).collect()
    assert sorted([tuple(r) for r in got], key=str) == _plain(rows, length)


def test_long_texts_span_chunks(make_docs):
    count = substring_dedup.CHUNK_WORDS
    words = [f"w{i * i % 99991}" for i in range(count + 300)]
    rows = [(0, " ".join(words)), (1, "x " + " ".join(words[count - 20:count + 25])), (2, " ".join(words))]
    got = substring_dedup.remove_passages(make_docs([(i, t, "s") for i, t in rows])).collect()
    assert sorted([tuple(r) for r in got], key=str) == _plain(rows, 13)


def test_empty_table(make_docs):
    assert substring_dedup.remove_passages(make_docs([None]).limit(0)).count() == 0
