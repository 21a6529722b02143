"""Benchmark passages in documents against a plain search of all windows."""

from __future__ import annotations

import random
import re

import pytest

from adspark.llm import decontamination

ITEM = "item_id bigint, text string"


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _plain(docs, items, length=10):
    out = []
    for doc_id, text in docs:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            size = min(length, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(words) - size + 1 if size else 0):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= {str(item_id)} - {"None"}
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def _found(spark, docs, items, **options):
    rows = decontamination.find_passages(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                         spark.createDataFrame(items, ITEM), **options)
    return sorted([tuple(r) for r in rows.collect()], key=str)


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_equals_plain_search(spark, broadcast):
    rng = random.Random(3)
    vocabulary = ["Tree", "öl", "RIVER", "x", "7", "the", "日本", "stone", "Öl", "of"]

    def prose(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, prose(n)) for i, n in enumerate([30, 12, 10, 10, 9, 7, 5, 4, 11, 40])]
    items += [(20, items[0][1]), (3, prose(14)), (None, prose(15)), (21, None), (22, " !"), (23, "x " * 25), (24, "rare")]
    docs = [(i, prose(rng.randint(1, 90))) for i in range(30)]
    docs += [(40 + i, prose(6) + (text or "").upper() + prose(5)) for i, (_, text) in enumerate(items)]
    docs += [(70, " ".join(items[0][1].split()[3:13])), (71, "x " * 60), (72, items[9][1] * 3), (73, "a rare word"),
             (1, items[1][1]), (1, items[1][1]), (None, items[0][1]), (None, None), (90, ""), (91, "...")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        assert _found(spark, docs, items) == _plain(docs, items)
        assert _found(spark, docs, items, length=6) == _plain(docs, items, 6)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_empty_tables(spark):
    assert _found(spark, [], [(1, "a b c")]) == []
    assert _found(spark, [(1, "a b c")], []) == [(1, 3, 0, [])]


def test_clashing_columns(spark):
    docs = spark.createDataFrame([(5, "one two three", "w", 1)], "doc_id bigint, text string, words string, length int")
    items = spark.createDataFrame([(9, "Two three", "w", 1)], "item_id bigint, text string, ids string, length int")
    assert [tuple(r) for r in decontamination.find_passages(docs, items).collect()] == [(5, 3, 2, ["9"])]
