"""Water-filled targets and the documents that meet them."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adspark.llm import mixing


def _plain_targets(sizes: dict, weights=(3, 1, 2), share=1.5, epochs=2.0) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if target[s] > epochs * sizes[s]]
        if not over:
            return fixed | target
        fixed |= {s: epochs * sizes[s] for s in over}


def test_sources_meet_their_targets(make_docs):
    docs = make_docs([(i, "w " * (1 + i * 7 % 50), None if i % 11 == 0 else f"s{min(i % 9, 5)}") for i in range(400)]
                     + [(900, None, "empty"), (901, " ", "empty")])
    rows = mixing.mix(docs, mixing.word_count(), mixing.cycle_weights()).select("doc_id", "source", "mix.*").collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = _plain_targets(sizes)
    assert len(rows) == 402
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert abs(taken[r.source] - r.target) <= 1
    again = mixing.mix(docs.repartition(5), mixing.word_count(), mixing.cycle_weights()).select("doc_id", "source", "mix.*")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))


def test_repeated_documents(make_docs):
    docs = make_docs([(i, " ".join(f"d{i}w{j}" for j in range(10 + i)), f"s{i % 3}") for i in range(30)])
    docs = docs.withColumn("mix", F.lit("mine")).withColumn("part", F.lit(2))
    mixed = {r.doc_id: r["mix_"].taken for r in mixing.mix(docs, mixing.word_count(), mixing.cycle_weights()).collect()}
    out = mixing.repeat_documents(docs, mixing.cycle_weights())
    assert out.columns == docs.columns
    copies = defaultdict(int)
    for r in out.collect():
        assert r.text == " ".join(f"d{r.doc_id}w{j}" for j in range(10 + r.doc_id))
        copies[r.doc_id] += 1
    assert any(n % (10 + i) for i, n in mixed.items())
    assert copies == {i: int(n / (10 + i) + 0.5) for i, n in mixed.items() if 2 * n >= 10 + i}


def test_a_long_document_stays_whole_or_out(make_docs):
    text = "first line\n\n" + "more  words\n" * 500
    for weights, copies in [((3, 2), 1), ((9, 1), 0)]:
        docs = make_docs([(0, text, "b"), (1, "w " * 1002, "a")])
        out = mixing.repeat_documents(docs, mixing.cycle_weights(weights), share=1.0).filter("doc_id = 0").collect()
        assert [r.text for r in out] == [text] * copies


def test_empty_table(make_docs, spark):
    assert mixing.mix(make_docs([None]).limit(0), mixing.word_count(), mixing.cycle_weights()).count() == 0
