"""Measurements, policies and ablations of the quality ledger."""

from __future__ import annotations

import re

from adspark.llm import quality_rules as rules


def _plain(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_measurements_equal_plain_counts(make_docs, odd_texts):
    texts = [*odd_texts, "a|b #c\na|b #c\n\n \na|b #c", "one two three four five " * 3, " wide space #"]
    got = {r.doc_id: r[1:6] for r in rules.ledger(make_docs(texts)).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def test_policies_and_ablations(make_docs):
    clean = " ".join(f"word{i}" for i in range(30))
    docs = make_docs([clean, "short", None, "same five words come again " * 9, " ".join(f"#$%{i}" for i in range(9)) + " " + clean])
    ledger = rules.ledger(docs)
    assert [r.doc_id for r in ledger.filter(rules.passes("base")).orderBy("doc_id").collect()] == [0, 4]
    assert [r.doc_id for r in rules.keep_passing(docs).collect()] == [0]
    removed = {r.rule: (r.n_failed, r.n_only_this) for r in rules.ablations(ledger, "v1").collect()}
    assert removed["too_short"] == (2, 2) and removed["symbols"] == (1, 1)
    assert rules.ablations(ledger.limit(0), "base").count() == 2


def test_extra_and_clashing_columns_stay(make_docs):
    docs = make_docs([" ".join(map(str, range(1000, 1020)))]).selectExpr("*", "1 as n_words", "'x' as failed_rules", "'y' as c0")
    kept = rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert kept.first().failed_rules == "x"
