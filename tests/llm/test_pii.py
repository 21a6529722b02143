"""Personal data spans against plain patterns, and the learnt decisions. All personal data is made up for the test."""

from __future__ import annotations

import re

from adspark.llm import pii

TEXTS = ["mail a.b+c@x-y.co.uk, or é@no @x.y a@b.c@d.e", "at 1.2.3.4.5 300.1.1.1 010.0.0.255 v1.2.3.4",
         "pay 4111 1111-1111 1111 now, not 4111111111111112", "ring +1 (614) 555-8001 or +49 30 123456 or +1 2",
         "call 614-555-8001 today", None, "", "nothing here", "🎉 x@y.zz 4111111111111111"]


def _plain(text: str | None) -> list[str]:
    out = []
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in zip(pii.KINDS, patterns):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn or kind == "phone" and 9 <= len(digits) <= 15):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_strict_spans_equal_plain_patterns(make_docs, odd_texts):
    texts = [*TEXTS, *odd_texts]
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.stop}" for s in r.spans if s.rank < pii.STRICT] for r in pii.find(make_docs(texts)).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}


def test_labelers_learn_which_loose_numbers_count(make_docs):
    texts = [f"please call {200 + i}-555-{1000 + i} soon" for i in range(30)] + [f"reach me at +1 614 555 {1000 + i}" for i in range(60)]
    texts += [f"part#{200 + i}-555-{1000 + i}/x" for i in range(60)]
    found = {r.doc_id: [s.kind for s in r.spans] for r in pii.find(make_docs(texts)).collect()}
    assert sum(found[i] == ["local_phone"] for i in range(30)) >= 27
    assert sum(found[i] == [] for i in range(90, 150)) >= 54


def test_estimate_finds_the_reliable_labeler():
    belief = pii.estimate({"++0": 500, "--0": 500, "+++": 200, "-0+": 20, "0-0": 10})
    assert belief["+++"] > 0.9 and belief["--0"] < 0.1


def test_empty_table(make_docs):
    assert pii.find(make_docs([None]).limit(0)).count() == 0
