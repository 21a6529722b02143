"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from adspark.llm import spelling


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def _plain(texts, min_length, min_count):
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    found = Counter(w for t in lowered for w in re.findall("[A-Za-zÀ-ÿ]+", t) if len(w) >= min_length)
    found = {w: n for w, n in found.items() if n >= min_count}
    near = {w: [o for o in found if _one_edit(w, o)] for w in found}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-found[o], o), default=None)
        form[word] = best if best and found[best] >= 2 * found[word] else None
    out = []
    for word in found:
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, found[word], len(near[word]), found.get(form[word])))
    return sorted(out)


def _grouped(docs, **options):
    return sorted(tuple(r) for r in spelling.group_variants(docs, **options).collect())


@pytest.mark.parametrize("block", [8, 1024])
def test_equals_all_pairs(make_docs, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    rng = random.Random(1)
    bases = ["".join(rng.choice("abcdeéñs") for _ in range(rng.randint(4, 9))) for _ in range(12)] + ["aaaaa", "aaaaaa", "z" * 3000]
    texts = [None, "", "12 !", "ÀÀÀÀÀÀ àààààà Straße strasse ×÷×÷×"]
    for _ in range(60):
        line = []
        for word in rng.choices(bases, weights=range(1, 16), k=40):
            i = rng.randrange(len(word))
            kind = rng.random()
            word = word if kind > .5 else word[:i] + word[i + 1:] if kind > .3 else word[:i] + rng.choice("aeX") + word[i + (kind > .15):]
            line.append(word)
        texts.append(rng.choice([" ", "-", "7", "\n"]).join(line))
    expected = _plain(texts, 5, 3)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert _grouped(make_docs(texts)) == expected
    assert _grouped(make_docs(texts), min_length=1, min_count=2) == _plain(texts, 1, 2)


def test_no_words(make_docs):
    assert _grouped(make_docs([None, "", "ab"])) == []
    assert _grouped(make_docs([None]).limit(0)) == []
