"""Small document tables for the text operators."""

from __future__ import annotations

import random

import pytest

DOC = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts or (id, text, source) rows."""

    def build(rows):
        full = [(i, r, "en", f"s{i % 3}") if r is None or isinstance(r, str) else (r[0], r[1], "en", r[2])
                for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in full], DOC)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts with shared passages, copies, repeats, empty rows and unusual characters."""
    rng = random.Random(5)
    words = ["tree", "Öl", "river", "x", "blue", "the", "and", "日本", "stone", "Wind", "🎉", "of"]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\n", "\t", " "]) for _ in range(n))

    passage, long_passage = prose(20), prose(80)
    texts = [prose(rng.randint(1, 60)) for _ in range(40)]
    texts += [prose(5) + passage + prose(9), passage, "a " + passage + long_passage, long_passage + passage, long_passage * 3]
    texts += [texts[0], texts[0], texts[41] + "!", None, "", " \n ", "x", "aaaa " * 40, "aaaa " * 41, "z" * 500, "z" * 120]
    return texts
