"""SimHash groups against all pairs of small tables."""

from __future__ import annotations

import itertools

import numpy as np
import xxhash

from adspark.llm import simhash
from adspark.llm.components import connected_components


def _plain_print(text: str | None, width: int = 4) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ")
    words = [w for w in words.translate({9: " ", 10: " ", 12: " ", 13: " "}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _plain_groups(prints: dict[int, int], bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_equal_all_pairs(make_docs, odd_texts):
    prints = {i: _plain_print(t) for i, t in enumerate(odd_texts)}
    want = _plain_groups(prints, 4)
    got = {r.doc_id: r for r in simhash.near_duplicates(make_docs(odd_texts)).collect()}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == want


def test_every_close_pair_shares_a_mask():
    masks = simhash.covering_masks(4)
    rng = np.random.default_rng(1)
    for _ in range(2000):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(flipped & m == 0 for m in masks)


def test_links_of_large_buckets_and_chains(spark):
    rng = np.random.default_rng(2)
    centre = int(rng.integers(1 << 62))
    prints = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), replace=False)) for _ in range(300)}
    prints |= {int(x) for x in rng.integers(1 << 62, size=50)}
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    got = connected_components(simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "p bigint"), 4))
    want = _plain_groups({p: p % (1 << 64) for p in sorted(signed)}, 4)
    sizes = {c: list(want.values()).count(c) for c in want.values()}
    assert {r.node: r.component for r in got.collect()} == {i: c for i, c in want.items() if sizes[c] > 1}


def test_components_of_chains_hubs_and_empty_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 150)]
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    want = {i: 0 for i in range(41)} | {i: 100 for i in [*range(100, 160), 200]}
    assert {r.node: r.component for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_keep_first_keeps_columns_and_null_ids(make_docs):
    text = "one two three four five six"
    docs = make_docs([(5, text, "a"), (3, text, "a"), (3, text, "a"), (None, text, "b"), (9, "quite another text of words", None)])
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 3), (False, 9), (True, 0)]
