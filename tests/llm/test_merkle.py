"""Hash trees and proofs against a plain build in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adspark.llm import merkle

ROW = "doc_id bigint, source string, text string"


def _hash(values):
    return sha256("".join(values).encode()).hexdigest()


def _build(nodes):
    """Root of some digests and, for each, its siblings from the bottom up."""
    proofs, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, p in enumerate(place):
            run = runs[p // 16]
            proofs[i].append(("".join(run[:p % 16]), "".join(run[p % 16 + 1:])))
            place[i] = p // 16
        nodes = [_hash(run) for run in runs]
    return nodes[0], proofs


def _plain(rows):
    first = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    leaves = {}
    for doc_id, source, text in rows:
        leaf = _hash("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text))
        leaves.setdefault(source, []).append((first(doc_id), leaf, doc_id))
    trees = [(s, sorted(leaves[s])) for s in sorted(leaves, key=first)]
    built = [_build([leaf for _, leaf, _ in own]) for _, own in trees]
    root, above = _build([subroot for subroot, _ in built])
    return sorted([(doc_id, leaf, subroot, root, proof + over) for (_, own), (subroot, proofs), over in zip(trees, built, above)
                   for (_, leaf, doc_id), proof in zip(own, proofs)], key=str)


def _made(spark, rows, **options):
    table = spark.createDataFrame(rows, ROW).withColumn("leaf", merkle.digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return merkle.manifest(table.drop("text"), **options)


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_plain_build(spark, levels):
    sizes = {"big": 300, "Öl": 17, "one": 1, None: 16, "": 2, "x": 257} | {f"s{i}": 1 for i in range(14)}
    rows = [(i * 7 % 1000, source, f"text {i}") for source, n in sizes.items() for i in range(n)]
    rows += [(None, "big", "no id"), (None, "big", None), (3, "x", "twice"), (3, "x", "twice")]
    got = _made(spark, rows, levels=levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert all(r.folded == r.root for r in got)
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got], key=str) == _plain(rows)


def test_changed_row_does_not_verify(spark):
    made = _made(spark, [(i, "s", "A") for i in range(40)])
    changed = merkle.digest(F.col("doc_id"), F.col("source"), F.lit("a"))
    assert made.filter(merkle.fold(changed, F.col("proof")) == F.col("root")).count() == 0


def test_small_tables(spark):
    assert _made(spark, []).collect() == []
    only = _made(spark, [(1, "s", "text")]).first()
    assert (only.root, only.subroot, only.proof) == (only.leaf, only.leaf, [])


def test_clashing_columns(spark):
    table = spark.createDataFrame([(1, "s", "l", "r", 5, 6)], "doc_id bigint, source string, leaf string, root string, place int, tree int")
    assert merkle.manifest(table).columns == ["doc_id", "source", "leaf", "place", "tree", "subroot", "root", "proof"]
