"""A hash tree over a dataset: one root for all rows and a proof for each.

Rows are leaves, ordered inside their group; every run of neighbouring nodes is
hashed into a parent until one node, the group's root, is left, and the groups'
roots are joined into one root in the same way.

The tree is worked through in the order of its node labels. Each node sends its
digest to its parent through a priority queue, which hands a parent all of its
children at once. A task holds the queue of one bounded subtree; digests that
leave it are stored and sent to the task of the subtree above. A sweep in
reverse order hands every node the siblings of the nodes above it.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adspark.llm.common import stored_table
from adspark.operators.ranking import global_row_number

FANOUT = 16

ADDED = ("subroot", "root", "proof")
PROOF_SIDE = T.StructType().add("before", "string").add("after", "string")


def digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read the same."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def manifest(rows: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "source",
             levels: int = 3) -> DataFrame:
    """``rows`` with the root of their group, the root of all and the proof of each row.

    ``leaf_col`` holds each row's digest. Inside a group, leaves ascend by id,
    null first, and equal ids by digest; groups ascend by the bytes of their
    names, null first. Adds ``subroot``, ``root`` and ``proof`` (for each level
    from the leaf to the root, the joined digests of the siblings ``before`` and
    ``after``), which replace columns of these names. Repeated rows are leaves
    of their own. An empty table gives an empty result.

    A task works through subtrees of ``levels`` levels, so of 4,096 rows at most.
    All columns travel with the rows: drop texts once their digest is taken.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c.lower() not in ADDED])
    leaves = rows.select(F.col(f"`{group_col}`").alias("name"), F.col(f"`{id_col}`").alias("id"),
                         F.col(f"`{leaf_col}`").alias("digest"), kept.alias("row"))
    leaves = global_row_number(leaves, [F.asc_nulls_first("name"), F.asc_nulls_first("id"), F.asc("digest")], "number")
    groups = leaves.groupBy("name").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    groups = stored_table(global_row_number(groups, [F.asc("first")], "tree")).withColumnRenamed("name", "group_name")
    leaves = leaves.join(groups, F.col("name").eqNullSafe(F.col("group_name"))).select(
        "tree", (F.col("number") - F.col("first")).alias("place"), "size", "digest", "row")

    count, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    layers = _climb(leaves, largest, levels)
    subroots = layers[-1].select("tree", F.col("digest").alias("subroot"))
    tops = _climb(layers[-1].select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
                                    F.lit(count).cast("bigint").alias("size"), "digest"), count, levels)
    root = tops[-1].select("digest").first()
    above = tops[-1].select("tree", "place", F.array().cast(T.ArrayType(PROOF_SIDE)).alias("proof"))
    for layer in reversed(tops[:-1]):
        above = _descend(layer, above, levels)
    above = above.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof")
    for layer in reversed(layers[:-1]):
        above = _descend(layer, above, levels)
    if len(layers) == 1:
        above = leaves.join(above.drop("place"), "tree")
    return above.join(subroots, "tree").select("row.*", "subroot", F.lit(root and root[0]).alias("root"), "proof")


def _subtree(levels: int) -> Column:
    return F.floor(F.col("place") / FANOUT ** levels).alias("subtree")


def _parts(size: int, width: int) -> int:
    return -(-size // width)


def _climb(nodes: DataFrame, size: int, levels: int) -> list[DataFrame]:
    """``nodes`` and the layers above them, one for every ``levels`` levels, up to a single node per tree."""
    layers = [nodes]
    while size > 1:
        below = layers[-1].select("tree", _subtree(levels), "place", "size", "digest")
        layers.append(stored_table(below.groupBy("tree", "subtree").applyInArrow(
            lambda subtree: _top(subtree, levels), "tree bigint, place bigint, size bigint, digest string")))
        size = _parts(size, FANOUT ** levels)
    return layers


def _top(nodes: pa.Table, levels: int) -> pa.Table:
    size = nodes["size"][0].as_py()
    runs = _upward(nodes.sort_by("place")["digest"].to_pylist(), size, levels)
    top = _hash(runs[-1][2]) if runs else nodes["digest"][0].as_py()
    return pa.table({"tree": nodes["tree"][:1], "place": nodes["subtree"][:1], "size": [_parts(size, FANOUT ** levels)], "digest": [top]})


def _descend(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their proofs, from the proofs of the tops of their subtrees."""
    kept = [c for c in nodes.columns if c not in ("size", "digest")]
    schema = T.StructType([*nodes.select(kept).schema, T.StructField("proof", T.ArrayType(PROOF_SIDE))])

    def deliver(nodes: pa.Table, top: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("place")
        runs = _upward(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), levels)
        proofs = _downward(runs, len(nodes), top["proof"][0].as_py())
        return nodes.select(kept).append_column("proof", _proof_array(proofs))

    nodes = nodes.withColumn("subtree", _subtree(levels))
    above = above.select("tree", F.col("place").alias("subtree"), "proof")
    return nodes.groupBy("tree", "subtree").cogroup(above.groupBy("tree", "subtree")).applyInArrow(deliver, schema)


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _upward(digests: list[str], size: int, levels: int) -> list[tuple[int, int, list[str]]]:
    """The children of every node of a subtree as (level, place, digests), in the order of the labels.

    ``size`` is the number of nodes that the whole tree has at the bottom level.
    """
    height = 0
    while size > 1 and height < levels:
        size, height = _parts(size, FANOUT), height + 1
    queue, runs = [], []
    if height:
        for i, node in enumerate(digests):
            heappush(queue, (1, i // FANOUT, i, node))
    while queue:
        level, place = queue[0][:2]
        run = []
        while queue and queue[0][:2] == (level, place):
            run.append(heappop(queue)[3])
        runs.append((level, place, run))
        if level < height:
            heappush(queue, (level + 1, place // FANOUT, place, _hash(run)))
    return runs


def _downward(runs: list[tuple[int, int, list[str]]], leaves: int, top: list[dict]) -> list[list[tuple[str, str]]]:
    """The proof of every bottom node: its siblings, then those of the nodes above it."""
    start = [(side["before"], side["after"]) for side in top]
    proofs = {(runs[-1][0] if runs else 0, 0): start}
    for level, place, run in reversed(runs):
        above = proofs.pop((level, place))
        for i in range(len(run)):
            proofs[level - 1, place * FANOUT + i] = [("".join(run[:i]), "".join(run[i + 1:])), *above]
    return [proofs[0, i] for i in range(leaves)]


def _proof_array(proofs: list[list[tuple[str, str]]]) -> pa.Array:
    ends = [0]
    for proof in proofs:
        ends.append(ends[-1] + len(proof))
    sides = pa.StructArray.from_arrays([pa.array([side[k] for proof in proofs for side in proof], pa.string()) for k in (0, 1)],
                                       ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), sides)
