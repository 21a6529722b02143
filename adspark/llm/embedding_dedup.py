"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

Normalised vectors are projected on random directions and the projections are
cut into steps; vectors that agree in all steps of a table share a bucket.
Only pairs in a common bucket are compared. The number of directions and of
tables follows from the number of vectors and the wanted recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import stored, whole_groups
from adspark.llm.components import connected_components

STEP = 2.5
CHANCE_MEMBERS = 50
"""Unrelated vectors that may meet in a bucket, on average."""
BLOCK = 1000
"""Vectors of a bucket that are compared at once; larger buckets are split into pairs of blocks."""


def agreement(distance: float) -> float:
    """Probability that a projection puts two points at this distance into the same step."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Directions per table and tables that find a pair at the threshold with probability ``recall``."""
    directions = max(1, math.ceil(math.log(max(1.0, vectors / CHANCE_MEMBERS)) / -math.log(agreement(math.sqrt(2)))))
    hit = agreement(math.sqrt(2 - 2 * cosine)) ** directions
    return directions, math.ceil(math.log(1 - recall) / math.log(1 - hit))


def bucket_keys(unit: np.ndarray, directions: int, tables: int, seed: int) -> np.ndarray:
    """A 64-bit bucket key of every unit vector in every table."""
    rng = np.random.default_rng((seed, unit.shape[1]))
    lines = rng.standard_normal((unit.shape[1], directions * tables))
    steps = np.floor((unit @ lines + rng.uniform(0, STEP, directions * tables)) / STEP).astype(np.int64)
    odd = rng.integers(1 << 62, size=directions * tables) * 2 + 1
    keys = (steps * odd).reshape(len(unit), tables, directions).sum(axis=2)
    return keys ^ (keys >> 31) ^ unit.shape[1]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                 recall: float = 0.97, seed: int = 42) -> DataFrame:
    """Link vectors with a cosine of at least ``cosine``, computed in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    it is that id). No pair below the threshold is linked; a pair at the
    threshold is missed with a chance of at most 1 - ``recall``, a closer one
    less often, equal vectors never. Null, empty and zero vectors, those with
    null or non-finite parts, vectors of different lengths and rows with a
    null id link with nothing. Other columns are not read.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("vec_id"),
                          F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    valid = F.coalesce(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull(), F.lit(False))
    # Equal vectors become one with a weight, so a large group of copies costs nothing further on.
    distinct = stored(rows.filter(valid).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight"))
                      .withColumn("node", F.monotonically_increasing_id()))
    found = stored(_compare(distinct, *table_plan(distinct.count(), cosine, recall), cosine, seed))
    groups = connected_components(found.filter("b is not null").select("a", "b"))
    links = found.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (distinct.join(links, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select(
        F.col("vector").alias("own"), (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id")
    good = rows.filter(valid).join(named, F.col("vector") == F.col("own")).select("vec_id", "n_links", "component_id")
    alone = rows.filter(~valid).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return good.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _compare(distinct: DataFrame, directions: int, tables: int, cosine: float, seed: int) -> DataFrame:
    """Rows (``a``, null, ``links``) with link weights, and (``a``, ``b``, null) that connect linked vectors."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, part in _by_length(batch, directions, tables, seed):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel())],
                    names=["node", "weight", "vector", "keys"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            yield from _links(table, directions, tables, cosine, seed)

    rows = distinct.select("node", "weight", "vector").mapInArrow(
        hashed, "node bigint, weight bigint, vector array<double>, keys array<bigint>")
    rows = rows.select("node", "weight", "vector", F.posexplode("keys").alias("place", "bucket"))
    sizes = (rows.groupBy("place", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
             .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = (rows.join(sizes, ["place", "bucket"]).withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("tile", F.xxhash64("place", "bucket", F.least("block", "other"), F.greatest("block", "other")))
            .withColumn("inner", F.col("block") == F.col("other"))
            .select("tile", "place", "block", "inner", "node", "weight", "vector"))
    return rows.repartition("tile").sortWithinPartitions("tile").mapInArrow(link, "a bigint, b bigint, links bigint")


def _by_length(batch: pa.RecordBatch, directions: int, tables: int, seed: int) -> Iterator[tuple[np.ndarray, pa.RecordBatch]]:
    """Bucket keys and rows of a batch, for each vector length in it."""
    lengths = batch.column("vector").value_lengths().to_numpy()
    for length in np.unique(lengths):
        part = batch.filter(pa.array(lengths == length))
        yield bucket_keys(_unit(part.column("vector"), length), directions, tables, seed), part


def _unit(vectors: pa.Array, length: int) -> np.ndarray:
    """The vectors as rows of length one; scaled first, so that squares neither overflow nor vanish."""
    rows = vectors.flatten().to_numpy().reshape(-1, length)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _links(table: pa.Table, directions: int, tables: int, cosine: float, seed: int) -> Iterator[pa.RecordBatch]:
    """Compare the vectors of each tile; the table is sorted by tile."""
    tile, place = table.column("tile").to_numpy(), table.column("place").to_numpy()
    node, weight, block = (table.column(c).to_numpy() for c in ("node", "weight", "block"))
    inner, vectors = table.column("inner").to_numpy(), table.column("vector").combine_chunks()
    vectors = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) else vectors
    bounds = np.concatenate((np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1]))), [len(tile)]))
    for begin, end in zip(bounds[:-1], bounds[1:]):
        own = vectors.slice(begin, end - begin)
        length = own.value_lengths()[0].as_py()
        unit = _unit(own, length)
        near = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        if not inner[begin]:  # two blocks: each compares its own vectors in a tile of its own
            near &= block[begin:end, None] != block[None, begin:end]
        if not near.any():
            continue
        a, b = np.nonzero(near)
        parents = _tree(near)
        # A pair counts in the first table that brings it together.
        keys, fresh = bucket_keys(unit, directions, tables, seed)[:, :place[begin]], np.ones(len(a), bool)
        for column in keys.T:
            fresh &= column[a] != column[b]
        links = np.bincount(a[fresh], weight[begin:end][b[fresh]], end - begin).astype(np.int64)
        some, joined = np.flatnonzero(links), np.flatnonzero(parents >= 0)
        own_node = node[begin:end]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate((own_node[some], own_node[joined]))),
            pa.array(np.concatenate((own_node[some], own_node[parents[joined]])), mask=np.arange(len(some) + len(joined)) < len(some)),
            pa.array(np.concatenate((links[some], links[joined])), mask=np.arange(len(some) + len(joined)) >= len(some)),
        ], names=["a", "b", "links"])


def _tree(near: np.ndarray) -> np.ndarray:
    """Parent of each vector in a spanning forest of the links, -1 for roots."""
    parent, rest = np.full(len(near), -1), np.ones(len(near), bool)
    for root in range(len(near)):
        queue = [root] if rest[root] else []
        rest[root] = False
        while queue:
            here = queue.pop()
            found = np.flatnonzero(near[here] & rest)
            parent[found], rest[found] = here, False
            queue.extend(found.tolist())
    return parent
