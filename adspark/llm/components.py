"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a link.

    ``links`` has two bigint columns ``a`` and ``b``. Returns (``node``,
    ``component``), one row per linked node. Links of a node with itself and
    links with a null end are ignored; an empty table gives an empty result.

    Alternating star contractions: first each node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are, until the
    links form stars around the smallest nodes. Only minimums are aggregated
    and joined back, so no task collects the neighbours of a hub. Every step
    is stored in the checkpoint folder, which bounds the lineage.
    """
    links = stored(_ordered(links))
    seen = _signature(links)
    while True:
        links = stored(_small_star(_large_star(links)))
        now = _signature(links)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end in ``a``."""
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    # b's larger neighbours are the rows with that b; a node without smaller neighbours is its own minimum.
    return (links.join(lowest, F.col("b") == F.col("node"), "left")
            .select("a", F.coalesce("low", "b").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours, and the node, to the smallest of them."""
    links = _ordered(links)
    lowest = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    moved = links.join(lowest, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _ordered(moved.unionByName(lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))))
