"""Near-duplicate documents by SimHash fingerprints and covering bit masks.

A fingerprint is the bitwise majority of the hashes of a text's word shingles.
Two fingerprints that differ in at most ``r`` bits agree on all bits of at
least one of ``2^(r+1) - 1`` structured masks, so grouping by masked
fingerprint finds every such pair: nothing depends on chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import map_texts, stored, whole_groups
from adspark.llm.components import connected_components

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text as a signed integer; zero without words.

    A-Z are lower-cased; a bit is set if more than half of the shingles'
    hashes have it. Repeated shingles count each time, and a text with fewer
    words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    hashed = xxhash.xxh64_intdigest
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((hashed(joined[s:e], SEED) for s, e in spans), np.uint64, len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks of which one avoids any ``radius`` given bit positions.

    Position i gets a non-zero vector of radius + 1 bits; a mask holds the
    positions whose vector has odd overlap with the mask's own vector. The
    vectors of ``radius`` positions never span the whole space, so some mask
    has even overlap with, and thus leaves out, all of them.
    """
    n = 2 ** (radius + 1) - 1
    masks = []
    for own in range(1, n + 1):
        bits = sum(1 << i for i in range(64) if ((1 + i % n) & own).bit_count() % 2)
        masks.append(bits - (1 << 64) if bits >> 63 else bits)
    return masks


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 lowercase
    hex digits) and ``component_id``, the smallest id reachable. Null and
    wordless texts have fingerprint zero, which links like any other. A null
    id stays null and is never a group's smallest unless all ids are null.
    Repeated rows are kept; other columns are not read.
    """
    prints = stored(map_texts(docs, text_col, {"doc_id": id_col}, lambda t: (fingerprint(t, shingle_words),),
                              "print bigint", pa.schema([("print", pa.int64())]), as_bytes=True))
    # Copies share a fingerprint, so links are sought among distinct ones only.
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct.select("print"), max_bits))
    joined = distinct.join(groups, F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    joined = stored(joined)
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(lowest, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` bits.

    Each bucket of a masked fingerprint yields a spanning forest of its links,
    so the output stays below one row per member and table.
    """
    column = prints.columns[0]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col(column).bitwiseAND(F.lit(m).cast("bigint")))
                     for i, m in enumerate(covering_masks(max_bits))])
    rows = prints.select(F.explode(keys).alias("bucket"), F.col(column).alias("print"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "bucket"):
            a, b = forest(rows.column("bucket").to_numpy(), rows.column("print").to_numpy(), max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(link, "a bigint, b bigint").distinct()


def forest(buckets: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each bucket, all fingerprints joined by close pairs."""
    order = np.argsort(buckets, kind="stable")
    buckets, prints = buckets[order], prints[order]
    starts = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(buckets)])))
    small = np.repeat(sizes <= 8, sizes)
    ends_a, ends_b = [], []
    for step in range(1, 8):  # small buckets: all their pairs at once, by distance between rows
        same = (buckets[step:] == buckets[:-step]) & small[step:]
        i = np.flatnonzero(same)
        i = i[np.bitwise_count((prints[i] ^ prints[i + step]).view(np.uint64)) <= max_bits]
        ends_a.append(prints[i])
        ends_b.append(prints[i + step])
    for start, size in zip(starts[sizes > 8], sizes[sizes > 8]):
        a, b = _spanning(prints[start:start + size], max_bits)
        ends_a.append(a)
        ends_b.append(b)
    return np.concatenate(ends_a), np.concatenate(ends_b)


def _spanning(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest, searched breadth first: each member is compared with those not reached yet."""
    rest, parents, children = members, [], []
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
        here = queue.pop()
        near = np.bitwise_count((rest ^ here).view(np.uint64)) <= max_bits
        if near.any():
            found = rest[near]
            parents.append(np.full(len(found), here))
            children.append(found)
            queue.extend(found)
            rest = rest[~near]
    if not parents:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(parents), np.concatenate(children)


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
               max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with its columns unchanged.

    Rows that repeat that id are reduced to one. Documents with a null id are
    kept, since no group's smallest id can name them.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("first_id")).distinct()
    kept = docs.join(first, F.col(f"`{id_col}`") == F.col("first_id"), "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.filter(F.col(f"`{id_col}`").isNull()))
