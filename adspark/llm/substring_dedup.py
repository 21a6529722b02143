"""Remove passages of words that an earlier document holds as well.

Anchors are hashes of short word windows, taken only at positions that a
difference cover holds modulo its period. Whatever the positions of two equal
passages, some shift below the period puts both on the cover, so any match of
the full length has an anchor in common. Shared anchors are then extended to
windows of the full length. Words and windows are compared by 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm import repeats

PERIOD = 7
COVER = (0, 1, 3)
"""Every difference modulo the period occurs between two of these residues."""
CHUNK_WORDS = 1 << 16

SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


class Words:
    """The words of a group's texts: their hashes, the document of each and its position there."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        inner = ~SPACE[data]
        start = inner.copy()
        start[1:] &= ~inner[:-1]
        begins = begins[begins < len(data)]
        start[begins] = inner[begins]
        starts = np.flatnonzero(start)
        values, parts = repeats.byte_values(), []
        values[SPACE] = 0
        for i in range(0, len(starts), CHUNK_WORDS):
            own = starts[i:i + CHUNK_WORDS]
            stop = starts[i + CHUNK_WORDS] if i + CHUNK_WORDS < len(starts) else len(data)
            up, down = _powers(stop - own[0])
            parts.append(np.add.reduceat(values[data[own[0]:stop]] * up, own - own[0]) * down[own - own[0]])
        self.hash = repeats.scrambled(np.concatenate(parts)) if parts else np.empty(0, np.uint64)
        self.doc = np.searchsorted(ends, starts, "right")
        self.first = np.searchsorted(self.doc, np.arange(len(ends) + 1))
        self.position = np.arange(len(starts)) - self.first[self.doc]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every window inside one document."""
        if len(self.hash) < width:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        hashes = repeats.scrambled(repeats.rolling(self.hash, width)[0])
        inside = np.flatnonzero(self.doc[:len(hashes)] == self.doc[width - 1:])
        return hashes[inside], inside

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of the short windows at cover positions."""
        hashes, start = self.windows(length - PERIOD + 1)
        chosen = np.isin(self.position[start] % PERIOD, COVER)
        return hashes[chosen], start[chosen]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; their product makes a word's hash independent of its place."""
    out = []
    for base in (repeats.BASE, pow(repeats.BASE, -1, 1 << 64)):
        powers = np.ones(size, np.uint64)
        have = 1
        while have < size:
            take = min(have, size - have)
            powers[have:have + take] = powers[:take] * np.uint64(pow(base, have, 1 << 64))
            have += take
        out.append(powers)
    return out[0], out[1]


def remove_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 13) -> DataFrame:
    """Per document, the words that lie in no ``length``-word passage of a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining
    words joined by single spaces). Null and short texts lose nothing. Rows
    with the same id don't affect each other; a null id counts as larger than
    all others. Other columns are not read. ``length`` must be at least the
    period of the difference cover.
    """
    if length < PERIOD:
        raise ValueError(f"passages need at least {PERIOD} words")
    texts, parts = repeats.grouped_texts(docs, id_col, text_col)

    def anchors(table: pa.Table) -> pa.Table:
        data, ends, _ = repeats.text_bytes(table)
        return repeats.anchor_rows(Words(data, ends).anchors(length)[0], table.column("part")[0].as_py(), parts)

    groups = texts.groupBy("part")
    shared = repeats.shared_anchors(groups.applyInArrow(anchors, "bucket int, part int, keys array<bigint>"))
    passages = groups.cogroup(shared.groupBy("part")).applyInArrow(
        lambda table, near: _passages(table, near, parts, length),
        "bucket int, part int, hashes array<bigint>, firsts array<bigint>")
    earlier = passages.groupBy("bucket").applyInArrow(_earlier, "part int, hashes array<bigint>")
    out = groups.cogroup(earlier.groupBy("part")).applyInArrow(
        lambda table, before: _outcome(table, before, length),
        "doc_id bigint, n_words bigint, n_removed bigint, kept string")
    return out.withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(repeats.LAST_ID)))


def _passages(table: pa.Table, shared: pa.Table, parts: int, length: int) -> pa.Table:
    """A group's distinct windows around anchors that other documents have too, by hash bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("hashes", pa.list_(pa.int64())),
                        ("firsts", pa.list_(pa.int64()))])
    if not table.num_rows:
        return schema.empty_table()
    data, ends, ids = repeats.text_bytes(table)
    words = Words(data, ends)
    hashes, start = words.anchors(length)
    owner = ids[words.doc[start]]
    _, low, place = repeats.lowest_per_key(hashes, owner)
    several = np.zeros(len(low), bool)
    several[place[owner != low[place]]] = True
    known = np.sort(repeats.unlisted(shared, "keys")[0].view(np.uint64))
    chosen = start[several[place] | repeats.found_in(hashes, known)[0]]
    # A window is near if one of its first positions, up to the period, has a shared anchor.
    near = np.zeros(len(words.hash) + PERIOD, np.int64)
    near[chosen + PERIOD] = 1
    running = np.cumsum(near)
    hashes, start = words.windows(length)
    close = running[start + 2 * PERIOD - 1] > running[start + PERIOD - 1] if len(start) else np.zeros(0, bool)
    distinct, low, _ = repeats.lowest_per_key(hashes[close], ids[words.doc[start[close]]])
    found, bounds = repeats.occurring_buckets(distinct, parts)
    return pa.table([found, np.full(len(found), table.column("part")[0].as_py(), np.int32),
                     repeats.lists(distinct, bounds), repeats.lists(low, bounds)], schema=schema)


def _earlier(table: pa.Table) -> pa.Table:
    """The windows of each group that an earlier document of another group has."""
    hashes, row = repeats.unlisted(table, "hashes")
    firsts = repeats.unlisted(table, "firsts")[0]
    _, low, place = repeats.lowest_per_key(hashes, firsts)
    later = low[place] < firsts
    return repeats.per_part(table.column("part").to_numpy()[row[later]], hashes=hashes[later])


def _outcome(table: pa.Table, earlier: pa.Table, length: int) -> pa.Table:
    """Word counts and kept words of a group's documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
    if not table.num_rows:
        return schema.empty_table()
    data, ends, ids = repeats.text_bytes(table)
    words = Words(data, ends)
    hashes, start = words.windows(length)
    owner = ids[words.doc[start]]
    _, low, place = repeats.lowest_per_key(hashes, owner)
    known = np.sort(repeats.unlisted(earlier, "hashes")[0].view(np.uint64))
    again = start[(owner > low[place]) | repeats.found_in(hashes, known)[0]]
    change = np.zeros(len(words.hash) + 1, np.int64)
    change[again] += 1
    change[again + length] -= 1
    keep = np.cumsum(change[:-1]) == 0
    kept, removed, begin = [], [], 0
    for i, end in enumerate(ends.tolist()):
        own = keep[words.first[i]:words.first[i + 1]]
        split = data[begin:end].tobytes().split()
        removed.append(len(own) - int(own.sum()))
        kept.append(b" ".join(split if not removed[-1] else [w for w, k in zip(split, own.tolist()) if k]))
        begin = end
    return pa.table([ids, np.diff(words.first), np.array(removed, np.int64), pa.array(kept, pa.binary()).cast(pa.string())],
                    schema=schema)
