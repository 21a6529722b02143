"""Remove every byte string that an earlier document holds as well.

Prefix-free parsing for a fixed match length: the smallest rolling hash in
every window of ``length`` bytes is its trigger, and a phrase is the run of
windows with the same trigger, so that every window lies in one phrase and
equal windows always lie in phrases with equal triggers. Distinct phrases form
the dictionary. Only windows of the dictionary are sorted, and only among
phrases with a trigger in common, which brings equal strings of all documents
together; the parse carries the outcome back to each document. Windows are
compared by 64-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm import repeats

PHRASE = 32
"""Most windows in a phrase; longer runs, in text such as ``aaaa``, are cut."""
CHUNK = 1 << 18
SLICES = 16


class Phrases:
    """The parse of a group's texts: start, window count, trigger, content hash and document of each phrase."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        trigger = max(1, length * 2 // 5)
        values, found = repeats.byte_values(), []
        starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
        for at in range(0, len(data) - length + 1, CHUNK):
            piece = values[data[at:at + CHUNK + length - 1]]
            small, whole = repeats.rolling(piece, trigger, length)
            found.append(self._runs(_lowest(repeats.scrambled(small), length - trigger + 1), whole, at,
                                    starts, ends, length))
        empty = np.empty(0, np.int64)
        self.start, self.count, self.trigger, self.hash = (
            [np.concatenate(x) for x in zip(*found)] if found else [empty, empty, empty.view(np.uint64), empty.view(np.uint64)])
        self.doc = np.searchsorted(ends, self.start, "right")

    @staticmethod
    def _runs(low: np.ndarray, whole: np.ndarray, at: int, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple:
        n = len(whole)
        valid = np.ones(n, bool)
        first, last = np.searchsorted(ends, at, "right"), np.searchsorted(ends, at + n + length, "left")
        new = np.concatenate(([True], low[1:] != low[:-1]))
        for end in (ends[first:last + 1] - at).tolist():  # no window reaches over the end of its document
            valid[max(0, end - length + 1):max(0, end)] = False
        inside = starts[first:last + 1] - at
        new[inside[(inside >= 0) & (inside < n)]] = True
        new[1:] |= valid[1:] != valid[:-1]
        begin = np.flatnonzero(new)
        count = np.diff(np.concatenate((begin, [n])))
        keep = valid[begin]
        begin, count = begin[keep], count[keep]
        cuts = -(-count // PHRASE)
        if (cuts > 1).any():
            order = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            begin = np.repeat(begin, cuts) + order * PHRASE
            count = np.minimum(PHRASE, np.repeat(count, cuts) - order * PHRASE)
        # Minima crowd near zero; another scramble spreads them over the buckets.
        return begin + at, count, repeats.scrambled(low[begin]), _content(whole, begin, count)


def _content(whole: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Hash of each phrase's bytes; its first and last window together cover it."""
    return repeats.scrambled(whole[begin]) * np.uint64(3) + whole[begin + count - 1] + count.astype(np.uint64)


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Per document, the bytes that lie in no ``length``-byte string of a document with a smaller id.

    Texts are compared as UTF-8 bytes and matches never span documents.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (array of removed byte ranges
    ``start``, ``stop``) and ``kept`` (the remaining bytes, binary). Null and
    short texts lose nothing. Rows with the same id don't affect each other; a
    null id counts as larger than all others. Other columns are not read.
    """
    texts, parts = repeats.grouped_texts(docs, id_col, text_col)

    def triggers(table: pa.Table) -> pa.Table:
        data, ends, _ = repeats.text_bytes(table)
        return repeats.anchor_rows(Phrases(data, ends, length).trigger, table.column("part")[0].as_py(), parts)

    def dictionary(table: pa.Table, shared: pa.Table) -> pa.Table:
        return _dictionary(table, shared, parts, length)

    def outcome(table: pa.Table, earlier: pa.Table) -> pa.Table:
        return _outcome(table, earlier, length)

    groups = texts.groupBy("part")
    shared = repeats.shared_anchors(groups.applyInArrow(triggers, "bucket int, part int, keys array<bigint>"))
    phrases = groups.cogroup(shared.groupBy("part")).applyInArrow(
        dictionary, "bucket int, part int, firsts array<bigint>, counts array<int>, data binary")
    earlier = phrases.groupBy("bucket").applyInArrow(
        lambda table: _earlier(table, length), "part int, hashes array<bigint>, masks array<bigint>")
    out = groups.cogroup(earlier.groupBy("part")).applyInArrow(
        outcome, "doc_id bigint, n_bytes bigint, removed array<struct<start:bigint,stop:bigint>>, kept binary")
    return out.withColumn("doc_id", F.nullif(F.col("doc_id"), F.lit(repeats.LAST_ID)))


def _dictionary(table: pa.Table, shared: pa.Table, parts: int, length: int) -> pa.Table:
    """A group's distinct phrases whose trigger other documents have too, by trigger bucket."""
    schema = pa.schema([("bucket", pa.int32()), ("part", pa.int32()), ("firsts", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int32())), ("data", pa.binary())])
    if not table.num_rows:
        return schema.empty_table()
    data, ends, ids = repeats.text_bytes(table)
    phrases = Phrases(data, ends, length)
    owner = ids[phrases.doc]
    _, low, place = repeats.lowest_per_key(phrases.trigger, owner)
    several = np.zeros(len(low), bool)
    several[place[owner != low[place]]] = True
    known = np.sort(repeats.unlisted(shared, "keys")[0].view(np.uint64))
    chosen = np.flatnonzero(several[place] | repeats.found_in(phrases.trigger, known)[0])
    order = chosen[np.lexsort((owner[chosen], phrases.hash[chosen], phrases.trigger[chosen]))]
    new = np.ones(len(order), bool)
    new[1:] = (phrases.hash[order][1:] != phrases.hash[order][:-1]) | (phrases.trigger[order][1:] != phrases.trigger[order][:-1])
    order = order[new]
    found, bounds = repeats.occurring_buckets(phrases.trigger[order], parts)
    texts = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        size = phrases.count[order[a:b]] + length - 1
        shift = np.repeat(phrases.start[order[a:b]] - (np.cumsum(size) - size), size)
        texts.append(pa.compress(data[shift + np.arange(len(shift))].tobytes(), "zstd", asbytes=True))
    return pa.table([found, np.full(len(found), table.column("part")[0].as_py(), np.int32),
                     repeats.lists(owner[order], bounds),
                     repeats.lists(phrases.count[order].astype(np.int32), bounds), pa.array(texts, pa.binary())], schema=schema)


def _earlier(table: pa.Table, length: int) -> pa.Table:
    """Which windows of each phrase start in an earlier document than the phrase's own first one."""
    counts, row = repeats.unlisted(table, "counts")
    firsts = repeats.unlisted(table, "firsts")[0]
    values, windows, hashes = repeats.byte_values(), [], []
    for i, packed in enumerate(table.column("data").to_pylist()):
        size = counts[row == i].astype(np.int64)
        text = pa.decompress(packed, int((size + length - 1).sum()), "zstd")
        whole = repeats.rolling(values[np.frombuffer(text, np.uint8)], length)[0]
        begin = np.cumsum(size + length - 1) - (size + length - 1)
        hashes.append(_content(whole, begin, size))
        shift = np.repeat(begin - (np.cumsum(size) - size), size)
        windows.append(whole[shift + np.arange(len(shift))])
    window, phrase = np.concatenate(windows), np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    del windows
    later = np.zeros(len(window), bool)
    for top in range(SLICES):  # by hash range, to sort a few at a time
        own = np.flatnonzero(window >> np.uint64(64 - SLICES.bit_length() + 1) == top)
        _, low, place = repeats.lowest_per_key(window[own], firsts[phrase[own]])
        later[own] = low[place] < firsts[phrase[own]]
    starts = np.cumsum(counts) - counts
    at = np.flatnonzero(later)
    masks = np.zeros(len(counts), np.int64)
    np.bitwise_or.at(masks, phrase[at], np.int64(1) << (at - starts[phrase[at]]))
    hit = masks != 0
    return repeats.per_part(table.column("part").to_numpy()[row[hit]], hashes=np.concatenate(hashes)[hit], masks=masks[hit])


def _outcome(table: pa.Table, earlier: pa.Table, length: int) -> pa.Table:
    """Removed ranges and kept bytes of a group's documents."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("removed", pa.list_(pa.struct(
        [("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary())])
    if not table.num_rows:
        return schema.empty_table()
    data, ends, ids = repeats.text_bytes(table)
    phrases = Phrases(data, ends, length)
    owner = ids[phrases.doc]
    _, low, place = repeats.lowest_per_key(phrases.hash, owner)
    hashes, masks = repeats.unlisted(earlier, "hashes")[0].view(np.uint64), repeats.unlisted(earlier, "masks")[0]
    order = np.argsort(hashes)
    found, at = repeats.found_in(phrases.hash, hashes[order])
    change = np.zeros(len(data) + 1, np.int8)
    again = owner > low[place]
    change[phrases.start[again]] += 1
    change[phrases.start[again] + phrases.count[again] + length - 1] -= 1
    partly = np.flatnonzero(found & ~again)
    mask = masks[order][at[partly]]
    for bit in range(PHRASE):
        start = phrases.start[partly[(mask >> bit & 1).astype(bool)]] + bit
        change[start] += 1
        change[start + length] -= 1
    covered = np.cumsum(change[:-1], dtype=np.int8) > 0
    removed, kept, begin = [], [], 0
    for end in ends.tolist():
        gone = covered[begin:end]
        if gone.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).view(np.int8))).tolist()
            removed.append([{"start": a, "stop": b} for a, b in zip(edges[::2], edges[1::2])])
            kept.append(data[begin:end][~gone].tobytes())
        else:
            removed.append([])
            kept.append(data[begin:end].tobytes())
        begin = end
    return pa.table([ids, np.diff(ends, prepend=0), pa.array(removed, schema.field("removed").type), pa.array(kept, pa.binary())],
                    schema=schema)
