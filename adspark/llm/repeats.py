"""Shared passes of the operators that remove repeated passages.

Documents are dealt into groups of bounded size. A group first sends the
hashes of its anchors, each once, to buckets by hash; a bucket tells each group
which of them another group has too. Only text around such shared anchors is
compared further, so unique text costs eight bytes per anchor and a passage
that a third of all documents hold is sent once per group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 4 << 20
LAST_ID = (1 << 63) - 1
"""Stands for a null id, which counts as larger than all others."""

BASE = 0x9E3779B97F4A7C15 | 1
_POWERS: dict[int, np.uint64] = {}


def byte_values(seed: int = 1) -> np.ndarray:
    """A pseudo-random 64-bit value for each byte."""
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def rolling(values: np.ndarray, *widths: int) -> list[np.ndarray]:
    """Polynomial hash of every window of each width, built from windows of doubled widths."""
    made: list[np.ndarray | None] = [None] * len(widths)
    have, step, power = [0] * len(widths), 1, values
    while step <= max(widths):
        for k, width in enumerate(widths):
            if width & step:
                made[k] = power if made[k] is None else _append(made[k], power, have[k], step)
                have[k] += step
        power, step = _append(power, power, step, step), 2 * step
    return made


def _append(left: np.ndarray, right: np.ndarray, left_width: int, right_width: int) -> np.ndarray:
    n = max(0, len(right) - left_width)
    if right_width not in _POWERS:
        _POWERS[right_width] = np.uint64(pow(BASE, right_width, 1 << 64))
    return left[:n] * _POWERS[right_width] + right[left_width:left_width + n]


def scrambled(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def grouped_texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Documents as (``part``, ``doc_id``, ``text``) and the number of parts of about ``GROUP_BYTES``."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    parts = 1 + size // GROUP_BYTES
    doc_id = F.coalesce(F.col(f"`{id_col}`").cast("bigint"), F.lit(LAST_ID))
    part = F.pmod(F.xxhash64(doc_id, F.length(text)), F.lit(parts)).cast("int")
    return docs.select(part.alias("part"), doc_id.alias("doc_id"), text.cast("binary").alias("text")), parts


def text_bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts of a group as one byte array, the end of each, and the ids."""
    column = pa.concat_arrays([c.cast(pa.large_binary()) for c in table.column("text").chunks])
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
    return data, ends[1:] - ends[0], table.column("doc_id").to_numpy()


def occurring_buckets(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``buckets`` equal key ranges hold any of the sorted unsigned keys, and where each begins there, and the end."""
    bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), bucket[1:] != bucket[:-1])))
    return bucket[starts].astype(np.int32), np.concatenate((starts, [len(keys)])).astype(np.int64)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The slices of ``values`` between neighbouring bounds as a list column."""
    flat = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat))


def unlisted(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the row that each comes from."""
    chunks = table.column(name).chunks
    if not chunks:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    column = pa.concat_arrays(chunks)
    return column.flatten().to_numpy(), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())


def anchor_rows(keys: np.ndarray, part: int, buckets: int) -> pa.Table:
    """A group's distinct anchors, one row per bucket that gets any."""
    keys = np.unique(keys)
    found, bounds = occurring_buckets(keys, buckets)
    return pa.table({"bucket": found, "part": np.full(len(found), part, np.int32), "keys": lists(keys, bounds)})


def shared_anchors(anchors: DataFrame) -> DataFrame:
    """Rows (``part``, ``keys``) with the anchors of each group that another group has as well."""

    def find(table: pa.Table) -> pa.Table:
        keys, row = unlisted(table, "keys")
        parts = table.column("part").to_numpy()[row]
        order = np.argsort(keys, kind="stable")
        keys, parts = keys[order], parts[order]
        again = keys[1:] == keys[:-1]
        both = np.concatenate((again, [False])) | np.concatenate(([False], again))
        return per_part(parts[both], keys=keys[both])

    return anchors.groupBy("bucket").applyInArrow(find, "part int, keys array<bigint>")


def per_part(parts: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per group with its values of each column as lists."""
    order = np.argsort(parts, kind="stable")
    owners, starts = np.unique(parts[order], return_index=True)
    bounds = np.concatenate((starts, [len(parts)]))
    return pa.table({"part": owners.astype(np.int32)} | {n: lists(v[order], bounds) for n, v in columns.items()})


def lowest_per_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, the smallest id of each, and the position of each input key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    lowest = np.full(len(distinct), LAST_ID)
    np.minimum.at(lowest, place, ids)
    return distinct, lowest, place


def found_in(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is among the sorted known ones, and its place there."""
    if not len(known):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return known[place] == keys, place
