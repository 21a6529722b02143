"""Helpers shared by the text operators: column names, stored intermediates and text passes."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.session import checkpoint_dir, write_table

WORD = r"[^\x20\x09-\x0D]+"
"""A word is a run of characters other than ASCII white space."""


def fresh(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not have yet (case-insensitive)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and continue from the stored rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored_table(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as Parquet files, whose size Spark knows when it plans a join with them."""
    return write_table(df, f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4()}")


def free_of(taken: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a span overlaps none of the ``taken`` ones, which finds its neighbour by position."""
    starts, stops = [], []
    for start, stop in sorted(taken):
        if stops and start < stops[-1]:
            stops[-1] = max(stop, stops[-1])
        else:
            starts.append(start)
            stops.append(stop)

    def free(start: int, stop: int) -> bool:
        before = bisect_left(starts, stop)
        return not before or stops[before - 1] <= start

    return free


def whole_groups(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of batches sorted by ``column``, in tables that never cut a group of equal values.

    A table holds little more than one batch, or one group if that is larger.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(column).to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(column)[-1].as_py() != keys[-1]):
            done = [b for b in (*held, batch.slice(0, last)) if b.num_rows]
            if done:
                yield pa.Table.from_batches(done)
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def map_texts(docs: DataFrame, text_col: str, keep: dict[str, str], function: Callable, fields: str,
              arrow: pa.Schema, as_bytes: bool = False) -> DataFrame:
    """Apply ``function(text) -> tuple`` to each whole text, keeping some columns.

    ``keep`` maps result names to column names of ``docs``; ``fields`` and
    ``arrow`` describe the columns that the function adds. A null text is
    passed as an empty one. Rows stream through in small slices, so memory is
    bounded by the longest texts rather than by the partition.
    """
    rows = docs.select(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep.values())],
                       F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kept = rows.drop("text").schema
    names = [*keep, *arrow.names]
    schema = ", ".join([*(f"`{n}` {f.dataType.simpleString()}" for n, f in zip(keep, kept)), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                text = part.column(part.num_columns - 1)
                values = text.cast(pa.binary()).to_pylist() if as_bytes else text.to_pylist()
                made = list(zip(*map(function, values)))
                columns = [pa.array(v, f.type) for v, f in zip(made, arrow)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *columns], names=names)

    return rows.mapInArrow(run, schema)
