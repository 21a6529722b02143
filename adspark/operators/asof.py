"""Join rows with the version of an entity that held on their day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(rows: DataFrame, versions: DataFrame, id_col: str, day_col: str, since: str, prefer: str,
               columns: dict[str, Column]) -> DataFrame:
    """``rows`` with ``columns`` of the version of ``id_col`` that held at the end of ``day_col`` (UTC).

    ``versions`` has one row per version, with ``id`` and the timestamp
    ``since`` from which it holds; of versions of the same id and time the one
    with the greatest ``prefer`` counts. Versions without a time are ignored.
    Rows before the first version of their id get NULLs.

    Only the distinct ids and days are matched with the versions, by one sort
    per id; the rows themselves join on id and day, which spreads an id with
    very many rows over its days.
    """
    known = versions.where(F.col(since).isNotNull() & F.col("id").isNotNull()).select(
        "id", F.col(since).alias("at"), F.col(prefer).alias("prefer"), F.struct(*[c.alias(name) for name, c in columns.items()]).alias("version"))
    known = known.groupBy("id", "at").agg(F.max_by("version", "prefer").alias("version"))
    asked = rows.select(F.col(id_col).alias("id"), F.col(day_col).alias("day")).where("id is not null and day is not null").distinct()
    # A version from midnight on belongs to the next day: at equal times the question comes first.
    both = asked.withColumn("at", F.date_add("day", 1).cast("timestamp")).unionByName(known, allowMissingColumns=True)
    before = Window.partitionBy("id").orderBy("at", F.col("day").isNull())
    held = both.withColumn("version", F.last("version", ignorenulls=True).over(before)).where("day is not null")
    held = held.select(F.col("id").alias("__id"), F.col("day").alias("__day"), "version.*")
    return rows.join(held, (F.col(id_col) == F.col("__id")) & (F.col(day_col) == F.col("__day")), "left").drop("__id", "__day")
