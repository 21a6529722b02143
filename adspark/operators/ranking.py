"""Global row numbers without moving every row into one task.

``Window.orderBy(...)`` without a partition sends the whole table to one
task. ``global_row_number`` instead range-partitions by the sort key, numbers
rows inside each partition, and adds each partition's offset: the per-
partition counts are one row per partition, so the offset table is bounded
by the partition count and safe to broadcast. The numbered rows are
checkpointed, so the counts and the rows come from one range assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a permutation of 1..n)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from a sample of the input, and a plan that uses the numbered rows
    # twice (for the counts and for the join) could sample twice and disagree. The numbered rows
    # are therefore saved once to the shared checkpoint folder and both uses read that copy.
    checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The generated id holds the partition in its upper bits and the row's place there in the lower 33.
    local = ranged.withColumn("__id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("__id", 33)
    counts = local.groupBy(part.alias("__pid")).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        F.coalesce(F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__off"),
    )
    joined = local.join(F.broadcast(offsets), part == F.col("__pid"))
    place = F.col("__id").bitwiseAND((1 << 33) - 1)
    return joined.withColumn(name, F.col("__off") + place + 1).drop("__id", "__pid", "__off")
