"""Mix sources to target weights with a cap on how often a source repeats.

Every source's share of the mix follows its weight until the share exceeds
what the source yields at the maximum number of epochs. What such a source
cannot take is dealt to the others by weight, until no share is too large.
Documents then repeat as whole passes over their source plus one seeded
partial pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adspark.llm.common import WORD, fresh, stored

CELLS = 256


def word_count(text: str = "text") -> Column:
    """Number of words of a text column; zero for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("bigint")


def cycle_weights(weights: tuple[float, ...] = (3, 1, 2)) -> Column:
    """Weights that repeat over the sources by code point, null last (for ``source_targets``)."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: Column, share: float, max_epochs: float) -> DataFrame:
    """Water-fill the mix: (``source``, ``source_size``, ``target``) from (``source``, ``source_size``).

    The mix is ``share`` times all sizes. ``level`` is the target per unit of
    weight; each pass clamps the sources whose cap lies below it and raises it
    for the rest. There is one row per source, so its passes are small.
    """
    rows = stored(sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    total = float(rows.agg(F.sum("source_size")).first()[0] or 0) * share
    level, clamped = 0.0, -1
    while True:
        over = F.col("cap") < F.col("weight") * F.lit(level)
        full, count, free = rows.agg(F.sum(F.when(over, F.col("cap"))), F.count_if(over),
                                     F.sum(F.when(~over, F.col("weight")))).first()
        if count == clamped or not free:
            break
        level, clamped = (total - (full or 0.0)) / free, count
    target = F.least("cap", F.col("weight") * F.lit(level)) if free else F.col("cap")
    return rows.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, size: Column, weight: Column, share: float = 1.5, max_epochs: float = 2.0, seed: int = 42,
        id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add to each row how much of it the mix takes.

    Adds a struct column ``mix`` (with underscores after the name if ``docs``
    has that column) of ``size``, ``source_size``, ``target`` and ``taken``,
    the size taken with repeats counted. Each source takes its target to the
    nearest unit: all its documents repeat for the whole passes, and a partial
    pass takes documents in an order seeded by ``seed`` until the target is
    met, the last one in part. Reruns agree. A null source is a source of its
    own, documents of size zero take nothing, and repeated rows count each.
    """
    name = fresh(docs, "mix")
    order = F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"))
    rows = docs.withColumn(name, F.struct(
        size.cast("bigint").alias("size"), F.col(f"`{source_col}`").alias("source"), order.alias("draw"),
        F.shiftrightunsigned(order, 56).alias("coarse"),
        F.shiftrightunsigned(order, 48).bitwiseAND(F.lit(CELLS - 1).cast("bigint")).alias("fine")))
    at = {c: F.col(f"{name}.{c}").alias(c) for c in ("size", "source", "draw", "coarse", "fine")}
    cells = stored(rows.select(*at.values()).groupBy("source", "coarse", "fine").agg(F.sum("size").alias("size")))

    # One row per source: its target, and up to where in the draw order its partial pass reaches.
    targets = source_targets(cells.groupBy("source").agg(F.sum("size").alias("source_size")), weight, share, max_epochs)
    passes = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    limits = targets.withColumn("passes", passes).withColumn(
        "rest", (F.round("target") - F.col("passes") * F.col("source_size")).cast("bigint"))
    limits = _reach(cells.groupBy("source", "coarse").agg(F.sum("size").alias("size")), limits, "coarse", [])
    limits = stored(_reach(cells, limits, "fine", ["coarse"]))

    other = fresh(rows, "limit")
    limits = limits.select(F.struct("*").alias(other))
    if limits.count() <= 10_000:  # a row has about a hundred bytes
        limits = F.broadcast(limits)
    joined = rows.join(limits, F.col(f"{name}.source").eqNullSafe(F.col(f"{other}.source")), "left")
    mine, last = F.struct(f"{name}.coarse", f"{name}.fine"), F.struct(f"{other}.coarse", f"{other}.fine")
    edge = F.coalesce(mine == last, F.lit(False))
    own = F.col(f"{name}.size")

    def taken(frame: DataFrame, part: Column) -> DataFrame:
        whole = F.coalesce(F.col(f"{other}.passes"), F.lit(0)) * own
        return frame.withColumn(name, F.struct(
            own.alias("size"), F.coalesce(F.col(f"{other}.source_size"), F.lit(0)).alias("source_size"),
            F.coalesce(F.col(f"{other}.target"), F.lit(0.0)).alias("target"), (whole + part).cast("bigint").alias("taken"))).drop(other)

    before = F.coalesce(mine < last, F.lit(False))
    clear = taken(joined.filter(~edge), F.when(before, own).otherwise(0))
    # Only the cell in which a source's target is met needs its documents in order.
    window = (Window.partitionBy(f"{name}.source").orderBy(f"{name}.draw", f"`{id_col}`")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    run = fresh(joined, "run")
    ordered = joined.filter(edge).withColumn(run, F.sum(own).over(window))
    part = F.greatest(F.lit(0), F.least(own, F.col(f"{other}.rest") - F.col(run) + own))
    return clear.unionByName(taken(ordered, part).drop(run))


def _reach(cells: DataFrame, limits: DataFrame, level: str, above: list[str]) -> DataFrame:
    """Find each source's cell in which its running size passes ``rest``, and what is left to take there."""
    keys = ["source", *above]
    cells = cells.select(*[F.col(k).alias(f"cell_{k}") for k in keys], level, "size")
    condition = F.lit(True)
    for k in keys:
        condition &= F.col(k).eqNullSafe(F.col(f"cell_{k}"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy(level))
    return (limits.join(cells, condition).withColumn("upto", running)
            .filter((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("size") <= F.col("rest")))
            .withColumn("rest", F.col("rest") - F.col("upto") + F.col("size"))
            .drop("upto", "size", *[f"cell_{k}" for k in keys]))


def repeat_documents(docs: DataFrame, weight: Column, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``.

    Texts stay whole. The one document per source that is taken in part appears
    in full or not at all, whichever is nearer to the source's target.
    """
    mixed = mix(docs, word_count(text_col), weight, **options)
    name = (set(mixed.columns) - set(docs.columns)).pop()
    size, taken = F.col(f"{name}.size"), F.col(f"{name}.taken")
    copies = fresh(mixed, "copies")
    rows = mixed.filter(2 * taken >= size).filter(size > 0)
    return rows.withColumn(copies, F.explode(F.sequence(F.lit(1), F.round(taken / size).cast("int")))).select(
        *[F.col(f"`{c}`") for c in docs.columns])
