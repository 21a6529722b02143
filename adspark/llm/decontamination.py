"""Find benchmark passages in documents by winnowed fingerprints.

Texts are cut into word grams and every run of neighbouring grams keeps the one
with the smallest hash. Two texts that share a passage of the full length share
all runs inside it, so they keep at least one gram in common. Documents and
benchmark items are joined on the kept grams; only the passages around such a
common gram are then compared, as text. Everything is a DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import stored_table

BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""Words are the runs of ASCII letters and digits and of characters beyond ASCII between these."""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

GRAM = 5
"""Words in a gram; a passage shorter than this is one gram."""


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", length: int = 10) -> DataFrame:
    """Words of each document that lie in a passage of a benchmark item.

    A passage is ``length`` consecutive words of an item; an item with fewer
    words is one passage. ASCII letters are compared in lower case. Returns one
    row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any passage) and ``items`` (sorted distinct ids, as text, of the items with
    a passage in the document).

    Null and empty texts have no words. Rows with the same id are judged one by
    one, whether or not their texts differ. Items without an id mark words but
    are not listed; an empty benchmark marks nothing. Other columns are not read.

    Spark broadcasts the benchmark's side of a join if its size is below the
    session's threshold and shuffles by gram or passage otherwise.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.xxhash64(F.col(f"`{text_col}`")).alias("text_hash"),
                        F.col(f"`{text_col}`").alias("text"))
    items = stored_table(
        benchmark.select(F.col(f"`{item_col}`").cast("string").alias("id"), _lowered_words(F.col(f"`{item_text_col}`")).alias("words"))
        .filter(F.size("words") > 0).groupBy("words").agg(F.collect_set("id").alias("ids"))
        .withColumn("item_text", F.sha2(F.array_join("words", " "), 256))
        .withColumn("length", F.least(F.size("words"), F.lit(length))))
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())

    known = (items.select(F.col("length").alias("own_length"), F.inline(_all_grams(F.col("words"), lengths)))
             .filter(F.col("length") == F.col("own_length")).select("length", "gram"))
    near = stored_table(
        texts.select("doc_id", "text_hash", F.inline(_all_grams(_lowered_words(F.col("text")), lengths)))
        .join(known.distinct(), ["length", "gram"], "left_semi")
        .groupBy("doc_id", "text_hash", "length").agg(F.collect_set("position").alias("positions")))
    hits = stored_table(_hits(texts, near, items))

    found = hits.join(_item_ids(hits, items), "item_texts").select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "n_hit", "items")
    counts = texts.select("doc_id", "text_hash", F.size(_words(F.col("text"))).cast("bigint").alias("n_words"))
    return counts.join(found, _same_text("hit_id", "hit_hash"), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def _lowered_words(text: Column) -> Column:
    return _words(F.translate(text, UPPER, LOWER))


def _same_text(other_id: str, other_hash: str) -> Column:
    return F.col("doc_id").eqNullSafe(F.col(other_id)) & (F.col("text_hash") == F.col(other_hash))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _starts(values: Column, width: int | Column) -> Column:
    """The first position, from 1, of every window of ``width`` elements."""
    last = F.size(values) - width + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _kept_grams(words: Column, length: int) -> Column:
    """The grams that passages of ``length`` words keep: in every run, those with the smallest hash.

    ``words`` holds the hashes of the words.
    """
    width = min(GRAM, length)
    run = length - width + 1

    def kept(grams: Column, lowest: Column) -> Column:
        # No run has a lowest hash above that of a gram in it, so the highest of them tells if any run keeps the gram.
        places = F.filter(F.sequence(F.lit(0), F.size(grams) - 1), lambda i: F.get(grams, i) == _around(_greatest, lowest, i, -run))
        return F.transform(places, lambda i: F.struct(
            F.lit(length).alias("length"), (i + 1).alias("position"), F.get(grams, i).alias("gram")))

    grams = _windows(words, width, F.xxhash64)
    return _once(grams, lambda g: F.when(F.size(g) >= run, _once(_windows(g, run, _least), lambda low: kept(g, low))))


def _windows(values: Column, width: int, combine: Callable[..., Column]) -> Column:
    """``combine`` over every window of ``width`` elements."""
    last = F.size(values) - width
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: _around(combine, values, i, width))).otherwise(
        F.array().cast("array<bigint>"))


def _around(combine: Callable[..., Column], values: Column, i: Column, width: int) -> Column:
    """``combine`` over ``width`` elements from ``i`` on, or up to ``i`` if ``width`` is negative."""
    step = 1 if width > 0 else -1
    return combine(*[F.get(values, i + k if k else i) for k in range(0, width, step)])


def _least(*values: Column) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _greatest(*values: Column) -> Column:
    return F.greatest(*values) if len(values) > 1 else values[0]


def _all_grams(words: Column, lengths: list[int]) -> Column:
    none = F.array().cast("array<struct<length:int,position:int,gram:bigint>>")
    return _once(F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.flatten(
        F.array(none, *[F.coalesce(_kept_grams(hashes, n), none) for n in lengths])))


def _hits(texts: DataFrame, near: DataFrame, items: DataFrame) -> DataFrame:
    """Words in passages and the item texts these come from, for each document that has any."""
    near = near.select(F.col("doc_id").alias("near_id"), F.col("text_hash").alias("near_hash"), "length", "positions")
    width = F.least("length", F.lit(GRAM))

    def around(words: Column) -> Column:
        """The passages that contain one of the common grams."""
        starts = F.flatten(F.transform("positions", lambda p: F.sequence(
            F.greatest(F.lit(1), p + width - F.col("length")), F.least(p, F.size(words) - F.col("length") + 1))))
        return F.transform(F.array_distinct(starts), lambda i: F.struct(
            i.alias("start"), F.array_join(F.slice(words, i, F.col("length")), " ").alias("passage")))

    passages = items.select("item_text", F.explode(F.array_distinct(F.transform(
        _starts(F.col("words"), F.col("length")), lambda i: F.array_join(F.slice("words", i, F.col("length")), " ")))).alias("passage"))
    spans = (texts.join(near, _same_text("near_id", "near_hash"))
             .select("doc_id", "text_hash", "length", F.inline(_once(_lowered_words(F.col("text")), around)))
             .join(passages, "passage")
             .groupBy("doc_id", "text_hash")
             .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
                  F.array_sort(F.collect_set("item_text")).alias("item_texts")))
    none = F.struct(F.lit(0).alias("n"), F.lit(1).alias("next"))

    def add(done: Column, span: Column) -> Column:
        stop = F.greatest(done["next"], span["start"] + span["length"])
        return F.struct((done["n"] + stop - F.greatest(done["next"], span["start"])).alias("n"), stop.alias("next"))

    return spans.select("doc_id", "text_hash", F.aggregate("spans", none, add)["n"].alias("n_hit"), "item_texts")


def _item_ids(hits: DataFrame, items: DataFrame) -> DataFrame:
    """The item ids behind every distinct set of item texts, listed once however many documents have it."""
    sets = hits.select("item_texts").distinct()
    return (sets.select("item_texts", F.explode("item_texts").alias("item_text"))
            .join(items.select("item_text", "ids"), "item_text")
            .groupBy("item_texts").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("items")))
