"""Group the spelling variants of words by their distance in letter counts.

One inserted, deleted or replaced letter changes the counts of at most two
letters. The letters are split into parts; for any two words that are one edit
apart, all parts but two are therefore spelled with the same letters. Words that
agree in such parts form blocks of bounded size. Inside a block, products of
letter-count matrices give the squared distances of all words of the same or
neighbouring lengths; pairs at distance two or less are then compared letter by
letter.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import stored_table

BETWEEN = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"
"""Words are the runs of Latin letters between these."""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
PARTS = 4
BLOCK = 1024
"""Words that are compared with each other in one matrix product."""
CHARACTERS = 1 << 22
"""Letters that are compared at once."""


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """How often (``n``) each word occurs in all texts; ASCII letters count in lower case."""
    words = F.split(F.translate(F.col(f"`{text_col}`"), UPPER, LOWER), BETWEEN)
    return (docs.select(F.explode(words).alias("word")).filter(F.length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def group_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """The more common spelling of every word that has one.

    Two words are near if one letter inserted, deleted or replaced makes them
    equal. A word's ``form`` is its most frequent near word (the first in code
    point order among equals), if that occurs at least twice as often. Returns,
    for each word of ``min_length`` letters that occurs ``min_count`` times:
    ``word``, ``form`` (or null), ``root`` (the end of the chain of forms, or the
    word itself), ``n``, ``n_near`` (near words) and ``form_n``.

    Null and empty texts have no words; an empty table gives an empty result.
    Other columns are not read.
    """
    words = stored_table(word_counts(docs, text_col, min_length, min_count))
    near = near_words(words)
    order = F.struct((-F.col("near_n")).alias("less"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(order).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    grouped = stored_table(words.join(best, "word", "left"))
    chosen = F.col("form_n") >= 2 * F.col("n")
    grouped = grouped.select("word", F.when(chosen, F.col("form")).alias("form"), "n",
                             F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(chosen, F.col("form_n")).alias("form_n"))
    roots = _roots(grouped.filter("form is not null").select("word", F.col("form").alias("root")), words.agg(F.max("n")).first()[0])
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, most: int | None) -> DataFrame:
    """The end of each word's chain of forms.

    Every round doubles the steps taken. Counts double with each form, which bounds the chains.
    """
    longest = int(log2(most or 1)) + 1
    for _ in range(ceil(log2(longest))):
        forms = stored_table(forms)
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms


def near_words(words: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: ``word``, ``near`` and ``near_n``, from ``word`` and ``n``."""
    letters = F.array_join(F.sort_array(F.split("word", "")), "")
    skipped = ["".join(c for i, c in enumerate(LETTERS) if i % PARTS in pair) for pair in combinations(range(PARTS), 2)]
    keys = F.transform(F.array(letters), lambda w: F.array(*[F.xxhash64(F.lit(i), F.translate(w, part, "")) for i, part in enumerate(skipped)]))
    keyed = stored_table(words.select("word", "n", F.explode(keys[0]).alias("key")))

    buckets = 1 + keyed.count() // BLOCK
    large = keyed.groupBy("key").count().filter(F.col("count") > BLOCK).select("key", F.ceil(F.col("count") / BLOCK).alias("slices"))
    keyed = keyed.join(large, "key", "left")
    # Words with a common key share a bucket with other keys. A key with too many words is cut into slices, and every
    # pair of slices is a block of its own.
    own = F.pmod(F.xxhash64("word"), F.col("slices"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("slices") - 1), lambda other: F.struct(
        F.concat(F.lit("key "), "key").alias("block"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), own.alias("slice")))
    zero = F.lit(0).cast("bigint")
    alone = F.array(F.struct(F.pmod("key", F.lit(buckets)).cast("string").alias("block"),
                             zero.alias("low"), zero.alias("high"), zero.alias("slice")))
    blocks = keyed.select("word", "n", F.inline(F.when(F.col("slices").isNull(), alone).otherwise(pairs)))
    near = blocks.groupBy("block", "low", "high").applyInArrow(
        _near_pairs, "a string, a_n bigint, b string, b_n bigint").distinct()
    return near.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))


def _near_pairs(block: pa.Table) -> pa.Table:
    """Pairs of a block's words that are one edit apart."""
    words = np.array(block["word"].to_pylist(), object)
    n, side = block["n"].to_numpy(), block["slice"].to_numpy()
    lengths = np.array([len(w) for w in words])
    across = block["low"][0].as_py() != block["high"][0].as_py()
    by_length = {length: np.flatnonzero(lengths == length) for length in np.unique(lengths).tolist()}
    letters = {length: _letters(words[rows], length) for length, rows in by_length.items()}
    counts = {length: _letter_counts(found) for length, found in letters.items()}
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for length, own in by_length.items():
        for other, distance in ((length, 2), (length + 1, 1)):
            if other not in counts:
                continue
            for start in range(0, len(own), BLOCK):
                part = counts[length][start:start + BLOCK]
                squares = (part ** 2).sum(1)[:, None] + (counts[other] ** 2).sum(1) - 2 * part @ counts[other].T
                i, j = np.nonzero(squares == distance)
                i += start
                a, b = own[i], by_length[other][j]
                # Each pair once; slices of one key are compared among themselves in a block of their own.
                wanted = (a < b if other == length else True) & (side[a] != side[b] if across else True)
                close = np.flatnonzero(np.broadcast_to(wanted, len(a)))
                step = 1 + CHARACTERS // length
                for k in range(0, len(close), step):
                    rows = close[k:k + step]
                    rows = rows[_one_edit(letters[length][i[rows]], letters[other][j[rows]])]
                    left.append(a[rows])
                    right.append(b[rows])
    left, right = np.concatenate(left), np.concatenate(right)
    swap = words[left] > words[right]
    left, right = np.where(swap, right, left), np.where(swap, left, right)
    return pa.table({"a": pa.array(words[left], pa.string()), "a_n": n[left], "b": pa.array(words[right], pa.string()), "b_n": n[right]})


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of letters of ``a`` becomes that of ``b``, as long or one longer, by one edit."""
    length = a.shape[1]
    if b.shape[1] == length:
        return (a != b).sum(1) == 1
    first = np.where((a != b[:, :-1]).any(1), (a != b[:, :-1]).argmax(1), length)
    behind = (a != b[:, 1:])[:, ::-1]
    last = np.where(behind.any(1), length - 1 - behind.argmax(1), -1)
    return last < first


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    """One row of letter numbers for each of some words of the same length."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)
    return np.where(codes < 0xC0, codes - ord("a"), codes - (0xC0 - len(LOWER))).astype(np.uint8)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    flat = np.arange(len(letters))[:, None] * len(LETTERS) + letters
    return np.bincount(flat.ravel(), minlength=len(letters) * len(LETTERS)).reshape(len(letters), -1).astype(
        np.float32 if letters.shape[1] < 2000 else np.float64)  # squares of longer words exceed what float32 holds exactly
