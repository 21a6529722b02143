"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements
and one bit per failed rule; a policy is a named set of rules, so applying
another policy version, or asking what a rule alone removes, only needs
bitwise operations on the ledger.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import map_texts

SYMBOLS = b"#*$%&|<>"

MEASURES = pa.schema([(n, pa.int64()) for n in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted")])

RULES: dict[str, str] = {
    "too_short": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars > 100 * n_words or word_chars < 2 * n_words",
    "shouting": "100 * n_shouted > 60 * n_words",
}
"""Failure condition of each rule over the measurements; the position is the rule's bit."""

POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_short", "repeated_passages"),
    "v1": tuple(RULES),
}


def measure(text: bytes) -> tuple[int, ...]:
    """The measurements of one UTF-8 text, in the order of ``MEASURES``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (len(words), len(joined.decode("utf-8", "replace")), len(joined) - len(joined.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated_words(words), len(lines),
            sum(map(bytes.isupper, words)))


def _repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside a window of ``width`` words that the text holds at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if seen[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed_rules``, a bit per failed rule.

    A null text counts as empty and fails ``too_short``. Repeated rows each
    get a row; a null id stays null; other columns are not read.
    """
    return _measured(docs, text_col, {"doc_id": id_col})


def _measured(docs: DataFrame, text_col: str, keep: dict[str, str]) -> DataFrame:
    rows = map_texts(docs, text_col, keep, measure, ", ".join(f"{n} bigint" for n in MEASURES.names), MEASURES,
                     as_bytes=True)
    return rows.withColumn("failed_rules", _failures())


def _failures() -> Column:
    bits = F.lit(0).cast("bigint")
    for i, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint"))
    return bits


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in set(rules))


def passes(policy: str) -> Column:
    """Whether a ledger row passes the named policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("bigint")) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only this rule removes.

    One aggregation over the ledger. An empty ledger gives zero counts.
    """
    hit = F.col("failed_rules").bitwiseAND(F.lit(rule_mask(POLICIES[policy])).cast("bigint"))
    counts = []
    for rule in POLICIES[policy]:
        bit = F.lit(rule_mask((rule,))).cast("bigint")
        counts.append(F.struct(F.lit(rule).alias("rule"), F.count_if(hit.bitwiseAND(bit) != 0).alias("n_failed"),
                               F.count_if(hit == bit).alias("n_only_this")))
    return rows.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def keep_passing(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the policy, with their columns unchanged."""
    keep = {f"c{i}": c for i, c in enumerate(docs.columns)}
    rows = _measured(docs, text_col, keep).filter(passes(policy))
    return rows.select(*[F.col(k).alias(c) for k, c in keep.items()])
