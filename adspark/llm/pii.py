"""Personal data in texts, decided by labelers whose reliability is learnt from the corpus.

Strict patterns find emails, IP addresses, payment cards and international
phone numbers; these are always reported. Looser patterns propose further
numbers. Three kinds of labelers vote on every candidate: its form, a
gazetteer of known prefixes, and cue words before it. Expectation-maximisation
over the counts of vote patterns estimates how reliable each labeler is and
how likely each pattern is personal data; these probabilities then train a
naive Bayes classifier on the candidates' features, which decides on the
looser candidates.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import free_of, map_texts, stored

KINDS = ("email", "ip", "card", "phone", "account", "local_phone")
STRICT = 4
"""The first kinds are found by strict patterns and always reported."""

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

CUES = re.compile(r"(?i)\b(?:e-?mail|contact|call|phone|tel|mobile|fax|card|visa|account|iban|address|ip|host|server)\b")
"""Words that announce personal data."""
CARD_PREFIXES = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "36", "38")
"""Leading digits of the large card networks."""
PLACEHOLDERS = ("example.", "test.", "127.0.0.", "0.0.0.", "555-01", "0000")
"""Parts of values that documentation uses in place of real ones."""

LABELERS = ("form", "gazetteer", "context")
FEATURES = ("kind", "votes", "digits", "before", "after")

FOUND = pa.schema([("found", pa.list_(pa.struct([
    ("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("votes", pa.string()), ("digits", pa.int32()),
    ("before", pa.string()), ("after", pa.string())])))])


def candidates(text: str) -> tuple[list[dict]]:
    """Candidate spans of a text with their labelers' votes and features."""
    spans = list(_spans(text))
    return ([{"kind": k, "start": s, "stop": e, "votes": _votes(k, text, s, e), "digits": sum(map(str.isdigit, text[s:e])),
              "before": _shape(text[s - 1:s]), "after": _shape(text[e:e + 1])} for k, s, e in spans],)


def _spans(text: str) -> Iterable[tuple[int, int, int]]:
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            end = m.end()
            yield 0, start, end
    strict = []
    for m in IP.finditer(text):
        if all(len(x.lstrip("0")) < 4 and int(x) <= 255 for x in m[0].split(".")):
            strict.append((1, *m.span()))
    accounts = []
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19:
            (strict if passes_luhn(digits) else accounts).append((2 if passes_luhn(digits) else 4, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            strict.append((3, *m.span()))
    loose = accounts + [(5, *m.span()) for m in LOCAL_PHONE.finditer(text)]
    yield from strict
    free = free_of([(s, e) for _, s, e in strict])
    yield from (x for x in loose if free(x[1], x[2]))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + doubled) % 10 == 0


def _shape(char: str) -> str:
    return "none" if not char else "letter" if char.isalpha() else "digit" if char.isdigit() else "space" if char.isspace() else "mark"


def _votes(kind: int, text: str, start: int, end: int) -> str:
    """One character per labeler: ``+`` for personal data, ``-`` against, ``0`` for no opinion."""
    value = text[start:end]
    around = text[max(0, start - 1):start] + text[end:end + 1]
    digits = re.sub("[^0-9]", "", value)
    form = "-" if any(c.isalnum() or c in "_#/=" for c in around) else "+"
    if any(p in value for p in PLACEHOLDERS):
        known = "-"
    elif kind in (2, 4):
        known = "+" if digits.startswith(CARD_PREFIXES) and len(digits) in (15, 16) else "-"
    else:
        known = "+" if kind in (0, 3) else "0"
    return form + known + ("+" if CUES.search(text, max(0, start - 40), start) else "0")


def estimate(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that candidates with each vote pattern are personal data.

    Expectation-maximisation for independent labelers, started from their
    majority. The input has at most three votes to the power of the labelers.
    """
    belief = {p: (1 + p.count("+")) / (2 + p.count("+") + p.count("-")) for p in patterns}
    total = sum(patterns.values())
    for _ in range(rounds):
        share = (1 + sum(n * belief[p] for p, n in patterns.items())) / (2 + total)
        seen: dict[tuple, float] = defaultdict(lambda: 1.0)
        for p, n in patterns.items():
            for i, vote in enumerate(p):
                seen[i, vote, True] += n * belief[p]
                seen[i, vote, False] += n * (1 - belief[p])
        mass = {(i, side): sum(seen[i, v, side] for v in "+-0") for i in range(len(LABELERS)) for side in (True, False)}
        for p in patterns:
            odds = math.log(share / (1 - share)) + sum(
                math.log(seen[i, v, True] / mass[i, True]) - math.log(seen[i, v, False] / mass[i, False])
                for i, v in enumerate(p))
            belief[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def train(each: DataFrame, belief: dict[str, float]) -> dict[tuple[str, str], float]:
    """Log odds that each feature value adds, from all candidates weighted by their probability.

    Only counts per feature value reach the driver; their number is fixed by the features.
    """
    chance = F.create_map(*[F.lit(x) for p, b in belief.items() for x in (p, b)])[F.col("votes")] if belief else F.lit(0.5)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in FEATURES]))
    rows = (each.select(chance.alias("chance"), values.alias("f")).groupBy("f.feature", "f.value")
            .agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no")).collect())
    yes, no = 1 + sum(r.yes for r in rows if r.feature == "kind"), 1 + sum(r.no for r in rows if r.feature == "kind")
    odds = {(r.feature, r.value): math.log((r.yes + 1) / (yes + 1)) - math.log((r.no + 1) / (no + 1)) for r in rows}
    return odds | {("all", ""): math.log(yes / no)}


def score(odds: dict[tuple[str, str], float], span: Column) -> Column:
    """Log odds of a candidate under the trained classifier."""
    total = F.lit(odds[("all", "")])
    for feature in FEATURES:
        known = [x for (f, v), o in odds.items() if f == feature for x in (F.lit(v), F.lit(o))]
        if known:
            total += F.coalesce(F.create_map(*known)[span[feature].cast("string")], F.lit(0.0))
    return total


def find(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document.

    Returns one row per input row: ``doc_id`` and ``spans``, an array of
    (``rank``, ``start``, ``stop``, ``kind``) by kind, then position, in code
    points. Strict kinds are always listed, looser ones if the classifier
    finds them more likely than not. Null and empty texts have none; repeated
    rows are kept; other columns are not read.
    """
    found = stored(map_texts(docs, text_col, {"doc_id": id_col}, candidates,
                             "found array<struct<kind:int,start:int,stop:int,votes:string,digits:int,before:string,after:string>>",
                             FOUND))
    each = found.select(F.inline("found"))
    belief = estimate({r.votes: r["n"] for r in each.groupBy("votes").agg(F.count("*").alias("n")).collect()})
    odds = train(each, belief)
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter("found", lambda s: (s["kind"] < STRICT) | (score(odds, s) > 0))
    return found.select("doc_id", F.sort_array(F.transform(chosen, lambda s: F.struct(
        s["kind"].alias("rank"), s["start"].alias("start"), s["stop"].alias("stop"),
        F.element_at(names, s["kind"] + 1).alias("kind")))).alias("spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:stop`` of each span in order, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
