"""Secrets in documents, told from public examples by how many owners share them.

Patterns find candidate secrets. Each value is then looked up in the whole
corpus: a value that many owners have in their repositories is a copied
example, one that a single owner has looks live. Long random tokens, which no
pattern can tell from ordinary identifiers, count as secrets only when one
owner alone has them. Copies of a passage say nothing about who else uses a
value, so all owners of one passage count as one.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adspark.llm.common import free_of, fresh, map_texts, stored
from adspark.llm.components import connected_components

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
TOKEN = re.compile(r"[A-Za-z0-9_-]{24,}")
KINDS = ("assign", "access", "hex", "token")
AROUND = 40
"""Characters on either side of a value by which copies of a passage are known."""

FOUND = pa.schema([("found", pa.list_(pa.struct([
    ("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("value", pa.int64()),
    ("before", pa.int64()), ("after", pa.int64())])))])


def candidates(text: str) -> tuple[list[dict]]:
    """Candidate secrets of a text: kind (position in ``KINDS``), code point span, value hash and surroundings."""
    spans = [(0, m.start(), m.end(), m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(1, m.start(), m.end(), *m.span()) for m in ACCESS.finditer(text)]
    spans += [(2, m.start(), m.end(), *m.span()) for m in HEX.finditer(text)]
    free = free_of([(s, e) for _, s, e, _, _ in spans])
    spans += [(3, m.start(), m.end(), *m.span()) for m in TOKEN.finditer(text)
              if _random(m[0]) and free(*m.span())]
    found = []
    for kind, start, stop, first, last in sorted(spans, key=lambda x: (x[1], x[0])):
        before, after = _surroundings(text, first, last)
        found.append({"kind": kind, "start": start, "stop": stop, "value": _hash(text[first:last]),
                      "before": before, "after": after})
    return (found,)


def _hash(value: str) -> int:
    return xxhash.xxh64_intdigest(value.encode()) - (1 << 63)


def _surroundings(text: str, start: int, stop: int) -> tuple[int | None, int | None]:
    """Hashes of a value with the text before it and with the text after it; null if it stands alone.

    Copies with small changes still agree on one side. A side that the text's
    start or end cuts short is too common by itself and goes with the other.
    """
    before = " ".join(text[max(0, start - AROUND):start].split())
    after = " ".join(text[stop:stop + AROUND].split())
    if not before and not after:
        return None, None
    value, both = text[start:stop], f"{before}\n{text[start:stop]}\n{after}"
    return (_hash(f"{before}\n{value}") if start >= AROUND else _hash(both),
            _hash(f"{value}\n{after}") if stop + AROUND <= len(text) else _hash(both))


def _random(value: str) -> bool:
    """Whether a token mixes lower case, upper case and at least four digits, as generated keys do."""
    return (sum(map(str.isdigit, value)) >= 4 and not value.islower() and not value.isupper()
            and any(c.islower() for c in value) and any(c.isupper() for c in value))


def scan(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text",
         example_owners: int = 3) -> DataFrame:
    """Secrets of every document with their ownership frequency.

    Returns one row per input row: ``doc_id``, ``text_key`` (digest of the
    text) and ``secrets``, an array by position of (start, stop, kind,
    repositories, owners, verdict). The verdict is ``live`` for a value of one
    owner, ``example`` from ``example_owners`` owners on, else ``shared``.
    Owners that have a value only in copies of another's passages don't count;
    where a text is nothing but the value, there is no passage to go by.
    Random tokens without a known pattern are only listed if live. A null text
    has no secrets; a null owner or repository counts as one of its own.
    """
    named = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"),
                        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                        F.md5(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("text_key"))
    keep = {c: c for c in ("doc_id", "repository", "owner", "text_key")}
    found = map_texts(named, "text", keep, candidates,
                      "found array<struct<kind:int,start:int,stop:int,value:bigint,before:bigint,after:bigint>>", FOUND)
    # The row number is stored with the rows, so a repeated document keeps its secrets apart.
    found = stored(found.withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", "repository", "owner", F.inline("found"))
    held = each.select("value", "repository", "owner").distinct()
    held = stored(held.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value")
                  .agg(F.sum("n").alias("repositories"), F.count("*").alias("holders")))
    held = (held.join(_origins(each.join(held.filter("holders > 1").select("value"), "value")), "value", "left")
            .select("value", "repositories", F.coalesce("origins", "holders").alias("owners")))
    verdict = F.when(F.col("owners") == 1, "live").when(F.col("owners") >= example_owners, "example").otherwise("shared")
    name = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    judged = (each.join(held, "value").withColumn("verdict", verdict)
              .filter((F.col("kind") < 3) | (F.col("verdict") == "live"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  "start", F.col("kind").alias("rank"), "stop", name.alias("kind"), "repositories", "owners",
                  "verdict"))).alias("secrets")))
    rows = found.select("row", "doc_id", "text_key").join(judged, "row", "left")
    return rows.select("doc_id", "text_key", F.coalesce("secrets", F.array().cast(judged.schema["secrets"].dataType))
                       .alias("secrets"))


def _origins(uses: DataFrame) -> DataFrame:
    """How many owners (``origins``) each ``value`` has when all copies of a passage count for one of them.

    That one is the owner with the most passages around the value, so an owner
    who has all of them is the only one.
    """
    alone = F.xxhash64("value", "owner")
    uses = stored(uses.select("value", "owner", F.coalesce("before", alone).alias("before"),
                              F.coalesce("after", alone).alias("after")).distinct())
    copies = connected_components(uses.select(F.col("before").alias("a"), F.col("after").alias("b")))
    passages = stored(uses.join(copies, F.col("before") == F.col("node"), "left")
                      .select("value", "owner", F.coalesce("component", "before").alias("passage")).distinct())
    most = passages.groupBy("value", "owner").agg(F.count("*").alias("n"))
    return (passages.join(most, ["value", "owner"]).groupBy("value", "passage")
            .agg(F.max(F.struct("n", "owner")).alias("origin")).select("value", "origin.owner").distinct()
            .groupBy("value").agg(F.count("*").alias("origins")))


def redact(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text",
           placeholder: str = "[SECRET]") -> DataFrame:
    """Replace secrets in the texts, public examples excepted; all rows and columns stay.

    Overlapping secrets are replaced together. Equal texts hold equal values
    and so get equal verdicts, which lets the spans be joined by text digest.
    """
    spans = (scan(docs, repository, owner, id_col, text_col)
             .select("text_key", F.filter("secrets", lambda s: s["verdict"] != "example").alias("spans"))
             .filter(F.size("spans") > 0).groupBy("text_key").agg(F.first("spans").alias("spans")))

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_replace(t, s, placeholder) for t, s in zip(texts, spans)], dtype=object)

    key, found = fresh(docs, "text_key"), fresh(docs, "spans")
    text = F.col(f"`{text_col}`")
    rows = docs.withColumn(key, F.md5(text)).join(
        spans.select(F.col("text_key").alias(key), F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["stop"].alias("stop"))).alias(found)), key, "left")
    clean = rows.filter(F.col(found).isNull())
    dirty = rows.filter(F.col(found).isNotNull()).withColumn(text_col, replaced(text, F.col(found)))
    return clean.unionByName(dirty).select(*[F.col(f"`{c}`") for c in docs.columns])


def _replace(text: str, spans: list, placeholder: str) -> str:
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], placeholder]
        at = max(at, span["stop"])
    return "".join([*parts, text[at:]])


def span_list(secrets: Column) -> Column:
    """``kind:start:stop`` of each secret in order, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
