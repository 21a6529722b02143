"""Flattening of insight records: the action pivot and the video metrics.

An insights record carries action lists such as
``actions = [{"action_type": "link_click", "value": "3"}, ...]``. The pivot
turns each allowed action type of each family into one column named
``sanitize(prefix + action_type)``:

* only entries that are JSON objects with a string ``action_type`` count;
* the allow-list matches the raw type, before prefixing and sanitizing;
* within a family the *last* matching entry wins, even when it has no
  ``value`` (the column is then NULL); a later family beats an earlier one
  and either beats a base column of the same name, but only in rows that
  have such an entry;
* absent stays absent: no entry gives NULL, never zero.

Video lists take the value of their *first* entry.

Everything is a per-row array expression over the parsed record, so the
pivot is narrow: it adds no shuffle, whatever the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import sanitize_name_py
from ..sources.pages import field, json_path
from ..specs import ACTION_FAMILIES, FAMILY_PREFIX, VIDEO_FIELDS

ENTRY_TYPE = "array<struct<action_type: string, value: string, action_video_type: string>>"


def action_entries(v: Column, family: str) -> Column:
    """Well-formed entries of one action family, in list order.

    A family that is not a list gives NULL; entries that are not objects or
    whose ``action_type`` is not a JSON string are skipped.
    """
    arr = F.try_variant_get(v, json_path(family), "array<variant>")

    def is_entry(x: Column) -> Column:
        at = F.try_variant_get(x, "$.action_type", "variant")
        return F.coalesce(F.startswith(F.to_json(at), F.lit('"')), F.lit(False))

    def to_struct(x: Column) -> Column:
        return F.struct(
            F.try_variant_get(x, "$.action_type", "string").alias("action_type"),
            F.try_variant_get(x, "$.value", "string").alias("value"),
            F.try_variant_get(x, "$.action_video_type", "string").alias("action_video_type"),
        )

    return F.transform(F.filter(arr, is_entry), to_struct)


ENTRY_STRUCT = "struct<action_type: string, value: string, action_video_type: string>"


def sql_str(text: str) -> str:
    """A Spark SQL string literal holding ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def action_entries_sql(v: str, family: str) -> str:
    """SQL form of ``action_entries`` (well-formed entries of one family, in order)."""
    arr = f"try_variant_get({v}, {sql_str(json_path(family))}, 'array<variant>')"
    keep = "x -> coalesce(startswith(to_json(try_variant_get(x, '$.action_type', 'variant')), '\"'), false)"
    shape = ("x -> named_struct('action_type', try_variant_get(x, '$.action_type', 'string'), "
             "'value', try_variant_get(x, '$.value', 'string'), "
             "'action_video_type', try_variant_get(x, '$.action_video_type', 'string'))")
    return f"transform(filter({arr}, {keep}), {shape})"


def latest_by_slot_sql(entries: str, slots: list[list[str]]) -> str:
    """Array aligned with ``slots``: per slot, the last entry whose raw type is in it (or NULL).

    One pass over the entries: each entry overwrites the slot of its type,
    so the last one wins; types outside every slot are ignored. Records
    without the list, often most of them, have NULL instead of empty slots.
    """
    groups = "array(" + ", ".join("array(" + ", ".join(sql_str(t) for t in g) + ")" for g in slots) + ")"
    empty = f"array_repeat(CAST(NULL AS {ENTRY_STRUCT}), {len(slots)})"
    merge = (f"(acc, e) -> transform(acc, (x, i) -> "
             f"CASE WHEN array_contains(get({groups}, i), e.action_type) THEN e ELSE x END)")
    return f"aggregate({entries}, {empty}, {merge})"


def pivot_plan(families: tuple[str, ...], action_types) -> dict[str, dict[str, list[str]]]:
    """Per family: output column name -> raw allowed types that feed it.

    ``action_types`` is one allow-list for every family, or a dict giving
    each family its own list (the observed types of that family).
    """
    plans: dict[str, dict[str, list[str]]] = {}
    for fam in families:
        allowed = action_types.get(fam, ()) if isinstance(action_types, dict) else action_types
        types = tuple(dict.fromkeys(allowed))
        per_name: dict[str, list[str]] = {}
        for t in types:
            per_name.setdefault(sanitize_name_py(FAMILY_PREFIX[fam] + t), []).append(t)
        plans[fam] = per_name
    return plans


def pivot_declared(df: DataFrame, v: str, families: tuple[str, ...], action_types,
                   base_columns: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    """Pivot ``families`` of the record column ``v`` over a fixed allow-list.

    Returns the frame with one string column per family and allowed type
    (columns known from the spec, no data scan) and the new column names.
    Allowed types whose prefixed names sanitize alike share a column, where
    the later entry wins; a later family beats an earlier one, and a pivoted
    name equal to a base column replaces it where an entry exists. The
    projection is written as SQL text: one call per column however wide.
    """
    plans = pivot_plan(families, action_types)
    slot_cols = {f: f"__slots_{i}" for i, f in enumerate(families)}
    staged = df.selectExpr("*", *[
        f"{latest_by_slot_sql(action_entries_sql(sql_ident(v), f), list(plans[f].values()))} AS {c}"
        for f, c in slot_cols.items()])
    by_name: dict[str, list[tuple[str, int]]] = {}
    for fam in families:
        for j, name in enumerate(plans[fam]):
            by_name.setdefault(name, []).append((fam, j))
    outs = []
    for name, sources in by_name.items():
        expr = sql_ident(name) if name in base_columns else "CAST(NULL AS string)"
        # Sources are in family order, so wrapping each in turn makes the
        # last family the outermost (and first checked) branch.
        for fam, j in sources:
            hit = f"{slot_cols[fam]}[{j}]"
            expr = f"CASE WHEN {hit} IS NOT NULL THEN {hit}.value ELSE {expr} END"
        outs.append(f"{expr} AS {sql_ident(name)}")
    names = list(by_name)
    keep = [sql_ident(c) for c in df.columns if c not in set(names)]
    return staged.selectExpr(*keep, *outs), names


def long_form_entries(df: DataFrame, v: str, keys: list[str]) -> DataFrame:
    """Every well-formed action entry of every family, one row each.

    Columns: ``keys``, ``family_no`` (family order), ``entry_no`` (position in
    its list), ``raw_name`` (prefix + raw type), ``column_name`` (sanitized),
    ``value``. This is the observed, schema-free form of the pivot; all
    families go through one explode, so the input is read once.
    """
    from ..functions.names import sanitize_name

    elem = "struct<family_no: int, entry_no: int, raw_name: string, value: string>"
    def tagger(fam_no: int, prefix: str):
        def tag(e: Column, i: Column) -> Column:
            return F.struct(
                F.lit(fam_no).alias("family_no"), i.alias("entry_no"),
                F.concat(F.lit(prefix), e["action_type"]).alias("raw_name"), e["value"].alias("value"),
            )
        return tag

    per_family = []
    for fam_no, (fam, prefix) in enumerate(ACTION_FAMILIES):
        tagged = F.transform(action_entries(F.col(v), fam), tagger(fam_no, prefix))
        per_family.append(F.coalesce(tagged, F.array().cast(f"array<{elem}>")))
    out = df.select(*keys, F.explode(F.concat(*per_family)).alias("e"))
    return out.select(*keys, "e.*").withColumn("column_name", sanitize_name(F.col("raw_name")))


__all__ = [
    "action_entries", "latest_by_slot_sql", "pivot_declared",
    "long_form_entries", "field",
]
